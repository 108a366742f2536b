"""Checks for the key and column constraints that a database enforces and Parquet does not."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caserelay.operators.referential import ForeignKey


@dataclass(frozen=True)
class ColumnRule:
    """Constraints on one column. Rows matching ``exempt`` skip the ``required`` check."""

    column: str
    required: bool = False
    max_chars: int | None = None
    allowed: Sequence[str] = ()
    exempt: Column | None = None

    def breaches(self) -> dict[str, Column]:
        """Return the violation condition of each configured check, keyed by check name."""
        value = F.col(self.column)
        conditions = {}
        if self.required:
            is_exempt = (
                F.lit(False) if self.exempt is None else self.exempt.eqNullSafe(True)
            )
            conditions["required"] = value.isNull() & ~is_exempt
        if self.max_chars is not None:
            conditions["too_long"] = F.length(value) > self.max_chars
        if self.allowed:
            conditions["unknown_value"] = ~value.isin(*self.allowed)
        return conditions


def with_violations(rows: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Add a ``violations`` array of (column_name, rule_name) structs, empty for valid rows."""
    violations = [
        F.when(
            is_violated,
            F.struct(
                _literal_column("column_name", rule.column),
                _literal_column("rule_name", name),
            ),
        )
        for rule in rules
        for name, is_violated in rule.breaches().items()
    ]
    return rows.withColumn("violations", F.array_compact(F.array(*violations)))


def duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, ignoring keys that contain a null."""
    key_counts = (
        rows.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.count("*").alias("occurrences"))
    )
    return key_counts.filter(F.col("occurrences") > 1)


def missing_parents(
    load_table: Callable[[str], DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return non-null foreign key values missing from their parent table, with orphan row counts.

    Values are aggregated before the join to the parent, and all foreign keys between the same two
    tables share one scan of each.
    """
    columns_by_parent: dict[tuple[str, str], dict[str, list[str]]] = {}
    for fk in foreign_keys:
        children = columns_by_parent.setdefault((fk.parent, fk.parent_key), {})
        children.setdefault(fk.child, []).append(fk.column)

    results = []
    for (parent, parent_key), children in columns_by_parent.items():
        key_counts = [
            _count_key_values(load_table(child), child, columns)
            for child, columns in children.items()
        ]
        parent_keys = load_table(parent).select(F.col(parent_key).alias("missing_key"))
        orphans = reduce(DataFrame.unionByName, key_counts).join(
            parent_keys, "missing_key", "left_anti"
        )
        results.append(
            orphans.withColumn("missing_key", F.col("missing_key").cast("string"))
        )
    return reduce(DataFrame.unionByName, results).select(
        "table_name", "column_name", "missing_key", "orphan_rows"
    )


def _count_key_values(
    rows: DataFrame, table_name: str, columns: list[str]
) -> DataFrame:
    return (
        rows.unpivot([], columns, "column_name", "missing_key")
        .filter(F.col("missing_key").isNotNull())
        .groupBy("column_name", "missing_key")
        .agg(
            F.count("*").alias("orphan_rows"), _literal_column("table_name", table_name)
        )
    )


def _literal_column(name: str, value: str) -> Column:
    return F.lit(value).alias(name)

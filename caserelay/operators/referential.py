"""Propagation of deletes and key updates from a parent table to the tables that reference it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caserelay.operators.skew import lookup_join
from caserelay.sources.scratch import materialize


class ReferentialAction(Enum):
    """The ``ON DELETE`` or ``ON UPDATE`` action of a foreign key."""

    CASCADE = "cascade"
    RESTRICT = "restrict"
    SET_NULL = "set_null"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key in which ``child.column`` references ``parent.parent_key``."""

    child: str
    column: str
    parent: str
    on_delete: ReferentialAction = ReferentialAction.RESTRICT
    on_update: ReferentialAction = ReferentialAction.CASCADE
    parent_key: str = "id"


class PropagationResult(NamedTuple):
    """The outcome of each request and the updated version of every potentially affected table."""

    verdicts: DataFrame
    tables: dict[str, DataFrame]


def propagate_delete(
    load_table: Callable[[str], DataFrame],
    parent: str,
    keys: DataFrame,
    foreign_keys: Sequence[ForeignKey],
) -> PropagationResult:
    """Delete ``parent`` rows independently, applying its direct children's ``on_delete`` actions.

    ``keys`` has a single column, named after the parent's key. Each distinct non-null key gets an
    ``outcome`` of unknown, blocked or deleted. A blocked delete changes nothing.
    """
    (key,) = keys.columns
    child_fks = [fk for fk in foreign_keys if fk.parent == parent]
    restrict_fks = [
        fk for fk in child_fks if fk.on_delete is ReferentialAction.RESTRICT
    ]
    key_status = _add_key_status(
        load_table, parent, keys.dropna().distinct(), key, restrict_fks
    )
    outcome = F.when(~F.col("stored"), "unknown").when(F.col("held"), "blocked")
    outcomes = materialize(
        key_status.select(key, outcome.otherwise("deleted").alias("outcome"))
    )

    deleted_keys = outcomes.filter(F.col("outcome") == "deleted").select(key)
    tables = {parent: _delete_by_key(load_table(parent), key, deleted_keys)}
    for fk in child_fks:
        child = tables.get(fk.child) or load_table(fk.child)
        if fk.on_delete is ReferentialAction.CASCADE:
            tables[fk.child] = _delete_by_key(child, fk.column, deleted_keys)
        elif fk.on_delete is ReferentialAction.SET_NULL:
            tables[fk.child] = _remap_keys(
                child, fk.column, deleted_keys.select(key, F.lit(None))
            )
    return PropagationResult(outcomes, tables)


def propagate_key_change(
    load_table: Callable[[str], DataFrame],
    parent: str,
    changes: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    key: str = "id",
) -> PropagationResult:
    """Update keys of ``parent`` from ``old_id`` to ``new_id``, as listed in ``changes``.

    All changes are validated together against the existing table. ``outcome`` is the first match
    among: invalid (a null key), unknown, key_taken, conflict (another change has the same old or
    the same new key), blocked (a RESTRICT foreign key references the old key) and applied.
    """
    child_fks = [fk for fk in foreign_keys if fk.parent == parent]
    restrict_fks = [
        fk for fk in child_fks if fk.on_update is ReferentialAction.RESTRICT
    ]
    key_counts = (
        changes.unpivot([], ["old_id", "new_id"], "role", key)
        .filter(F.col(key).isNotNull())
        .groupBy(key, "role")
        .agg(F.count("*").alias("mentions"))
    )
    key_status = materialize(
        _add_key_status(load_table, parent, key_counts, key, restrict_fks)
    )
    enriched = changes
    for role, status_col in (("old_id", "_old"), ("new_id", "_new")):
        role_status = key_status.filter(F.col("role") == role).select(
            F.col(key).alias(role),
            F.struct("stored", "held", "mentions").alias(status_col),
        )
        enriched = lookup_join(enriched, role_status, [role], keys_like=changes)
    outcome = (
        F.when(F.isnull("old_id") | F.isnull("new_id"), "invalid")
        .when(~F.col("_old.stored"), "unknown")
        .when(F.col("_new.stored"), "key_taken")
        .when(F.greatest("_old.mentions", "_new.mentions") > 1, "conflict")
        .when(F.col("_old.held"), "blocked")
        .otherwise("applied")
    )
    outcomes = materialize(enriched.select(*changes.columns, outcome.alias("outcome")))

    key_mapping = outcomes.filter(F.col("outcome") == "applied").select(
        "old_id", "new_id"
    )
    tables = {parent: _remap_keys(load_table(parent), key, key_mapping)}
    for fk in child_fks:
        child = tables.get(fk.child) or load_table(fk.child)
        if fk.on_update is ReferentialAction.CASCADE:
            tables[fk.child] = _remap_keys(child, fk.column, key_mapping)
        elif fk.on_update is ReferentialAction.SET_NULL:
            tables[fk.child] = _remap_keys(
                child, fk.column, key_mapping.select("old_id", F.lit(None))
            )
    return PropagationResult(outcomes, tables)


def _add_key_status(
    load_table: Callable[[str], DataFrame],
    parent: str,
    keys: DataFrame,
    key: str,
    restrict_fks: Sequence[ForeignKey],
) -> DataFrame:
    """Flag keys that exist in the parent (``stored``) or have RESTRICT references (``held``)."""
    key_status = keys.join(
        load_table(parent).select(key, F.lit(True).alias("stored")), key, "left"
    )
    if restrict_fks:
        child_keys = [
            load_table(fk.child).select(F.col(fk.column).alias(key))
            for fk in restrict_fks
        ]
        referenced = (
            reduce(DataFrame.union, child_keys)
            .distinct()
            .withColumn("held", F.lit(True))
        )
        key_status = key_status.join(referenced, key, "left")
    else:
        key_status = key_status.withColumn("held", F.lit(False))
    return key_status.fillna(False, ["stored", "held"])


def _delete_by_key(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    return lookup_join(rows, keys.toDF(column), [column], "left_anti").select(
        rows.columns
    )


def _remap_keys(rows: DataFrame, column: str, key_mapping: DataFrame) -> DataFrame:
    lookup = key_mapping.toDF(column, "_to").withColumn("_moved", F.lit(True))
    value = F.when(F.col("_moved"), F.col("_to")).otherwise(F.col(column))
    return (
        lookup_join(rows, lookup, [column])
        .withColumn(column, value)
        .select(rows.columns)
    )

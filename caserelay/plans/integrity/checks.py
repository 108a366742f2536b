"""Defaults and validation for the case tables and the change feed."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.cases import CATEGORY_LEVELS
from caserelay.functions.changes import INSERT
from caserelay.operators.constraints import (
    duplicate_keys,
    missing_parents,
    with_violations,
)
from caserelay.operators.defaults import fill_defaults, is_omitted
from caserelay.sources.rules import (
    AUDITED_FOREIGN_KEYS,
    CASE_DEFAULTS,
    CASE_RULES,
    SYNC_STATE_RULES,
)
from caserelay.sync.enrichment import join_lookup_table
from caserelay.workspace import Workspace


def apply_defaults(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply default values to columns omitted from inserts, preserving explicit nulls."""
    changes = Workspace(spark, data_dir, work_dir).table("case_changes")
    filled = fill_defaults(
        changes.filter(F.col("op") == INSERT),
        CASE_DEFAULTS,
        row_key="change_id",
        now=F.col("received_at"),
        omitted="omitted",
    )
    applied_count = sum(is_omitted(column).cast("int") for column in CASE_DEFAULTS)
    return filled.select(
        "change_id",
        "id",
        "voc_no",
        *CASE_DEFAULTS,
        applied_count.alias("defaults_applied"),
    ).distinct()


def check_unique(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find duplicate values in the unique keys and in the summary's join keys."""
    read_table = Workspace(spark, data_dir, work_dir).table
    inserts = read_table("case_changes").filter(F.col("op") == INSERT)
    numbers = (
        read_table("voc_master")
        .select("id", "voc_no")
        .union(inserts.select("id", "voc_no"))
    )
    rules = {
        "insert_id": (inserts.select("change_id", "id").distinct(), ["id"]),
        "case_number": (numbers.dropna().distinct(), ["voc_no"]),
        "tracking_id": (read_table("voc_tracking"), ["id"]),
        "detail_case": (read_table("voc_detail"), ["voc_master_id"]),
        "status_name": (read_table("voc_status"), ["status_en"]),
        "mapping_path": (
            read_table("voc_mapping"),
            [f"{level}_id" for level in CATEGORY_LEVELS],
        ),
    }
    violations = (
        duplicate_keys(df, key).select(
            F.lit(name).alias("rule_name"),
            F.concat_ws("/", *key).alias("key_value"),
            "occurrences",
        )
        for name, (df, key) in rules.items()
    )
    return reduce(DataFrame.union, violations)


def check_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List not-null, length and allowed-value violations in stored cases and incoming changes.

    Both tables are stored as ``checked_<table>``, partitioned into valid and failing rows.
    Validation needs no shuffle; only the violations are shuffled for deduplication.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    change_rules = [
        (
            replace(rule, exempt=is_omitted(rule.column))
            if rule.column in CASE_DEFAULTS
            else rule
        )
        for rule in CASE_RULES
    ]
    checks = [
        ("voc_master", workspace.cases(), "id", [*CASE_RULES, *SYNC_STATE_RULES]),
        ("case_changes", workspace.table("case_changes"), "change_id", change_rules),
    ]
    violations = []
    with workspace.store.transaction() as txn:
        for name, df, key, rules in checks:
            checked = with_violations(df, rules).withColumn(
                "failing", F.size("violations") > 0
            )
            stored = txn.replace(f"checked_{name}", checked, partition_by=["failing"])
            violations.append(
                stored.filter("failing").select(
                    F.lit(name).alias("table_name"),
                    F.col(key).cast("string").alias("row_key"),
                    F.inline("violations"),
                )
            )
    return reduce(DataFrame.union, violations).distinct()


def check_references(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find orphaned rows that reference a missing case or category."""
    return missing_parents(
        Workspace(spark, data_dir, work_dir).table, AUDITED_FOREIGN_KEYS
    )


def check_category_paths(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the cases whose four category ids do not form a complete, active path."""
    read_table = Workspace(spark, data_dir, work_dir).table
    return find_invalid_paths(read_table("voc_master"), read_table("voc_categories"))


def find_invalid_paths(cases: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each case with an invalid category path, along with its highest invalid level.

    A level is invalid if its category is missing, unknown, under the wrong parent or inactive.
    """
    violations = []
    for parent, level in zip((None, *CATEGORY_LEVELS), CATEGORY_LEVELS):
        lookup = categories.filter(F.col("kind") == level).select(
            F.col("id").alias(level),
            F.struct("parent_id", "is_active").alias(f"{level}_entry"),
        )
        cases = join_lookup_table(cases, lookup, (level,))
        category = F.col(f"{level}_entry")
        wrong_parent = (
            ~category["parent_id"].eqNullSafe(F.col(parent)) if parent else F.lit(False)
        )
        problem = (
            F.when(F.isnull(level), "missing")
            .when(category.isNull(), "unknown")
            .when(wrong_parent, "wrong_parent")
            .when(~category["is_active"], "inactive")
        )
        violation = F.struct(
            F.lit(level).alias("kind"),
            F.col(level).alias("category_id"),
            problem.alias("problem"),
        )
        violations.append(F.when(problem.isNotNull(), violation))
    checked = cases.select("id", "voc_no", F.coalesce(*violations).alias("finding"))
    return checked.filter(F.isnotnull("finding")).select("id", "voc_no", "finding.*")

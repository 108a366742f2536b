"""Bulk import of new cases with the semantics of row-by-row database inserts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.changes import INSERT
from caserelay.operators.defaults import fill_defaults
from caserelay.operators.picking import first_per_key
from caserelay.operators.skew import lookup_join
from caserelay.sources.rules import CASE_DEFAULTS, CASE_RULES
from caserelay.sources.scratch import materialize
from caserelay.sync.changes import (
    CARRIED_COLUMNS,
    CASES,
    read_current_versions,
    save_versions,
)
from caserelay.sync.state import SYNC_STATE, build_released_states, save_state
from caserelay.workspace import Workspace

IMPORTS = "imports"
IMPORT_ERRORS = "import_errors"
LAST_IMPORT = "imports.last_no"
INSERTED = "inserted"
UNIQUE_KEYS = ("id", "voc_no")


def case_bulk_import(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new cases, keeping id and case number unique; log totals and errors."""
    workspace = Workspace(spark, data_dir, work_dir)
    is_inserted = F.col("outcome") == INSERTED
    with workspace.store.transaction() as txn:
        if CASES not in workspace.store:
            workspace.begin_copy(txn, CASES)
            save_versions(txn, read_current_versions(workspace), all_cases=True)
        outcomes = materialize(
            classify_inserts(workspace.table("case_changes"), workspace.table(CASES))
        )
        inserted = outcomes.filter(is_inserted).select(
            "id", "change_id", "op", *CARRIED_COLUMNS
        )
        versions = (
            read_current_versions(workspace)
            .limit(0)
            .unionByName(inserted, allowMissingColumns=True)
        )
        save_versions(txn, versions, all_cases=False)
        if SYNC_STATE in workspace.store:
            # Reset the sync state, as a new case may reuse the id of a deleted one.
            save_state(txn, build_released_states(inserted))

        import_no = workspace.store.mark(LAST_IMPORT, 0) + 1
        totals = outcomes.agg(
            F.count("*").alias("total_rows"),
            F.count_if(is_inserted).alias("successful_rows"),
            F.count_if(~is_inserted).alias("failed_rows"),
        )
        for name, df in (
            (IMPORTS, totals),
            (IMPORT_ERRORS, outcomes.filter(~is_inserted)),
        ):
            txn.append(name, df.withColumn("import_no", F.lit(import_no)))
        txn.mark(LAST_IMPORT, import_no)
    value_cols = ("created_at", "updated_at", "is_deleted")
    return outcomes.select(
        *("change_id", "id", "voc_no", "outcome", "blocking_id"),
        *(F.when(is_inserted, F.col(name)).alias(name) for name in value_cols),
    )


def classify_inserts(changes: DataFrame, cases: DataFrame) -> DataFrame:
    """Return each distinct insert with defaults applied, its ``outcome`` and any ``blocking_id``."""
    inserts = changes.filter(F.col("op") == INSERT).distinct()
    filled = fill_defaults(
        inserts,
        CASE_DEFAULTS,
        row_key="change_id",
        now=F.col("received_at"),
        omitted="omitted",
    )
    missing = (F.isnull(rule.column) for rule in CASE_RULES if rule.required)
    too_long = (
        F.length(rule.column) > rule.max_chars for rule in CASE_RULES if rule.max_chars
    )
    error = F.when(F.greatest(*missing), "missing_value").when(
        F.greatest(*too_long), "too_long"
    )
    checked = materialize(filled.withColumn("defect", error))

    # A null change_id marks an existing case, whose keys take precedence over any insert.
    existing = cases.select(F.lit(None).cast("bigint").alias("change_id"), *UNIQUE_KEYS)
    valid = checked.filter(F.isnull("defect")).select(existing.columns)
    key_owners = existing.union(
        _resolve_key_conflicts(_exclude_existing_keys(valid, existing))
    )
    joined = checked
    for key in UNIQUE_KEYS:
        owner = F.min(F.struct("change_id", "id")).alias(f"{key}_holder")
        joined = lookup_join(
            joined, key_owners.groupBy(key).agg(owner), [key], keys_like=checked
        )

    id_taken, number_taken = (
        owner.isNotNull() & ~(owner["change_id"] >= F.col("change_id")).eqNullSafe(True)
        for owner in (F.col("id_holder"), F.col("voc_no_holder"))
    )
    key_outcome = (
        F.when(id_taken, "id_taken")
        .when(number_taken, "number_taken")
        .otherwise(INSERTED)
    )
    blocking_id = F.when(id_taken, F.col("id")).when(
        number_taken, F.col("voc_no_holder.id")
    )
    return joined.select(
        *changes.columns,
        F.coalesce("defect", key_outcome).alias("outcome"),
        F.when(F.isnull("defect"), blocking_id).alias("blocking_id"),
    )


def _resolve_key_conflicts(df: DataFrame) -> DataFrame:
    """Return the rows accepted when inserting in ``change_id`` order; rejected rows reserve no key.

    Each iteration accepts the rows that are first for both keys and drops those that conflict.
    """
    remaining, accepted = materialize(df), [df.limit(0)]
    while not remaining.isEmpty():
        by_id, by_number = (
            first_per_key(remaining, [key], ["change_id"]) for key in UNIQUE_KEYS
        )
        accepted.append(materialize(by_id.join(by_number, "change_id", "left_semi")))
        remaining = materialize(_exclude_existing_keys(remaining, accepted[-1]))
    return reduce(DataFrame.unionByName, accepted)


def _exclude_existing_keys(df: DataFrame, existing: DataFrame) -> DataFrame:
    unmatched = df
    for key in UNIQUE_KEYS:
        unmatched = lookup_join(
            unmatched, existing.select(key), [key], "left_anti", keys_like=df
        )
    return unmatched.select(df.columns)

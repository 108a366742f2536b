"""Propagation of deletes and key changes through foreign keys, with affected row counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.changes import DELETE, REKEY
from caserelay.operators import referential
from caserelay.operators.narrowing import narrowing_to
from caserelay.operators.referential import (
    ReferentialAction,
    ForeignKey,
    PropagationResult,
)
from caserelay.sources.rules import FOREIGN_KEYS, REQUESTS
from caserelay.sync.changes import preserve_tombstones
from caserelay.workspace import Workspace


def delete_cases_cascade(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the feed's hard deletes, cascade them to requests, and count the orphaned rows."""
    workspace = Workspace(spark, data_dir, work_dir)
    existed = F.col("outcome") == "deleted"
    with workspace.store.transaction() as txn:
        workspace.begin_copy(txn, "voc_master", REQUESTS)
        result = delete_cases(workspace)
        txn.replace_all(result.tables)
        preserve_tombstones(workspace, txn)
        report = _with_row_counts(
            result.verdicts,
            "id",
            existed,
            requests_removed=workspace.table(REQUESTS).select("voc_master_id"),
            details_orphaned=workspace.table("voc_detail").select("voc_master_id"),
            tracking_orphaned=workspace.table("voc_tracking").select("voc_master_id"),
        )
    return report.withColumn("outcome", existed).withColumnRenamed("outcome", "existed")


def delete_cases(workspace: Workspace) -> PropagationResult:
    """Propagate the change feed's case deletes and return the resulting tables and outcomes."""
    delete_ids = (
        workspace.table("case_changes").filter(F.col("op") == DELETE).select("id")
    )
    return referential.propagate_delete(
        workspace.table, "voc_master", delete_ids, FOREIGN_KEYS
    )


def delete_categories_restrict(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete inactive sub-issues unless a request references them as its new sub-issue.

    A request's ``current_sub_issue_id`` is set to null if that sub-issue is deleted.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    is_inactive_sub_issue = (F.col("kind") == "sub_issue") & ~F.col("is_active")
    fks = [fk for fk in FOREIGN_KEYS if fk.column.endswith("_sub_issue_id")]
    with workspace.store.transaction() as txn:
        workspace.begin_copy(txn, "voc_categories", REQUESTS)
        requests = workspace.table(REQUESTS)
        inactive = (
            workspace.table("voc_categories")
            .filter(is_inactive_sub_issue)
            .select("id", "code")
        )
        delete_ids = inactive.select("id")
        result = referential.propagate_delete(
            workspace.table, "voc_categories", delete_ids, fks
        )
        txn.replace_all(result.tables)

    is_blocked = F.col("outcome") == "blocked"
    report = _with_row_counts(
        result.verdicts,
        "id",
        is_blocked,
        blocking_requests=requests.select("new_sub_issue_id"),
    )
    affected_counts = _with_row_counts(
        result.verdicts,
        "id",
        ~is_blocked,
        nulled_requests=requests.select("current_sub_issue_id"),
        dangling_cases=workspace.table("voc_master").select("sub_issue"),
    )
    return inactive.join(report, "id").join(affected_counts.drop("outcome"), "id")


def propagate_key_change(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Apply the feed's key changes to cases and requests, rejecting key constraint violations.

    Each foreign key's ``on_update`` action determines whether it cascades or blocks the change.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    rekeys = workspace.table("case_changes").filter(F.col("op") == REKEY)
    key_changes = rekeys.select(
        "change_id", "old_id", F.col("id").alias("new_id")
    ).distinct()

    def read_table(name: str) -> DataFrame:
        # The stored sync state is keyed by case id, so it must be rekeyed with the case.
        return workspace.cases() if name == "voc_master" else workspace.table(name)

    with workspace.store.transaction() as txn:
        propagating_fks = (
            fk for fk in foreign_keys if fk.on_update is not ReferentialAction.RESTRICT
        )
        child_tables = {fk.child for fk in propagating_fks if fk.parent == "voc_master"}
        workspace.begin_copy(txn, *child_tables | {"voc_master"})
        result = referential.propagate_key_change(
            read_table, "voc_master", key_changes, foreign_keys
        )
        txn.replace_all(result.tables)
        preserve_tombstones(workspace, txn)
        report = _with_row_counts(
            result.verdicts,
            "old_id",
            F.col("outcome") == "applied",
            requests_moved=workspace.table(REQUESTS).select("voc_master_id"),
            tracking_orphaned=workspace.table("voc_tracking").select("voc_master_id"),
        )
    return report.replace("unknown", "unknown_case", "outcome")


def _with_row_counts(
    outcomes: DataFrame, key: str, condition: Column, **child_keys: DataFrame
) -> DataFrame:
    """Add each single-column table's row count per ``key``, or 0 where ``condition`` is false.

    Only outcomes that match ``condition`` are joined: their keys are unique, while rejected
    requests may contain any number of duplicate keys.
    """
    report = outcomes.filter(condition)
    prefilter = narrowing_to(report.select(key))
    for name, child_df in child_keys.items():
        counts = (
            prefilter(child_df.toDF(key)).groupBy(key).agg(F.count("*").alias(name))
        )
        report = report.join(counts, key, "left")
    full_report = report.unionByName(
        outcomes.filter(~condition), allowMissingColumns=True
    )
    return full_report.fillna(0, list(child_keys)).select(
        *outcomes.columns, *child_keys
    )

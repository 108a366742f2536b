"""Merging changes and approved requests into the stored cases."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.cases import CATEGORY_LEVELS
from caserelay.functions.changes import DELETE, WRITES, is_dated
from caserelay.functions.times import timestamp_literal
from caserelay.operators.picking import latest_per_key
from caserelay.operators.timeline import Timeline, count_before, first_after
from caserelay.operators.updates import update_by_key
from caserelay.plans import SNAPSHOT_TIME
from caserelay.sync.changes import (
    VERSION_ORDER,
    read_current_versions,
    preserve_tombstones,
    merge_changes,
    quarantine_unusable,
    save_versions,
)
from caserelay.sync.enrichment import with_mapping
from caserelay.sync.state import with_stored_state
from caserelay.workspace import Workspace

APPLIED_TYPE_CHANGES = "applied_type_changes"
CASE_VERSIONS = "case_versions"
UNDATED_CHANGES = "undated_changes"


def case_changes_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the raw change feed into the case table, handling deletes and late-arriving rows.

    The sync state is preserved, and invalid changes are quarantined with a reason.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    with workspace.store.transaction() as txn:
        changes = workspace.table("case_changes")
        quarantine = partial(quarantine_unusable, txn, changes)
        workspace.begin_copy(txn, "voc_master", meanwhile=quarantine)
        versions = with_stored_state(read_current_versions(workspace), workspace.store)
        stored = save_versions(txn, merge_changes(versions, changes), all_cases=True)
    return stored.select(
        "id",
        "voc_no",
        "status",
        *CATEGORY_LEVELS,
        "updated_at",
        "run_date",
        "run_status",
        "outcome",
    )


def apply_type_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply each case's latest approved category change and report the old and new codes."""
    workspace = Workspace(spark, data_dir, work_dir)
    with workspace.store.transaction() as txn:
        workspace.begin_copy(txn, "voc_master")
        cases = workspace.table("voc_master")
        requests = workspace.table("voc_type_change_request")
        mapping = workspace.table("voc_mapping")
        type_changes = txn.replace(
            APPLIED_TYPE_CHANGES, get_approved_type_changes(cases, requests, mapping)
        )
        updates = type_changes.select("id", *CATEGORY_LEVELS, "updated_at")
        txn.replace("voc_master", update_by_key(cases, updates, "id").table)
        preserve_tombstones(workspace, txn)
    return type_changes


def get_approved_type_changes(
    cases: DataFrame, requests: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Return the category path from each case's latest approved request, including null levels."""
    approved = requests.filter(
        (F.col("status") == "APPROVED") & F.isnotnull("approved_at")
    ).select(
        F.col("voc_master_id").alias("id"),
        "approved_at",
        F.col("id").alias("request_id"),
        *(F.col(f"new_{level}_id").alias(level) for level in CATEGORY_LEVELS),
    )
    before = with_mapping(cases, mapping).select(
        "id", "updated_at", F.col("cc_code").alias("old_cc_code")
    )
    after = with_mapping(
        latest_per_key(approved, ["id"], ["approved_at", "request_id"]), mapping
    )
    return after.join(before, "id").select(
        "id",
        "request_id",
        *CATEGORY_LEVELS,
        F.greatest("updated_at", "approved_at").alias("updated_at"),
        "old_cc_code",
        F.col("cc_code").alias("new_cc_code"),
    )


def case_version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build and store the SCD Type 2 history of every case from the change feed."""
    workspace = Workspace(spark, data_dir, work_dir)
    changes = workspace.table("case_changes")
    invalid_changes = changes.filter(F.isnull("id") | F.isnull("updated_at"))
    with workspace.store.transaction() as txn:
        txn.replace(UNDATED_CHANGES, invalid_changes.distinct())
        return txn.replace(CASE_VERSIONS, case_versions(changes))


def case_versions(changes: DataFrame) -> DataFrame:
    """Return one row per insert or update, valid until the case's next write, including deletes."""
    writes = changes.filter(is_dated(WRITES)).select(
        "id", *VERSION_ORDER, "op", "voc_no", "status"
    )
    is_version = F.col("op") != DELETE
    ordered = Timeline(writes, "id", VERSION_ORDER).scan(
        writes.distinct(),
        earlier_versions=count_before(is_version),
        valid_to=first_after(F.col("updated_at")),
    )
    return ordered.filter(is_version).select(
        "change_id",
        "id",
        (F.col("earlier_versions") + 1).alias("version_no"),
        "voc_no",
        "status",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def cases_as_of(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    moment: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Return a point-in-time snapshot of the cases in the change feed as of ``moment``.

    Uses the stored version history if it exists, and otherwise derives it from the feed.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    if CASE_VERSIONS in workspace.store:
        versions = workspace.store.read(CASE_VERSIONS)
    else:
        versions = case_versions(workspace.table("case_changes"))
    as_of = timestamp_literal(moment)
    is_valid = (F.col("valid_from") <= as_of) & (
        F.col("is_current") | (F.col("valid_to") > as_of)
    )
    return versions.filter(is_valid).select(
        "id", "version_no", "voc_no", "status", "valid_from"
    )

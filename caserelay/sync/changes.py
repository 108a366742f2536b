"""Merge the change feed into the case table, with the same result for any arrival order.

For each case, the version with the latest ``updated_at`` is kept. Ties go first to a row that did
not come from the change feed, then to the highest ``change_id``. A deleted case is retained as a
tombstone, hidden from readers, so that an older change cannot restore it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caserelay.functions.cases import CATEGORY_LEVELS
from caserelay.functions.changes import DELETE, merge_rejection_reason
from caserelay.operators.defaults import fill_defaults
from caserelay.operators.narrowing import Prefilter, keep_all
from caserelay.operators.picking import latest_per_key
from caserelay.sources.ledger import append_unseen
from caserelay.sources.rules import CASE_DEFAULTS
from caserelay.sources.schemas import get_declared_schema
from caserelay.sources.store import Transaction
from caserelay.workspace import Workspace

CASES = "voc_master"
UNUSABLE_CHANGES = "unusable_changes"

# Case columns that a change record overwrites. The rest, such as the sync state, are preserved.
CARRIED_COLUMNS = (
    "voc_no",
    "status",
    *CATEGORY_LEVELS,
    "created_at",
    "updated_at",
    "is_deleted",
)
VERSION_ORDER = ("updated_at", "change_id")
KEPT = "kept"


def is_tombstone() -> Column:
    """Return whether a version is the tombstone of a deleted case. Never null."""
    return F.col("op").eqNullSafe(DELETE)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per case, with defaults for columns an insert omitted."""
    # Don't default updated_at: every valid change has one, and it determines the version order.
    defaults = {
        name: rule for name, rule in CASE_DEFAULTS.items() if name != "updated_at"
    }
    valid_changes = fill_defaults(
        changes.filter(merge_rejection_reason().isNull()),
        defaults,
        row_key="change_id",
        now=F.col("received_at"),
        omitted="omitted",
    )
    versions = valid_changes.select("id", "change_id", "op", *CARRIED_COLUMNS)
    return latest_per_key(versions, ["id"], VERSION_ORDER)


def quarantine_unusable(pending: Transaction, changes: DataFrame) -> None:
    """Quarantine each change that cannot be merged once, with its rejection ``reason``."""
    rejected = changes.withColumn("reason", merge_rejection_reason()).dropna(
        subset=["reason"]
    )
    append_unseen(pending, UNUSABLE_CHANGES, rejected, "change_id")


def read_current_versions(
    workspace: Workspace, prefilter: Prefilter = keep_all
) -> DataFrame:
    """Read cases and tombstones, each with the ``change_id`` and ``op`` that wrote it, if any."""
    df = workspace.versions(CASES, prefilter)
    if "change_id" not in df.columns:
        null_col = F.lit(None)
        df = df.withColumns(
            {"change_id": null_col.cast("bigint"), "op": null_col.cast("string")}
        )
    return df.select(*get_declared_schema(CASES).fieldNames(), "change_id", "op")


def merge_changes(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest version of each case with its ``outcome``: kept, updated or inserted."""
    change_cols = ("change_id", "op", *CARRIED_COLUMNS)
    latest = get_latest_changes(changes).select(
        "id", F.struct(*change_cols).alias("change")
    )

    change = F.col("change")
    stored_ts = F.col("updated_at")
    wins_tie = (change["updated_at"] == stored_ts) & (
        change["change_id"] > F.col("change_id")
    )
    is_newer = stored_ts.isNull() | (change["updated_at"] > stored_ts) | wins_tie
    was_absent = stored_ts.isNull() | is_tombstone()
    outcome = (
        F.when(is_newer & was_absent, "inserted")
        .when(is_newer, "updated")
        .otherwise(KEPT)
    )
    values = {
        name: F.when(is_newer, change[name]).otherwise(F.col(name))
        for name in change_cols
    }
    merged = versions.join(latest, "id", "full").withColumns(
        {**values, "outcome": outcome}
    )
    return merged.drop("change")


def save_versions(
    pending: Transaction, versions: DataFrame, all_cases: bool
) -> DataFrame:
    """Upsert versions into the case table and return them, excluding tombstones."""
    stored = pending.upsert(
        CASES, versions, ["id"], is_tombstone(), whole_table=all_cases
    )
    return stored.filter(~is_tombstone())


def store_changes(
    workspace: Workspace, pending: Transaction, changes: DataFrame
) -> None:
    """Merge changes into the case table. After the initial load, write only the changed cases."""
    if CASES in workspace.store:
        prefilter = workspace.narrowing_to(changes.select("id"))
        merged = merge_changes(read_current_versions(workspace, prefilter), changes)
        save_versions(pending, merged.filter(F.col("outcome") != KEPT), all_cases=False)
    else:
        workspace.begin_copy(pending, CASES)
        save_versions(
            pending,
            merge_changes(read_current_versions(workspace), changes),
            all_cases=True,
        )


def preserve_tombstones(workspace: Workspace, pending: Transaction) -> None:
    """Copy tombstones into the case table rewritten by ``pending``, unless their id is in use."""
    if CASES in workspace.store and "op" in workspace.store.read(CASES).columns:
        tombstones = read_current_versions(workspace).filter(is_tombstone())
        unmatched_tombstones = tombstones.join(pending.read(CASES), "id", "left_anti")
        save_versions(pending, unmatched_tombstones, all_cases=False)

"""Views of cases as they are presented to the external system."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.cases import SYNCED_PREFIX, has_prefix
from caserelay.functions.envelope import soap_envelope
from caserelay.functions.keys import uuid_key
from caserelay.functions.times import timestamp_literal
from caserelay.operators.narrowing import narrowing_to
from caserelay.sources.arrivals import find_arrivals
from caserelay.sources.scratch import materialize
from caserelay.sources.store import Transaction
from caserelay.sync.enrichment import (
    SUMMARY_COLUMNS,
    get_latest_notes,
    payloads,
    summarise,
    with_latest_note,
    with_status,
)
from caserelay.sync.notes import note_candidates
from caserelay.sync.worker import payloads_for
from caserelay.workspace import Workspace

UNKNOWN_IDS = "unknown_ids"
ENVELOPES = "envelopes"
NOTE_SUMMARY = "note_summary"

SEARCH_PREFIXES = ("C", "c", "_24", "%77", r"C\_")
NOTE_SUMMARY_TIME = datetime(2024, 1, 25)


def case_summary(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    prefix: str = SYNCED_PREFIX,
) -> DataFrame:
    """Summarise cases with their external code, category path, translated status and latest note.

    A case appears once for each combination of its detail, mapping and status rows.
    """
    table = Workspace(spark, data_dir, work_dir).table
    return summarise(
        table("voc_master").filter(has_prefix(prefix)),
        table("voc_detail"),
        table("voc_mapping"),
        table("voc_status"),
        table("voc_tracking"),
    )


def case_payload(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Build the single enriched record that a worker would send for each case.

    ``ids`` is an optional single-column DataFrame of case ids to filter by. Ids with no matching
    case are written to the ``unknown_ids`` table.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    cases = workspace.table("voc_master")
    if ids is None:
        enriched = payloads(
            cases, workspace.table("voc_mapping"), workspace.table("voc_tracking")
        )
    else:
        raw_id = F.col("id")
        requested_ids = (
            ids.toDF("id")
            .select(F.coalesce(uuid_key(raw_id), raw_id).alias("id"))
            .distinct()
        )
        with workspace.store.transaction() as txn:
            txn.replace(UNKNOWN_IDS, requested_ids.join(cases, "id", "left_anti"))
        enriched = payloads_for(
            workspace, cases.join(requested_ids, "id", "left_semi"), requested_ids
        )
    return with_status(enriched, workspace.table("voc_status")).select(
        "id", *SUMMARY_COLUMNS
    )


def case_prefix_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    prefixes: Sequence[str] = SEARCH_PREFIXES,
) -> DataFrame:
    """Select cases by several case-number prefixes, wildcards included, in one scan."""
    cases = Workspace(spark, data_dir, work_dir).table("voc_master")
    matches = F.array(
        *(F.when(has_prefix(prefix), prefix) for prefix in dict.fromkeys(prefixes))
    )
    exploded = cases.select(
        F.explode(matches).alias("search_prefix"), "id", "voc_no", "status"
    )
    return exploded.dropna(subset=["search_prefix"])


def soap_envelope_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export every synced case as a SOAP document, both unescaped and XML-escaped.

    The documents are written to the ``envelopes`` table, which is overwritten on each run.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    synced = workspace.table("voc_master").filter(has_prefix())
    documents = payloads(
        synced, workspace.table("voc_mapping"), workspace.table("voc_tracking")
    ).select(
        "id",
        soap_envelope(escape=False).alias("body"),
        soap_envelope(escape=True).alias("escaped_body"),
    )
    with workspace.store.transaction() as txn:
        return txn.replace(ENVELOPES, documents)


def summary_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    written_since: datetime = NOTE_SUMMARY_TIME,
) -> DataFrame:
    """Incrementally refresh the stored latest-note summary and return rows whose note changed.

    If the summary does not exist, it is bootstrapped from the history before ``written_since``.
    Subsequent refreshes read only the history files that have not been processed yet.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    store = workspace.store
    synced = workspace.table("voc_master").filter(has_prefix())[["id", "voc_no"]]
    arrivals = find_arrivals(
        workspace.source, "voc_tracking", store, f"{NOTE_SUMMARY}_files"
    )
    entries = arrivals.rows if arrivals else workspace.table("voc_tracking").limit(0)
    if NOTE_SUMMARY not in store:
        is_new = F.col("updated_at") >= timestamp_literal(written_since)
        with store.transaction() as txn:
            txn.upsert(
                NOTE_SUMMARY, with_latest_note(synced, entries.filter(~is_new)), ["id"]
            )
        entries = entries.filter(is_new)
    with store.transaction() as txn:
        if arrivals:
            arrivals.record(txn)
        return refresh_note_summary(workspace, txn, synced, entries)


def refresh_note_summary(
    workspace: Workspace, txn: Transaction, cases: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Update the summary to contain exactly ``cases``, and return those with a newer note.

    Cases that are new to the summary may have older history, which is backfilled for them only.
    """
    stored_numbers = workspace.store.read(NOTE_SUMMARY).select(
        "id", F.col("voc_no").alias("held_no")
    )
    case_diff = cases.join(stored_numbers, "id", "full").filter(
        ~F.equal_null("voc_no", "held_no")
    )
    case_diff = materialize(case_diff.withColumn("differs", F.lit(True)))
    new_case_ids = case_diff.filter(F.isnull("held_no")).select(
        F.col("id").alias("voc_master_id")
    )
    if not new_case_ids.isEmpty():
        history = note_candidates(workspace, narrowing_to(new_case_ids))
        new_entries = history.unionByName(new_entries.select(history.columns))

    note = F.struct("created_at", "tracking_id", "detail")
    incoming = materialize(
        get_latest_notes(new_entries, "detail").select("id", note.alias("offered"))
    )
    stored = workspace.store.read(
        NOTE_SUMMARY, narrowing_to(incoming[["id"]].union(case_diff[["id"]]))
    )
    # A case without a note has a struct of nulls, which sorts before every entry.
    refreshed = (
        incoming.join(case_diff, "id", "full")
        .join(
            stored.select("id", F.col("voc_no").alias("same_no"), note.alias("held")),
            "id",
            "left",
        )
        .withColumn("note", F.greatest("held", "offered"))
        .filter(F.col("differs") | (F.col("note") > F.col("held")))
        .select(
            "id",
            F.when(F.col("differs"), F.col("voc_no"))
            .otherwise(F.col("same_no"))
            .alias("voc_no"),
            F.col("held.tracking_id").alias("old_tracking_id"),
            *("note.tracking_id", "note.detail", "note.created_at"),
        )
    )
    changes = txn.replace(f"{NOTE_SUMMARY}_changes", refreshed)
    is_deleted = F.isnull("voc_no")
    txn.upsert(
        NOTE_SUMMARY, changes.drop("old_tracking_id"), ["id"], remove_where=is_deleted
    )
    return changes.filter(~is_deleted & ~F.equal_null("old_tracking_id", "tracking_id"))

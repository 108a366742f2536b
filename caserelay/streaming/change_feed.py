"""Streaming jobs that ingest and monitor the change feed."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caserelay.functions.cases import COMPLETE, has_prefix
from caserelay.functions.changes import defect, is_dated
from caserelay.functions.times import period_number, timestamp_literal
from caserelay.operators.narrowing import narrowing_to
from caserelay.operators.skew import lookup_join
from caserelay.session import run_concurrently
from caserelay.sources.ledger import append_unseen, filter_new_rows
from caserelay.sources.store import Store, Transaction
from caserelay.streaming.runner import DEFAULT_TRIGGER_POLICY, Cadence, StreamJob
from caserelay.sync.dispatcher import TICK_INTERVAL
from caserelay.workspace import Workspace

LANDED_CHANGES = "landed_changes"
QUARANTINED_CHANGES = "quarantined_changes"
MISSED_EDITS = "missed_edits"
BURST_EDITS = "burst_edits"
BURSTS = "edit_bursts"

LANDING_SCHEMA = "change_id bigint, op string, id string, received_day date"
MISSED_EDIT_SCHEMA = """
    change_id bigint, id string, voc_no string,
    run_date timestamp_ntz, updated_at timestamp_ntz, received_at timestamp_ntz
"""
BURST_SCHEMA = """
    id string, burst_start timestamp_ntz, burst_end timestamp_ntz,
    edits bigint, last_change_id bigint, last_status string
"""


def change_landing_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cadence: Cadence = DEFAULT_TRIGGER_POLICY,
) -> DataFrame:
    """Ingest the at-least-once feed exactly once, partitioning by day and quarantining bad rows."""
    workspace = Workspace(spark, data_dir, work_dir)
    job = StreamJob(workspace, "change_landing", cadence)
    job.run(job.feed("case_changes"), land_changes)
    return read_landing_status(workspace.store)


def land_changes(pending: Transaction, changes: DataFrame) -> None:
    """Append changes not yet ingested. Duplicates of a change always route to the same table."""
    validated_df = changes.withColumns(
        {"received_day": F.col("received_at").cast("date"), "reason": defect()}
    )
    dedup_key = ("received_day", "change_id")
    valid_df = validated_df.filter(F.isnull("reason")).drop("reason")
    invalid_df = validated_df.filter(F.isnotnull("reason"))

    def append_valid() -> None:
        new_df = filter_new_rows(pending.store, LANDED_CHANGES, valid_df, *dedup_key)
        pending.append_by_day(LANDED_CHANGES, new_df, "received_day")

    append_invalid = partial(
        append_unseen, pending, QUARANTINED_CHANGES, invalid_df, *dedup_key
    )
    run_concurrently(pending.store.spark, append_valid, append_invalid)


def read_landing_status(store: Store) -> DataFrame:
    """Return each ingested change with its destination and quarantine reason, if any."""
    landed_df = store.read_or_empty(LANDED_CHANGES, LANDING_SCHEMA)
    quarantined_df = store.read_or_empty(
        QUARANTINED_CHANGES, f"{LANDING_SCHEMA}, reason string"
    )
    return landed_df.withColumn("destination", F.lit("landed")).unionByName(
        quarantined_df.withColumn("destination", F.lit("quarantine")),
        allowMissingColumns=True,
    )


def missed_edit_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cadence: Cadence = DEFAULT_TRIGGER_POLICY,
) -> DataFrame:
    """Alert once per late edit that the dispatcher misses because of its case's ``run_date``."""
    workspace = Workspace(spark, data_dir, work_dir)

    def append_alerts(pending: Transaction, edits: DataFrame) -> None:
        new_df = filter_new_rows(workspace.store, MISSED_EDITS, edits, "change_id")
        cases_df = workspace.cases(narrowing_to(edits.select("id")))
        pending.append(
            MISSED_EDITS, find_missed_edits(new_df, cases_df, keys_like=edits)
        )

    job = StreamJob(workspace, "missed_edits", cadence)
    job.run(_read_edit_stream(job, "received_at"), append_alerts)
    return workspace.store.read_or_empty(MISSED_EDITS, MISSED_EDIT_SCHEMA)


def find_missed_edits(
    edits: DataFrame, cases_df: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Return edits made after a completed case's stored version but not after its last send."""
    completed_df = cases_df.filter(
        has_prefix() & (F.col("run_status") == COMPLETE)
    ).select("id", "voc_no", "run_date", F.col("updated_at").alias("stored_at"))
    edited_at = F.col("updated_at")
    is_missed = (edited_at > F.col("stored_at")) & (edited_at <= F.col("run_date"))
    joined_df = lookup_join(edits, completed_df, ["id"], "inner", keys_like=keys_like)
    return joined_df.filter(is_missed).drop("stored_at")


def edit_bursts_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cadence: Cadence = DEFAULT_TRIGGER_POLICY,
) -> DataFrame:
    """Sessionize each case's rapid edits into bursts that need only one send each."""
    workspace = Workspace(spark, data_dir, work_dir)
    job = StreamJob(workspace, "edit_bursts", cadence)
    job.run(_read_edit_stream(job, "status"), update_bursts)
    return workspace.store.read_or_empty(BURSTS, BURST_SCHEMA)


def update_bursts(pending: Transaction, edits: DataFrame) -> None:
    """Merge new edits into stored bursts within the session gap; a late edit may bridge two."""
    new_df = append_unseen(pending, BURST_EDITS, edits, "change_id")
    (min_ts,) = new_df.agg(F.min("updated_at")).first()
    if min_ts is None:
        return
    stored_df = pending.store.read_or_empty(
        BURSTS, BURST_SCHEMA, narrowing_to(new_df.select("id"))
    )
    # burst_end is part of the key, so this predicate is pushed down and skips old files.
    candidates_df = stored_df.filter(
        F.col("burst_end") >= timestamp_literal(min_ts - TICK_INTERVAL)
    )
    updates_df = merge_bursts(
        candidates_df, build_partial_bursts(new_df, TICK_INTERVAL), TICK_INTERVAL
    )
    pending.upsert(
        BURSTS, updates_df, ["id", "burst_end"], remove_where=F.col("absorbed")
    )


def build_partial_bursts(edits: DataFrame, max_gap: timedelta) -> DataFrame:
    """Build one burst per case and ``max_gap``-long bucket, so no gap can exceed ``max_gap``."""
    return (
        edits.groupBy("id", period_number(F.col("updated_at"), max_gap))
        .agg(
            F.min("updated_at").alias("burst_start"),
            F.count("*").alias("edits"),
            F.max(F.struct("updated_at", "change_id", "status")).alias("last"),
        )
        .select("id", "burst_start", "edits", "last.*")
        .toDF(
            "id", "burst_start", "edits", "burst_end", "last_change_id", "last_status"
        )
    )


def merge_bursts(
    stored_df: DataFrame, new_df: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return new or extended bursts, plus the stored bursts they supersede, flagged ``absorbed``.

    Bursts are first merged per case and day, then those near a day boundary are merged across
    days. Each input has at most one row per case and ``max_gap`` interval, which bounds a window
    partition to one day of such rows in the first pass and two rows per day in the second.
    """
    first_day, last_day = (
        F.col(name).cast("date") for name in ("burst_start", "burst_end")
    )
    combined_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
        stored_df.withColumn("is_new", F.lit(False))
    )
    segments_df = combined_df.withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    ).select(
        *("id", "day", "burst_start", "is_new"),
        F.when(F.col("day") == first_day, F.col("edits")).alias("edits"),
        F.struct("burst_end", "last_change_id", "last_status").alias("last"),
        F.when(~F.col("is_new"), F.array("burst_end")).alias("stored_ends"),
    )
    end = F.col("last.burst_end")
    is_within_day = (F.col("burst_start") - max_gap).cast("date") == (
        end + max_gap
    ).cast("date")
    daily_df = _merge_bursts_by_day(segments_df, max_gap).withColumn(
        "day", F.when(is_within_day, F.col("day"))
    )
    merged_df = _merge_bursts_by_day(daily_df, max_gap).filter("is_new")
    return merged_df.withColumn(
        "key", F.explode(F.array_union("stored_ends", F.array(end)))
    ).select(
        *("id", "burst_start", F.col("key").alias("burst_end"), "edits"),
        *(
            "last.last_change_id",
            "last.last_status",
            (F.col("key") != end).alias("absorbed"),
        ),
    )


def _merge_bursts_by_day(df: DataFrame, max_gap: timedelta) -> DataFrame:
    window = Window.partitionBy("id", "day").orderBy("burst_start", "last")
    prev_max_end = F.max("last.burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = df.withColumn(
        "opens", F.col("burst_start") - prev_max_end > max_gap
    ).withColumn("burst_no", F.count_if("opens").over(window))
    return numbered_df.groupBy("id", "day", "burst_no").agg(
        F.min("burst_start").alias("burst_start"),
        F.bool_or("is_new").alias("is_new"),
        F.sum("edits").alias("edits"),
        F.max("last").alias("last"),
        F.flatten(F.collect_list("stored_ends")).alias("stored_ends"),
    )


def _read_edit_stream(job: StreamJob, *extra_columns: str) -> DataFrame:
    changes = job.feed(
        "case_changes", "change_id", "op", "id", "updated_at", *extra_columns
    )
    return changes.filter(is_dated()).drop("op")

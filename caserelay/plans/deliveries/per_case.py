"""Per-case analysis of delivery attempts against other attempts, edits and tracking history.

As-of joins union both event types into one timeline and forward- or backward-fill the nearest
match. This avoids a pairwise join, so the cost of a busy case scales only with its row count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.attempts import is_accepted, is_delivered, is_finished
from caserelay.functions.cases import has_prefix
from caserelay.functions.changes import is_dated
from caserelay.functions.times import millis_between
from caserelay.operators.timeline import (
    Scan,
    Timeline,
    count_before,
    first_after,
    last_before,
)
from caserelay.sync.attempt_log import deduplicate_attempts
from caserelay.workspace import Workspace

CASE_KEY = "voc_master_id"
LAG_TARGET = timedelta(hours=1)


def retry_episodes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group each case's attempts into retry episodes that end in a success."""
    return group_retry_episodes(
        Workspace(spark, data_dir, work_dir).table("delivery_attempts")
    )


def group_retry_episodes(attempts: DataFrame) -> DataFrame:
    """Sessionize finished attempts, splitting after each success.

    Trailing failures form an open episode.
    """
    finished = attempts.filter(is_finished())
    unique_attempts = deduplicate_attempts(
        finished, CASE_KEY, "started_at", "finished_at", is_accepted().alias("accepted")
    )
    ordered = Timeline(finished, CASE_KEY, ["started_at", "attempt_id"]).scan(
        unique_attempts, earlier_successes=count_before(F.col("accepted"))
    )
    return ordered.groupBy(
        CASE_KEY, (F.col("earlier_successes") + 1).alias("episode_no")
    ).agg(
        F.count("*").alias("attempts"),
        F.min("started_at").alias("first_started_at"),
        F.max("finished_at").alias("last_finished_at"),
        F.bool_or("accepted").alias("delivered"),
    )


def duplicate_sends(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find deliveries that repeated the previous one with no edit in between."""
    read_table = Workspace(spark, data_dir, work_dir).table
    return find_duplicate_deliveries(
        read_table("delivery_attempts"), read_table("case_changes")
    )


def find_duplicate_deliveries(attempts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return deliveries whose case was not edited since the previous delivery.

    An edit made exactly at a delivery's start time counts as included in that delivery.
    """
    deliveries = attempts.filter(is_delivered())
    delivery = F.struct("attempt_id", "at", "message_seq")
    ordered = _scan_with_attempts(
        _select_edit_events(changes),
        _select_attempt_events(deliveries, "message_seq"),
        previous=last_before(F.when(F.isnotnull("attempt_id"), delivery)),
        edited_at=last_before(F.when(F.isnull("attempt_id"), F.col("at"))),
    )
    is_unedited = F.isnull("edited_at") | (F.col("edited_at") <= F.col("previous.at"))
    return ordered.filter(
        F.isnotnull("attempt_id") & F.isnotnull("previous") & is_unedited
    ).select(
        "attempt_id",
        CASE_KEY,
        F.col("previous.attempt_id").alias("previous_attempt_id"),
        millis_between(F.col("previous.at"), F.col("at")).alias("gap_ms"),
        (F.col("message_seq") == F.col("previous.message_seq")).alias("same_message"),
    )


def sync_lag_per_change(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure how long each edit took to reach the external system."""
    read_table = Workspace(spark, data_dir, work_dir).table
    return compute_sync_lags(
        read_table("case_changes"), read_table("delivery_attempts")
    )


def compute_sync_lags(changes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Match each edit of a synced case to the first delivery started at or after it, if any."""
    delivery = F.when(F.isnotnull("attempt_id"), F.struct("attempt_id", "finished_at"))
    ordered = _scan_with_attempts(
        _select_edit_events(changes.filter(has_prefix())),
        _select_attempt_events(attempts.filter(is_delivered()), "finished_at"),
        delivery=first_after(delivery),
    )
    return ordered.filter(F.isnull("attempt_id")).select(
        F.col("event_id").alias("change_id"),
        F.col(CASE_KEY).alias("id"),
        F.col("at").alias("updated_at"),
        "delivery.attempt_id",
        F.col("delivery.finished_at").alias("delivered_at"),
        millis_between(F.col("at"), F.col("delivery.finished_at")).alias("lag_ms"),
    )


def sync_freshness_daily(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    target: timedelta = LAG_TARGET,
) -> DataFrame:
    """Report daily counts of on-time, late and undelivered edits."""
    lag = F.col("delivered_at") - F.col("updated_at")
    return (
        sync_lag_per_change(spark, data_dir, work_dir)
        .groupBy(F.col("updated_at").cast("date").alias("edit_day"))
        .agg(
            F.count("*").alias("edits"),
            F.count_if(lag <= target).alias("on_time"),
            F.count_if(lag > target).alias("late"),
            F.count_if(lag.isNull()).alias("undelivered"),
        )
        .withColumn("on_time_share", F.col("on_time") / F.col("edits"))
    )


def note_at_send_time(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the case's latest tracking note as of the start of each logged attempt."""
    read_table = Workspace(spark, data_dir, work_dir).table
    return join_notes_as_of_attempt(
        read_table("delivery_attempts"), read_table("voc_tracking")
    )


def join_notes_as_of_attempt(attempts: DataFrame, tracking: DataFrame) -> DataFrame:
    """Join each attempt to the latest note created at or before its start, with no lookback limit.

    The timeline scan carries only ids and timestamps. The note text is joined afterwards.
    """
    notes = tracking.select(
        CASE_KEY, F.col("created_at").alias("at"), F.col("id").alias("event_id")
    )
    note = F.struct(
        F.col("event_id").alias("tracking_id"), F.col("at").alias("note_at")
    )
    ordered = _scan_with_attempts(
        notes,
        _select_attempt_events(attempts),
        events_repeat=False,
        note=last_before(F.when(F.isnull("attempt_id"), note)),
    )
    matched = ordered.filter(F.isnotnull("attempt_id")).select(
        "attempt_id", CASE_KEY, "at", "note.*"
    )
    # Both sides are plain shuffles, so AQE can split skewed partitions if many attempts share a note.
    note_texts = tracking.select(F.col("id").alias("tracking_id"), "detail")
    return matched.join(note_texts, "tracking_id", "left").select(
        "attempt_id",
        CASE_KEY,
        F.col("at").alias("started_at"),
        "tracking_id",
        "detail",
        "note_at",
    )


def _select_edit_events(changes: DataFrame) -> DataFrame:
    edits = changes.filter(is_dated()).select("id", "updated_at", "change_id")
    return edits.toDF(CASE_KEY, "at", "event_id")


def _select_attempt_events(attempts: DataFrame, *extra_cols: str | Column) -> DataFrame:
    return attempts.select(
        CASE_KEY, F.col("started_at").alias("at"), "attempt_id", *extra_cols
    )


def _scan_with_attempts(
    events: DataFrame, attempts: DataFrame, events_repeat: bool = True, **scans: Scan
) -> DataFrame:
    """Scan the deduplicated union of events and attempts in time order.

    Events have a null ``attempt_id``, so they sort before attempts with the same timestamp.
    """
    timeline = Timeline(
        events.unionByName(attempts, allowMissingColumns=True),
        CASE_KEY,
        ["at", "attempt_id", "event_id"],
    )
    deduped = events.distinct() if events_repeat else events
    return timeline.scan(
        deduped.unionByName(attempts.distinct(), allowMissingColumns=True), **scans
    )

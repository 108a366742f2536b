"""Streaming jobs that monitor the queue and the delivery attempt log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.attempts import is_accepted, is_finished
from caserelay.functions.times import hour_number, hour_start, period_number
from caserelay.operators.narrowing import prefilter_if_large
from caserelay.sources.ledger import add_to_totals, append_unseen, in_batch_range
from caserelay.sources.scratch import temporary_copy
from caserelay.sources.store import Transaction
from caserelay.streaming.runner import DEFAULT_TRIGGER_POLICY, Cadence, StreamJob
from caserelay.sync.triage import parse_messages
from caserelay.workspace import Workspace

INTAKE_CASES = "intake_cases"
INTAKE_HOURS = "intake_hours"
COUNTED_ATTEMPTS = "counted_attempts"
ATTEMPT_WINDOWS = "attempt_windows"
FAILURE_ALERTS = "failure_alerts"
MESSAGE_DEQUEUES = "message_takes"
UNSERVED_MESSAGES = "unserved_messages"

INTAKE_SCHEMA = "hour int, messages bigint, unusable bigint, ghosts bigint, known bigint, cases bigint"
ALERT_SCHEMA = """
    window_start timestamp_ntz, window_end timestamp_ntz,
    attempts bigint, failures bigint, failure_share double
"""
UNSERVED_SCHEMA = (
    "seq bigint, enqueued_at timestamp_ntz, deadline timestamp_ntz, payload string"
)

ALERT_WINDOW = timedelta(minutes=15)
ALERT_SLIDE = timedelta(minutes=5)
ALERT_MIN_ATTEMPTS = 3
SERVICE_TIME = timedelta(minutes=15)


def queue_intake_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cadence: Cadence = DEFAULT_TRIGGER_POLICY,
) -> DataFrame:
    """Track hourly queue metrics: volume, invalid messages and messages with no matching case."""
    workspace = Workspace(spark, data_dir, work_dir)

    def process_batch(pending: Transaction, batch_df: DataFrame) -> None:
        with temporary_copy(
            count_hourly_messages(batch_df, workspace.table("voc_master"))
        ) as counts_df:
            update_intake_counts(pending, counts_df)

    job = StreamJob(workspace, "queue_intake", cadence)
    job.run(job.feed("queue_messages", "enqueued_at", "payload"), process_batch)
    hourly_df = workspace.store.read_or_empty(INTAKE_HOURS, INTAKE_SCHEMA)
    return hourly_df.select(hour_start(F.col("hour")).alias("hour_start"), "*").drop(
        "hour"
    )


def count_hourly_messages(messages_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Count messages per ``hour`` and ``case_id``, and classify each group by ``kind``."""
    parsed_df = parse_messages(messages_df)
    ids_df = prefilter_if_large(
        cases_df.select(F.col("id").alias("case_id")), parsed_df.select("case_id")
    )
    known_cases_df = ids_df.withColumn("stored", F.lit(True))
    kind = F.when(F.isnull("case_id"), "unusable").when(F.col("stored"), "known")
    return (
        parsed_df.groupBy(hour_number(F.col("enqueued_at")).alias("hour"), "case_id")
        .count()
        .join(known_cases_df, "case_id", "left")
        .select("hour", "case_id", kind.otherwise("ghosts").alias("kind"), "count")
    )


def update_intake_counts(pending: Transaction, counts_df: DataFrame) -> None:
    """Add a batch to the hourly totals, counting each distinct case once per hour."""
    known_cases_df = counts_df.filter(F.col("kind") == "known").select(
        "hour", "case_id"
    )
    new_cases_df = append_unseen(
        pending, INTAKE_CASES, known_cases_df, "hour", "case_id"
    )
    hourly_df = (
        counts_df.union(
            new_cases_df.select("hour", "case_id", F.lit("cases"), F.lit(1))
        )
        .groupBy("hour")
        .pivot("kind", ["unusable", "ghosts", "known", "cases"])
        .sum("count")
        .fillna(0)
        .withColumn("messages", F.col("unusable") + F.col("ghosts") + F.col("known"))
    )
    add_to_totals(pending, INTAKE_HOURS, hourly_df, "hour")


def failure_alert_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cadence: Cadence = DEFAULT_TRIGGER_POLICY,
) -> DataFrame:
    """Alert on 15-minute sliding windows in which more than half of delivery attempts fail."""
    workspace = Workspace(spark, data_dir, work_dir)
    job = StreamJob(workspace, "failure_alerts", cadence)
    attempts_df = job.feed(
        "delivery_attempts", "attempt_id", "finished_at", "http_status"
    )
    job.run(attempts_df.filter(is_finished()), update_alerts)
    return workspace.store.read_or_empty(FAILURE_ALERTS, ALERT_SCHEMA)


def update_alerts(pending: Transaction, finished: DataFrame) -> None:
    """Add new attempts to their event-time windows, however late, and raise or clear alerts."""
    new_df = append_unseen(pending, COUNTED_ATTEMPTS, finished, "attempt_id")
    duration, slide = (
        f"{td.total_seconds():.0f} seconds" for td in (ALERT_WINDOW, ALERT_SLIDE)
    )
    counts_df = new_df.groupBy(
        F.window("finished_at", duration, slide).start.alias("window_start")
    ).agg(F.count("*").alias("attempts"), F.count_if(~is_accepted()).alias("failures"))
    windows_df = add_to_totals(
        pending, ATTEMPT_WINDOWS, counts_df, "window_start"
    ).withColumns(
        {
            "window_end": F.col("window_start") + ALERT_WINDOW,
            "failure_share": F.col("failures") / F.col("attempts"),
        }
    )
    is_alert = (F.col("attempts") >= ALERT_MIN_ATTEMPTS) & (
        F.col("failure_share") > 0.5
    )
    pending.upsert(FAILURE_ALERTS, windows_df, ["window_start"], remove_where=~is_alert)


def unserved_messages_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cadence: Cadence = DEFAULT_TRIGGER_POLICY,
) -> DataFrame:
    """Join the queue to the attempt log and track messages with no attempt within 15 minutes."""
    workspace = Workspace(spark, data_dir, work_dir)
    job = StreamJob(workspace, "unserved_messages", cadence)
    starts_df = job.feed("delivery_attempts", "message_seq", "started_at").toDF(
        "seq", "started_at"
    )
    events = job.feed("queue_messages").unionByName(starts_df, allowMissingColumns=True)
    job.run(events, update_unserved)
    return workspace.store.read_or_empty(UNSERVED_MESSAGES, UNSERVED_SCHEMA)


def update_unserved(pending: Transaction, events: DataFrame) -> None:
    """Check new and stored messages against all attempts so far, regardless of arrival order.

    Attempts are bucketed into periods of length ``SERVICE_TIME``. A message's service window
    covers the start or end of every period it overlaps, so only the first and last attempt in
    each period are needed, regardless of the number of retries.
    """
    new_dequeues_df = (
        events.filter(F.isnotnull("started_at"))
        .groupBy(
            "seq", period_number(F.col("started_at"), SERVICE_TIME).alias("period")
        )
        .agg(
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
        )
    )
    pending.append(MESSAGE_DEQUEUES, new_dequeues_df)

    stored_df = pending.store.read_or_empty(UNSERVED_MESSAGES, UNSERVED_SCHEMA)
    new_messages_df = events.filter(F.isnotnull("enqueued_at")).select(
        "seq",
        "enqueued_at",
        (F.col("enqueued_at") + SERVICE_TIME).alias("deadline"),
        "payload",
    )
    in_seq_range = in_batch_range(events, "seq")
    unserved_df, dequeues_df = (
        prefilter_if_large(df.filter(in_seq_range), events.select("seq"))
        for df in (stored_df, pending.read(MESSAGE_DEQUEUES))
    )
    candidates_df = new_messages_df.withColumn("is_new", F.lit(True)).unionByName(
        unserved_df, allowMissingColumns=True
    )
    first_on_time, last_on_time = (
        F.col(name).between(F.col("enqueued_at"), F.col("deadline"))
        for name in ("first_start", "last_start")
    )
    status_df = (
        candidates_df.join(dequeues_df, "seq", "left")
        .groupBy(*candidates_df.columns)
        .agg(F.bool_or(first_on_time | last_on_time).eqNullSafe(True).alias("served"))
    )
    updates_df = status_df.filter(F.col("served") == F.isnull("is_new")).drop("is_new")
    pending.upsert(UNSERVED_MESSAGES, updates_df, ["seq"], remove_where=F.col("served"))

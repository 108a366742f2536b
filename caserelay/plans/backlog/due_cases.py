"""Reports on cases awaiting dispatch."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.attempts import is_accepted, is_finished
from caserelay.functions.cases import (
    ERROR,
    has_prefix,
    is_claimed,
    is_due,
    is_out_of_date,
)
from caserelay.functions.times import seconds_between, timestamp_literal
from caserelay.operators.numbering import NumberedRows, number_rows
from caserelay.operators.picking import latest_per_key
from caserelay.operators.skew import lookup_join
from caserelay.plans import SNAPSHOT_TIME
from caserelay.sync.attempt_log import deduplicate_attempts
from caserelay.sync.dispatcher import BATCH_SIZE, QUEUE_ORDER, TICK_INTERVAL
from caserelay.sync.enrichment import with_mapping
from caserelay.sync.jobs import RUNNING
from caserelay.workspace import Workspace


def in_flight_count(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count in-flight cases and jobs, with an idle flag for each table."""
    workspace = Workspace(spark, data_dir, work_dir)
    job_counts = count_in_flight(
        "job_records", workspace.table("job_records"), F.col("status") == RUNNING
    )
    return count_in_flight("voc_master", workspace.cases(), is_claimed()).union(
        job_counts
    )


def count_in_flight(table_name: str, df: DataFrame, is_running: Column) -> DataFrame:
    """Return total and in-flight counts as a single row, even for an empty table."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("total_rows"),
        F.count_if(is_running).alias("in_flight"),
        (F.count_if(is_running) == 0).alias("is_idle"),
    )


def due_backlog_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Report backlog size and age by cause and business status."""
    return summarise_backlog_by_cause(Workspace(spark, data_dir, work_dir).cases(), now)


def summarise_backlog_by_cause(cases: DataFrame, now: datetime) -> DataFrame:
    """Aggregate due cases by first matching reason and status.

    Wait time is clamped to zero for cases updated after ``now``.
    """
    reason = (
        F.when(F.col("run_status") == ERROR, "failed")
        .when(is_claimed(), "in_flight")
        .when(F.isnull("run_date"), "never_sent")
        .otherwise("changed")
    )
    now_ts = timestamp_literal(now)
    wait_seconds = seconds_between(F.least("updated_at", now_ts), now_ts)
    groups = cases.filter(is_due()).groupBy(reason.alias("reason"), "status")
    return groups.agg(
        F.count("*").alias("cases"),
        F.count_if("is_deleted").alias("soft_deleted"),
        F.min("updated_at").alias("oldest_updated_at"),
        (F.sum(wait_seconds).cast("double") / F.count("*") / 3600).alias(
            "mean_wait_hours"
        ),
    )


def backlog_queue_positions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return each due case's queue position and the earliest tick that can dispatch it."""
    queue = assign_queue_positions(Workspace(spark, data_dir, work_dir).cases())
    ticks_ahead = F.floor((F.col("queue_position") - 1) / batch_size)
    tick_at = timestamp_literal(now) + F.lit(TICK_INTERVAL) * ticks_ahead
    return queue.rows.withColumn("tick_at", tick_at)


def assign_queue_positions(cases: DataFrame) -> NumberedRows:
    """Number the due cases in dispatch order."""
    due_cases = cases.filter(is_due()).select("id", "voc_no", "updated_at")
    return number_rows(due_cases, QUEUE_ORDER, "queue_position")


def queue_blockers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    min_streak: int = 2,
) -> DataFrame:
    """Find due cases that fail repeatedly, and count the newer cases each one can starve."""
    workspace = Workspace(spark, data_dir, work_dir)
    queue = assign_queue_positions(workspace.cases())
    streaks = compute_failure_streaks(workspace.table("delivery_attempts"))
    return queue.rows.join(streaks.filter(F.col("streak") >= min_streak), "id").select(
        "id",
        "voc_no",
        "streak",
        "failing_since",
        F.col("http_status").alias("last_http_status"),
        (queue.total - F.col("queue_position")).alias("cases_behind"),
    )


def compute_failure_streaks(attempts: DataFrame) -> DataFrame:
    """Summarise each case's failures since its last success: count, start and latest attempt."""
    finished = attempts.filter(is_finished()).withColumnRenamed("voc_master_id", "id")
    order_cols = ["started_at", "attempt_id"]
    sort_key = F.struct(*order_cols)
    successes = (
        finished.filter(is_accepted())
        .groupBy("id")
        .agg(F.max(sort_key).alias("success"))
    )
    failures = finished.filter(~is_accepted())
    deduplicated = deduplicate_attempts(failures, "id", "started_at", "http_status")
    streak_failures = lookup_join(
        deduplicated, successes, ["id"], keys_like=failures
    ).filter(F.isnull("success") | (sort_key > F.col("success")))
    agg_exprs = F.count("*").alias("streak"), F.min("started_at").alias("failing_since")
    return latest_per_key(
        streak_failures.drop("success"), ["id"], order_cols, *agg_exprs
    )


def sync_coverage_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report sync coverage by request type and topic, with subtotals."""
    workspace = Workspace(spark, data_dir, work_dir)
    return compute_coverage_by_category(
        workspace.cases(), workspace.table("voc_mapping")
    )


def compute_coverage_by_category(cases: DataFrame, mapping: DataFrame) -> DataFrame:
    """Roll up in-scope case counts by topic, by request type and overall.

    The ``grain`` column distinguishes subtotal rows from null categories.
    """
    metrics = {
        "cases": F.lit(True),
        "due_cases": is_out_of_date(),
        "failed_cases": F.col("run_status") == ERROR,
        "uncoded_cases": F.isnull("cc_code") | (F.col("cc_code") == ""),
    }
    topic_counts = (
        with_mapping(cases.filter(has_prefix()), mapping)
        .groupBy("request_type", "topic")
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in metrics.items())
        )
    )
    grain = F.get(
        F.lit(["topic", "request_type", "total"]), F.bit_count(F.grouping_id())
    )
    totals = topic_counts.rollup("request_type", "topic").agg(
        grain.alias("grain"), *(F.sum(name).alias(name) for name in metrics)
    )
    coverage = (F.col("cases") - F.col("due_cases")) / F.col("cases")
    return totals.select(
        "grain", "request_type", "topic", *metrics, coverage.alias("in_sync_share")
    )

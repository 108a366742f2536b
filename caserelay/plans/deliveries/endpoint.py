"""Reports on endpoint health, latency and rate limit compliance."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.attempts import is_accepted, is_delivered, is_finished
from caserelay.functions.replies import classify_reply
from caserelay.functions.times import hour_number, hour_start, millis_between
from caserelay.operators.numbering import number_rows
from caserelay.operators.skew import lookup_join
from caserelay.operators.timeline import Timeline, last_before
from caserelay.sync.attempt_log import deduplicate_attempts
from caserelay.sync.delivery import MIN_ATTEMPT_TIME
from caserelay.workspace import Workspace

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def delivery_health_daily(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report daily delivery volume, failure types and response latency."""
    return compute_daily_health(
        Workspace(spark, data_dir, work_dir).table("delivery_attempts")
    )


def compute_daily_health(attempts: DataFrame) -> DataFrame:
    """Aggregate daily delivery metrics, counting each attempt under exactly one outcome.

    Interrupted attempts are excluded from the success rate.
    """
    outcome_conditions = {
        "interrupted": ~is_finished(),
        "no_reply": is_finished() & F.isnull("http_status"),
        "succeeded": is_delivered(),
        "http_failed": is_finished() & F.isnotnull("http_status") & ~is_accepted(),
    }
    day = F.col("started_at").cast("date").alias("attempt_day")
    deduplicated = deduplicate_attempts(
        attempts, day, "voc_master_id", "finished_at", "http_status", "reply_ms"
    )
    return deduplicated.groupBy("attempt_day").agg(
        F.count("*").alias("attempts"),
        F.count_distinct("voc_master_id").alias("cases"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in outcome_conditions.items()
        ),
        F.try_divide(F.count_if(is_delivered()), F.count_if(is_finished())).alias(
            "success_rate"
        ),
        F.avg("reply_ms").alias("mean_reply_ms"),
    )


def endpoint_outages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report endpoint outages and the number of cases affected by each."""
    return find_outages(Workspace(spark, data_dir, work_dir).table("delivery_attempts"))


def find_outages(attempts: DataFrame) -> DataFrame:
    """Return periods of consecutive clock hours in which over half the finished attempts failed."""
    finished = attempts.filter(is_finished()).withColumns(
        {"hour": hour_number(F.col("started_at")), "failed": ~is_accepted()}
    )
    failing_hours = (
        deduplicate_attempts(finished, "hour", "failed")
        .groupBy("hour")
        .agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"))
        .filter(F.col("failures") * 2 > F.col("attempts"))
    )
    # Gaps and islands: hour minus rank is constant across consecutive failing hours.
    outage_hours = number_rows(failing_hours, ["hour"], "rank").rows.withColumn(
        "outage", F.col("hour") - F.col("rank")
    )
    failures = finished.filter("failed").select("hour", "voc_master_id")
    affected_case_counts = (
        lookup_join(
            failures.distinct(),
            outage_hours.select("hour", "outage"),
            ["hour"],
            "inner",
        )
        .groupBy("outage")
        .agg(F.count_distinct("voc_master_id").alias("cases_hit"))
    )
    outages = outage_hours.groupBy("outage").agg(
        hour_start(F.min("hour")).alias("outage_start"),
        hour_start(F.max("hour") + 1).alias("outage_end"),
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
    )
    return outages.join(affected_case_counts, "outage").drop("outage")


def pacing_audit(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    min_gap: timedelta = MIN_ATTEMPT_TIME,
) -> DataFrame:
    """Check the log against the rate limit: one call at a time per worker, ten seconds apart."""
    return find_rate_limit_violations(
        Workspace(spark, data_dir, work_dir).table("delivery_attempts"), min_gap
    )


def find_rate_limit_violations(
    attempts: DataFrame, min_gap: timedelta = MIN_ATTEMPT_TIME
) -> DataFrame:
    """Return attempts that started too soon after, or overlapped, their worker's previous one."""
    with_previous = Timeline(attempts, "worker", ["started_at", "attempt_id"]).scan(
        deduplicate_attempts(attempts, "worker", "started_at", "finished_at"),
        previous=last_before(F.struct("attempt_id", "started_at", "finished_at")),
    )
    start = F.col("started_at")
    previous_start = F.col("previous.started_at")
    flagged = with_previous.select(
        "attempt_id",
        "worker",
        F.col("previous.attempt_id").alias("previous_attempt_id"),
        millis_between(previous_start, start).alias("gap_ms"),
        (start - previous_start < min_gap).alias("too_soon"),
        (start < F.col("previous.finished_at")).eqNullSafe(True).alias("overlapped"),
    )
    return flagged.filter(F.col("too_soon") | F.col("overlapped"))


def silent_fault_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find deliveries marked complete although the response was a SOAP fault or unparseable."""
    return find_silent_faults(
        Workspace(spark, data_dir, work_dir).table("delivery_attempts")
    )


def find_silent_faults(attempts: DataFrame) -> DataFrame:
    """Return accepted attempts whose response body is a SOAP fault or cannot be parsed.

    Bodies are parsed before deduplication so that only the findings are shuffled.
    """
    responses = attempts.filter(is_accepted() & (F.col("response_body") != ""))
    parsed = responses.withColumn("reply", classify_reply(F.col("response_body")))
    return deduplicate_attempts(
        parsed.filter(F.isnotnull("reply.finding")), "voc_master_id", "reply.*"
    )


def reply_time_quantiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the endpoint's median and tail latency per day, per month and overall."""
    return estimate_latency_quantiles(
        Workspace(spark, data_dir, work_dir).table("delivery_attempts")
    )


def estimate_latency_quantiles(attempts: DataFrame) -> DataFrame:
    """Compute approximate latency quantiles per day, per month and overall.

    Each task builds a small sketch per period, which avoids shuffling all of a period's rows to
    one partition.
    """
    day = F.col("started_at").cast("date").alias("day")
    responses = deduplicate_attempts(
        attempts.filter(F.isnotnull("reply_ms")), day, "reply_ms"
    )
    latencies_by_period = responses.withColumns(
        {"month": F.trunc("day", "month"), "total": F.lit(None).cast("date")}
    ).unpivot("reply_ms", ["day", "month", "total"], "grain", "period_start")
    quantiles = F.percentile_approx(
        "reply_ms", list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return latencies_by_period.groupBy("grain", "period_start").agg(
        F.count("*").alias("replies"),
        *(quantiles[index].alias(name) for index, name in enumerate(LATENCY_QUANTILES)),
    )

"""Reports on sync load derived from the case history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.times import seconds_between
from caserelay.operators.timeline import Timeline, last_before
from caserelay.sources.scratch import materialize
from caserelay.workspace import Workspace

ACTIVITY_WINDOW_DAYS = (1, 7, 30)
# Sketches with 2^14 registers have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def status_transitions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report business status transition counts and the time spent in the preceding status."""
    return compute_status_transitions(
        Workspace(spark, data_dir, work_dir).table("voc_tracking")
    )


def compute_status_transitions(tracking: DataFrame) -> DataFrame:
    """Aggregate transition counts and durations by source and target status.

    Consecutive entries with the same status form one period, which ends at the next status change.
    """
    entries = tracking.select("voc_master_id", "created_at", "id", "status")
    timeline = Timeline(entries, "voc_master_id", ["created_at", "id"])
    with_previous = timeline.scan(entries, from_status=last_before(F.col("status")))
    status_changes = with_previous.filter(
        ~F.col("status").eqNullSafe(F.col("from_status"))
    )
    if timeline.long_keys:
        # A sliced scan reads its input twice, so chaining two would read the history four times.
        status_changes = materialize(status_changes)
    transitions = timeline.scan(status_changes, since=last_before(F.col("created_at")))
    duration_seconds = seconds_between(F.col("since"), F.col("created_at"))
    return (
        transitions.filter(F.isnotnull("since"))
        .groupBy("from_status", F.col("status").alias("to_status"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("voc_master_id").alias("cases"),
            (F.sum(duration_seconds).cast("double") / F.count("*") / 3600).alias(
                "mean_hours"
            ),
            (F.max(duration_seconds).cast("double") / 3600).alias("max_hours"),
        )
    )


def active_cases_estimate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct cases with new history entries over rolling 1, 7 and 30-day windows."""
    return estimate_rolling_active_cases(
        Workspace(spark, data_dir, work_dir).table("voc_tracking")
    )


def estimate_rolling_active_cases(tracking: DataFrame) -> DataFrame:
    """Estimate rolling distinct case counts in one scan by merging daily HyperLogLog sketches."""
    sketches = tracking.groupBy(F.col("created_at").cast("date").alias("day")).agg(
        F.count("*").alias("entries"),
        F.hll_sketch_agg("voc_master_id", HLL_LG_CONFIG_K).alias("sketch"),
    )
    age = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.lit(list(range(max(ACTIVITY_WINDOW_DAYS)))))
    )
    window_sketches = {
        f"cases_{window_days}d": F.hll_union_agg(
            F.when(age < window_days, F.col("sketch"))
        )
        for window_days in ACTIVITY_WINDOW_DAYS
    }
    return (
        exploded.groupBy(F.date_add("day", age).alias("activity_day"))
        .agg(
            F.max(F.when(age == 0, F.col("entries"))).alias("entries"),
            *(
                F.hll_sketch_estimate(hll).alias(name)
                for name, hll in window_sketches.items()
            ),
        )
        .filter(F.isnotnull("entries"))
    )


def tracking_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    one_in: int = 200,
) -> DataFrame:
    """Find cases and staff codes that account for at least ``1 / one_in`` of history entries."""
    tracking = Workspace(spark, data_dir, work_dir).table("voc_tracking")
    return find_heavy_hitters(tracking, ["voc_master_id", "created_by"], one_in)


def find_heavy_hitters(df: DataFrame, columns: list[str], one_in: int) -> DataFrame:
    """Return the heavy hitters in each string column without shuffling infrequent values.

    A Misra-Gries pass yields at most ``2 * one_in`` candidates per column, with no false
    negatives. A second pass counts only those candidates, so ``estimated_rows`` is exact.
    """
    candidates = df.freqItems(columns, support=1 / (2 * one_in)).first()
    candidate_cols = [
        F.when(F.col(name).isin(values), F.col(name)).alias(name)
        for name, values in zip(columns, candidates)
    ]
    return (
        df.select(*candidate_cols)
        .unpivot([], columns, "column_name", "key_value")
        .filter(F.isnotnull("key_value"))
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("estimated_rows") * one_in >= df.count())
    )

"""Forecast arrivals of synced cases for dispatcher and worker capacity planning."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.cases import has_prefix
from caserelay.functions.times import EPOCH, hour_number, hour_start
from caserelay.sources.scratch import materialize
from caserelay.workspace import Workspace

FORECAST_START = datetime(2024, 1, 25)
FORECAST_HOURS = 168
# Estimate the level over a trailing window of this many days, so that it tracks growth.
LEVEL_DAYS = 28


def case_intake_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    start: datetime = FORECAST_START,
) -> DataFrame:
    """Forecast a week of hourly arrivals of synced cases from the history before ``start``."""
    cases = Workspace(spark, data_dir, work_dir).table("voc_master")
    return forecast_arrivals(cases.filter(has_prefix()), start)


def forecast_arrivals(
    cases: DataFrame, start: datetime, hours: int = FORECAST_HOURS
) -> DataFrame:
    """Forecast hourly arrivals as recent daily level * weekday factor * hour-of-day share.

    The level and weekday factors are medians over days, so they are robust to a spike in cases
    from a single mass outage.
    """
    spark = cases.sparkSession
    start_hour = (start - EPOCH) // timedelta(hours=1)
    hour = F.col("hour")
    calendar_columns = {
        "day": F.floor(hour / 24),
        "weekday": F.pmod(F.floor(hour / 24), F.lit(7)),
        "hour_of_day": F.pmod(hour, F.lit(24)),
    }
    counts = cases.groupBy(hour_number(F.col("created_at")).alias("hour")).count()
    hourly_counts = materialize(counts.withColumnRenamed("count", "cases"))
    history = hourly_counts.filter(hour < start_hour).withColumns(calendar_columns)

    total, earliest_day = history.agg(F.sum("cases"), F.min("day")).first()
    shares = history.groupBy("hour_of_day").agg(
        (F.sum("cases") / (total or 1)).alias("share")
    )
    start_day = start_hour // 24
    daily_counts = (
        spark.range(start_day if earliest_day is None else earliest_day, start_day)
        .select(F.col("id").alias("day"), F.pmod("id", F.lit(7)).alias("weekday"))
        .join(history.groupBy("day").agg(F.sum("cases").alias("cases")), "day", "left")
        .fillna(0)
    )
    horizon = (
        spark.range(start_hour, start_hour + hours)
        .toDF("hour")
        .withColumns(calendar_columns)
    )
    return (
        horizon.join(hourly_counts, "hour", "left")
        .join(
            _estimate_weekday_volume(daily_counts, start_day - LEVEL_DAYS),
            "weekday",
            "left",
        )
        .join(shares, "hour_of_day", "left")
        .select(
            hour_start(hour).alias("hour_start"),
            F.zeroifnull("cases").alias("actual_cases"),
            F.zeroifnull(F.col("expected") * F.col("share")).alias("forecast_cases"),
        )
    )


def _estimate_weekday_volume(
    daily_counts: DataFrame, window_start_day: int
) -> DataFrame:
    """Return each weekday's median case count, scaled by recent growth over those baselines."""
    baseline = daily_counts.groupBy("weekday").agg(F.median("cases").alias("usual"))
    recent = daily_counts.filter(F.col("day") >= window_start_day).join(
        baseline, "weekday"
    )
    (growth,) = recent.agg(
        F.coalesce(F.median(F.try_divide("cases", "usual")), F.lit(1.0))
    ).first()
    return baseline.select("weekday", (F.col("usual") * growth).alias("expected"))

"""Temporary Spark session configuration overrides for tests."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from caserelay.operators.skew import MIN_SLICE_ROWS_SETTING

# Force large-table code paths on small inputs: disable auto-broadcast joins and split hot keys.
LARGE_DATA_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def applied(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply Spark settings temporarily. On exit they reset to defaults, not previous values."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)

"""Deduplication to one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus ``extra_aggs`` over all the key's rows.

    Uses an aggregate rather than a window: partial aggregation emits one candidate per key from
    each task, so a hot key does not skew the shuffle. It also works on streaming DataFrames.
    """
    return _one_per_key(rows, key, order_by, F.max, extra_aggs)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``; otherwise like :func:`latest_per_key`."""
    return _one_per_key(rows, key, order_by, F.min, extra_aggs)


def _one_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*key, *order_by)]
    aggregated = rows.groupBy(*key).agg(
        agg_func(F.struct(*order_by, *value_cols)).alias("_row"), *extra_aggs
    )
    return aggregated.select(*key, "_row.*", *aggregated.columns[len(key) + 1 :])

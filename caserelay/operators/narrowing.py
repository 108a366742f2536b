"""Broadcast semi-joins that prefilter a large table to a batch's keys before any shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caserelay.operators.skew import broadcast_limit, fits_broadcast

Prefilter = Callable[[DataFrame], DataFrame]

# Size estimates come from compressed files, so trust them only if below the limit by this factor.
ESTIMATE_MARGIN = 10
# Broadcast overhead per key, in bytes.
KEY_OVERHEAD = 16


def keep_all(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, as a no-op prefilter."""
    return rows


def narrowing_to(keys: DataFrame) -> Prefilter:
    """Build a prefilter for rows matching ``keys``, or a no-op if the keys cannot be broadcast.

    ``keys`` has a single column, named after the join key. It is broadcast if it fits the
    session's threshold; its size is measured unless the estimate is well below that. Tables passed
    through the same prefilter retain the same keys, so they can still be joined.
    """
    (key,) = keys.columns
    limit = broadcast_limit(keys.sparkSession)
    if limit < KEY_OVERHEAD:
        return keep_all
    if not fits_broadcast(keys, limit // ESTIMATE_MARGIN):
        keys = keys.distinct()
        (size_bytes,) = keys.agg(
            F.sum(F.octet_length(F.col(key).cast("string")) + KEY_OVERHEAD)
        ).first()
        if (size_bytes or 0) > limit:
            return keep_all
    return lambda rows: rows.join(F.broadcast(keys), key, "left_semi")


def prefilter_if_large(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``rows`` by ``keys``, unless ``rows`` is too small to justify the overhead."""
    return rows if fits_broadcast(rows) else narrowing_to(keys)(rows)

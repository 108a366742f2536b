"""Bounded-size sampling for fitting small models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 1 << 52


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``key``, independent of partitioning and order.

    A pre-filter limits the total output of all tasks to about twice ``max_rows``, regardless of
    the number of tasks.
    """
    key_hash = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(HASH_RANGE))
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(key_hash < fraction * HASH_RANGE).orderBy(key_hash).limit(max_rows)

"""Joins that stay balanced under key skew.

A bounded sample identifies hot keys that are too large for one task. It only affects how work is
partitioned: every row is processed, and the results do not depend on the sample.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A slice is the subset of one key's rows that is processed by a single task.
MIN_SLICE_ROWS_SETTING = "spark.caserelay.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 1_000
SLICES_PER_PARTITION = 4
MAX_SLICES = 40_000
SAMPLED_ROWS_PER_SLICE = 20

# Rows are replicated by exploding an array, so large counts are chunked to bound its size.
COPIES_PER_CHUNK = 10_000

Derive = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeySample:
    """A sample in which every ``per_slice`` rows represent one slice of the full table."""

    rows: DataFrame
    per_slice: int


def sample_keys(rows: DataFrame) -> KeySample | None:
    """Sample up to about 800,000 rows, or return None if the table is too small to need slicing."""
    conf = rows.sparkSession.conf
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    target_slices = int(conf.get("spark.sql.shuffle.partitions")) * SLICES_PER_PARTITION
    row_count = rows.count()
    num_slices = min(row_count // min_slice_rows, target_slices, MAX_SLICES)
    if num_slices <= 2:
        return None
    per_slice = min(SAMPLED_ROWS_PER_SLICE, row_count // num_slices)
    return KeySample(rows.sample(num_slices * per_slice / row_count, seed=0), per_slice)


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], derive: Derive | None = None
) -> dict[int, int]:
    """Map the hash of each key that spans multiple slices to its estimated slice count."""
    sample = sample_keys(rows)
    if sample is None:
        return {}
    keyed = derive(sample.rows) if derive else sample.rows
    num_slices = F.floor(F.count("*") / sample.per_slice).alias("slices")
    slice_counts = keyed.groupBy(F.xxhash64(*key)).agg(num_slices)
    return dict(slice_counts.filter(F.col("slices") >= 2).collect())


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.search(r"(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def fits_broadcast(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Check if Spark's size estimate is within ``max_bytes`` (default: the broadcast threshold)."""
    if max_bytes is None:
        max_bytes = broadcast_limit(rows.sparkSession)
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max_bytes


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
    derive: Derive | None = None,
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join rows with possibly skewed or null join keys to a lookup table with few rows per key.

    The lookup table is broadcast if its estimated size allows. Otherwise hot keys are salted
    across tasks and only their lookup rows are replicated. ``keys_like`` is a table with a similar
    key distribution to sample instead when ``rows`` is expensive to compute; ``derive`` adds the
    join key to the sample if it is not already present.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(lookup, max_broadcast_bytes):
        return rows.join(F.broadcast(lookup), list(key), how)
    hot_keys = find_hot_keys(rows if keys_like is None else keys_like, key, derive)
    if not hot_keys:
        return rows.join(lookup, list(key), how)

    dtypes = dict(rows.dtypes)
    num_salts = _salt_count(
        F.xxhash64(*(F.col(name).try_cast(dtypes[name]) for name in key)), hot_keys
    )
    # Derive the salt from the row's content alone so it is deterministic across task retries.
    salt = F.when(num_salts > 1, F.pmod(F.hash(*rows.columns), num_salts)).otherwise(0)
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    return (
        rows.withColumn("_salt", salt)
        .join(lookup.withColumn("_salt", F.explode(all_salts)), [*key, "_salt"], how)
        .drop("_salt")
    )


def repeat_rows(rows: DataFrame, copies: Column, spread: bool) -> DataFrame:
    """Replicate each row ``copies`` times, with a minimum of one.

    ``spread`` distributes the replication across tasks, only for rows that need multiple chunks.
    """
    chunk_starts = F.explode(_descending_sequence(copies, COPIES_PER_CHUNK))
    if spread:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        is_multi_chunk = (copies > COPIES_PER_CHUNK).eqNullSafe(True)
        chunks = (
            rows.filter(is_multi_chunk)
            .withColumn("_left", chunk_starts)
            .repartition(num_partitions)
        )
        chunks = (
            rows.filter(~is_multi_chunk).withColumn("_left", chunk_starts).union(chunks)
        )
    else:
        chunks = rows.withColumn("_left", chunk_starts)
    chunk_size = F.least(F.col("_left"), F.lit(COPIES_PER_CHUNK))
    return chunks.withColumn(
        "_left", F.explode(_descending_sequence(chunk_size, 1))
    ).drop("_left")


def _salt_count(key_hash: Column, hot_keys: dict[int, int]) -> Column:
    """Round a key's slice count up to a power of two, so a few set lookups cover all keys."""
    tiers = defaultdict(list)
    for hot_key_hash, num_slices in hot_keys.items():
        tiers[2 ** (num_slices - 1).bit_length()].append(hot_key_hash)
    counts = (
        F.when(key_hash.isin(hashes), num_salts) for num_salts, hashes in tiers.items()
    )
    return F.coalesce(*counts, F.lit(1))


def _descending_sequence(start: Column, step: int) -> Column:
    return F.sequence(F.greatest(start, F.lit(1)), F.lit(1), F.lit(-step))

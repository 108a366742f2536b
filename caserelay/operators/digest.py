"""A split block Bloom filter stored as a DataFrame, so it can scale beyond a single machine.

Each key sets one bit in each of the eight 64-bit words of one block. This uses about three
bytes per key, with a false positive rate of roughly 1 in 4,000.
"""

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caserelay.operators.skew import lookup_join

KEYS_PER_BLOCK = 24
WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))


class BloomFilter(NamedTuple):
    """A Bloom filter's non-empty blocks and its total block count."""

    blocks: DataFrame
    size: int


def build_bloom_filter(
    rows: DataFrame, key: str, num_blocks: int | None = None
) -> BloomFilter:
    """Build a Bloom filter on ``key``, sized from the row count unless ``num_blocks`` is given."""
    num_blocks = num_blocks or max(1, ceil(rows.count() / KEYS_PER_BLOCK))
    words = [F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    return BloomFilter(
        rows.groupBy(_block_index(key, num_blocks).alias("block")).agg(*words),
        num_blocks,
    )


def probe_bloom_filter(
    rows: DataFrame, key: str, bloom: BloomFilter, output_col: str
) -> DataFrame:
    """Add the membership flag ``output_col``, with rare false positives and no false negatives."""
    with_block = rows.withColumn("block", _block_index(key, bloom.size))
    maybe_present = _might_contain(key).eqNullSafe(True).alias(output_col)
    return lookup_join(with_block, bloom.blocks, ["block"]).select(
        *rows.columns, maybe_present
    )


def _might_contain(key: str) -> Column:
    return F.least(
        *(F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(key).items())
    )


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_masks(key: str) -> dict[str, Column]:
    """Derive the key's bit mask for each word from successive six-bit chunks of a second hash."""
    key_hash = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("bigint")
    shifts = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(len(WORD_COLUMNS))
    )
    return {
        word: F.call_function("shiftleft", one, shift)
        for word, shift in zip(WORD_COLUMNS, shifts)
    }

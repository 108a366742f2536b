"""Partition documents into blocks and count their keys across the whole corpus.

A corpus has about as many shingles or windows as words. With one Spark row each, counting them and
joining the counts back would take many times the corpus size. They are shuffled as packed arrays
instead:

1. Each block hash-partitions its distinct keys into buckets and sends them with their local counts.
2. Each bucket sums the counts and responds to every block with one byte per key, in request order.
3. Each block recomputes its keys and aligns the responses with them.

There are as many buckets as blocks, so in a very large corpus a block would have very few keys per
bucket, and a hot key present in every block would overload its bucket. In that case keys are routed
through relays, as in a butterfly network: each relay pre-aggregates the requests of several blocks
for a range of buckets, forwards them, and routes the responses back. This keeps the packed rows
large and bounds each task's fan-in.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from caserelay.llm.arrays import binary_column, flat_bytes, run_start_mask
from caserelay.llm.batches import ROW_BYTES
from caserelay.sources.scratch import materialize

REQUEST_SCHEMA = "block int, bucket int, keys binary, counts binary"
RESPONSE_SCHEMA = "block int, bucket int, levels binary"
LEVELS_PER_DOUBLING = 2

# Above this many rows per block, the row overhead costs about as much as an extra hop.
MAX_FAN_OUT = 8192

# Keys sent to a relay are prefixed with their destination bucket ID.
ADDRESS_DTYPE = np.dtype("<u4")

# Skewed duplicate rows are split into chunks. These set the chunks per block and per task.
CHUNKS_PER_BLOCK = 64
CHUNK_BATCH_SIZE = 4096


class Blocks(NamedTuple):
    """Documents grouped by a ``block`` column, and the number of blocks."""

    grouped: GroupedData
    count: int


def assign_blocks(docs_df: DataFrame, block_bytes: int) -> Blocks:
    """Hash-partition rows into blocks averaging ``block_bytes`` of ``text``.

    Hashing ``doc_id`` and ``text`` spreads duplicate texts and large sources evenly, keeps task
    retries deterministic, and lets every pass reuse one shuffle. Rows that match on both columns
    and would overflow a block, such as duplicates without an ID, are split into chunks.
    """
    hashed_df = docs_df.withColumn("block", F.xxhash64("doc_id", "text"))
    hash_stats_df = hashed_df.groupBy("block").agg(
        F.sum(_row_bytes()).alias("bytes"), F.count("*").alias("n")
    )
    is_skewed = (F.col("n") > 1) & (F.col("bytes") > block_bytes)
    total_bytes, n_skewed = hash_stats_df.agg(
        F.zeroifnull(F.sum("bytes")), F.count_if(is_skewed)
    ).first()
    if n_skewed:
        skewed_keys_df = materialize(hash_stats_df.filter(is_skewed).select("block"))
        salted_df = _split_into_chunks(
            hashed_df.join(skewed_keys_df, "block", "left_semi"), block_bytes
        )
        hashed_df = hashed_df.join(skewed_keys_df, "block", "left_anti").unionByName(
            salted_df
        )
    n_blocks = total_bytes // block_bytes + 1
    block_id = F.pmod("block", F.lit(n_blocks)).cast("int")
    return Blocks(group_round_robin(hashed_df.withColumn("block", block_id)), n_blocks)


def group_round_robin(
    df: DataFrame, id_col: str = "block", *extra_cols: str
) -> GroupedData:
    """Group by an integer ``id_col`` and ``extra_cols``, assigning IDs to partitions round-robin.

    The groups are few, large and similar in size, so hash partitioning would cause task skew.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(n_partitions, id_col).groupBy(id_col, *extra_cols)


@dataclass(frozen=True)
class KeyCounter:
    """Computes the corpus-wide frequency of each block's keys.

    A key is one or more 64-bit hashes, passed as one array per hash. Within a bucket, keys are
    truncated to their first ``key_bytes`` bytes. Colliding keys are counted together, so
    truncation can overcount but never undercount. No task exchanges rows with more than
    ``max_fan_out`` others per hop, which determines the number of hops but does not affect counts.
    """

    buckets: int
    key_bytes: int
    max_fan_out: int = MAX_FAN_OUT

    def ask(self, block: pa.Table, *keys: np.ndarray) -> pa.Table:
        """Build the ``REQUEST_SCHEMA`` rows for one block's keys."""
        order, is_run_start = _argsort_keys(keys)
        run_starts = np.flatnonzero(is_run_start)
        distinct_keys = np.column_stack(
            [part[order[run_starts]] for part in keys]
        ).astype("<u8")
        buckets = (
            (distinct_keys[:, 0] >> np.uint64(32)) * np.uint64(self.buckets)
        ) >> np.uint64(32)
        truncated_keys = distinct_keys.view(np.uint8)[:, : self.key_bytes]
        counts = np.diff(run_starts, append=len(order))
        return self._hops()[0].send(
            block["block"][0].as_py(), buckets, truncated_keys, counts
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Compute the ``RESPONSE_SCHEMA`` rows for the requests from all blocks."""
        return _compute_responses(requests_df, *self._hops())

    def levels(self, responses: pa.Table, *keys: np.ndarray) -> np.ndarray:
        """Return the log-scaled count of each key a block requested, or 0 if it occurs once."""
        order, is_run_start = _argsort_keys(keys)
        levels = np.empty(len(order), np.uint8)
        levels[order] = _levels_in_request_order(responses, is_run_start.sum())[
            np.cumsum(is_run_start) - 1
        ]
        return levels

    def _hops(self) -> list["_Hop"]:
        n_hops = max(1, math.ceil(math.log(self.buckets, self.max_fan_out)))
        fan_out = min(self.max_fan_out, math.ceil(self.buckets ** (1 / n_hops)))
        return [
            _Hop(
                fan_out ** (n_hops - 1 - hop),
                self.key_bytes,
                np.dtype("<u4" if hop else "<u2"),
            )
            for hop in range(n_hops)
        ]


class _Hop(NamedTuple):
    """One routing stage, in which each receiver serves a range of ``span`` buckets.

    In its rows, ``block`` is the sender and ``bucket`` is the receiver, even when they are relays.
    """

    span: int
    key_bytes: int
    count_type: np.dtype

    def send(
        self, sender: int, buckets: np.ndarray, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build the ``REQUEST_SCHEMA`` rows for keys that are already sorted by bucket."""
        receivers = (buckets // self.span * self.span + sender % self.span).astype(
            np.int32
        )
        offsets = np.append(np.flatnonzero(run_start_mask(receivers)), len(receivers))
        if self.span > 1:
            keys = np.hstack(
                [buckets.astype(ADDRESS_DTYPE)[:, None].view(np.uint8), keys]
            )
        counts = counts.clip(max=np.iinfo(self.count_type).max).astype(self.count_type)
        return pa.table(
            {
                "block": np.full(len(offsets) - 1, sender, np.int32),
                "bucket": receivers[offsets[:-1]],
                "keys": binary_column(keys, offsets),
                "counts": binary_column(counts, offsets),
            }
        )

    def receive(self, requests: pa.Table) -> "_Received":
        """Aggregate one receiver's requests. The result does not depend on input row order."""
        requests = requests.sort_by("block")
        data, offsets = flat_bytes(requests["keys"])
        counts = flat_bytes(requests["counts"])[0].view(self.count_type)
        width = self.key_bytes + ADDRESS_DTYPE.itemsize * (self.span > 1)
        keys = pa.Array.from_buffers(
            pa.binary(width), len(counts), [None, pa.py_buffer(data)]
        )
        encoded = keys.dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct_keys = flat_bytes(encoded.dictionary)[0].reshape(-1, width)
        return _Received(
            requests, offsets // width, codes, distinct_keys, np.bincount(codes, counts)
        )


class _Received(NamedTuple):
    """Request rows with their dictionary-encoded keys and the total count per distinct key."""

    questions: pa.Table
    offsets: np.ndarray
    codes: np.ndarray
    keys: np.ndarray
    totals: np.ndarray

    def tally(self) -> pa.Table:
        """Build a bucket's responses from its log-scaled total counts."""
        return self._reply(
            np.ceil(LEVELS_PER_DOUBLING * np.log2(self.totals)).astype(np.uint8)
        )

    def pass_on(self, hop: _Hop) -> pa.Table:
        """Build a relay's aggregated requests for the next hop."""
        buckets, order = self._by_bucket()
        keys = self.keys[order, ADDRESS_DTYPE.itemsize :]
        relay_id = self.questions["bucket"][0].as_py()
        return hop.send(relay_id, buckets[order], keys, self.totals[order])

    def pass_back(self, responses: pa.Table) -> pa.Table:
        """Map the next hop's responses back to the requests this relay received."""
        _, order = self._by_bucket()
        levels = np.empty(len(order), np.uint8)
        levels[order] = _levels_in_request_order(responses, len(order))
        return self._reply(levels)

    def _by_bucket(self) -> tuple[np.ndarray, np.ndarray]:
        buckets = (
            self.keys[:, : ADDRESS_DTYPE.itemsize].copy().view(ADDRESS_DTYPE).ravel()
        )
        return buckets, np.argsort(buckets, kind="stable")

    def _reply(self, levels: np.ndarray) -> pa.Table:
        packed_levels = binary_column(levels[self.codes], self.offsets)
        return self.questions.select(["block", "bucket"]).append_column(
            "levels", packed_levels
        )


def _compute_responses(
    requests_df: DataFrame, hop: _Hop, *next_hops: _Hop
) -> DataFrame:
    by_receiver = group_round_robin(requests_df, "bucket")
    if not next_hops:
        return by_receiver.applyInArrow(
            lambda requests: hop.receive(requests).tally(), RESPONSE_SCHEMA
        )
    forwarded_df = by_receiver.applyInArrow(
        lambda requests: hop.receive(requests).pass_on(next_hops[0]), REQUEST_SCHEMA
    )
    return by_receiver.cogroup(
        group_round_robin(_compute_responses(forwarded_df, *next_hops))
    ).applyInArrow(
        lambda requests, responses: hop.receive(requests).pass_back(responses),
        RESPONSE_SCHEMA,
    )


def _levels_in_request_order(responses: pa.Table, expected_count: int) -> np.ndarray:
    levels, _ = flat_bytes(responses.sort_by("bucket")["levels"])
    if len(levels) != expected_count:
        raise RuntimeError("the documents changed between two passes; store them first")
    return levels


def _row_bytes() -> Column:
    return F.zeroifnull(F.octet_length("text")) + ROW_BYTES


def _split_into_chunks(df: DataFrame, block_bytes: int) -> DataFrame:
    """Return the same rows with a salted hash in ``block`` for each small chunk.

    Identical rows are indistinguishable, so they are counted and regenerated from index ranges.
    """

    def split_ranges(ranges_df: DataFrame, step: Column) -> DataFrame:
        exploded_df = ranges_df.withColumn(
            "first", F.explode(F.sequence("first", "last", step))
        )
        return exploded_df.withColumn(
            "last", F.least("last", F.col("first") + step - 1)
        )

    counts_df = df.groupBy(df.columns).agg(
        F.lit(1).alias("first"), F.count("*").alias("last")
    )
    rows_per_chunk = F.ceil(block_bytes / CHUNKS_PER_BLOCK / _row_bytes())
    salted_hash = F.xxhash64(F.struct(*df.columns).cast("string"), "first")
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batches_df = split_ranges(counts_df, rows_per_chunk * CHUNK_BATCH_SIZE).repartition(
        n_partitions, salted_hash
    )
    return split_ranges(
        split_ranges(batches_df, rows_per_chunk).withColumn("block", salted_hash),
        F.lit(1),
    ).select(df.columns)


def _argsort_keys(keys: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' sort order, which is also bucket order, and a mask of run starts."""
    order = np.argsort(keys[0])
    return order, np.logical_or.reduce([run_start_mask(part[order]) for part in keys])

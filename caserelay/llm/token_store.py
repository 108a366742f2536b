"""Binary storage for token ids, with random access to individual documents.

Each document is its own zstandard frame. Short frames compress poorly on their own, so all
frames share a dictionary that is trained on the corpus's id arrays. A store contains:

``dictionary.zstd``
    The compression dictionary.
``shards/*.bin``
    A header (``HEADER_FORMAT``: magic, bytes per id, SHA-256 of the dictionary), then frames of
    little-endian ids. Frames are sorted by ``doc_id``, within and across shards in name order.
``index/``
    Parquet, written last, with a row per document: ``doc_id``, ``start`` (the token count of all
    preceding documents), ``n_tokens``, and the ``shard``, ``offset`` and ``size`` of its frame.

A null or empty text is stored as just the end id, and long texts are never truncated. Duplicate
rows are preserved. Rows with the same ``doc_id`` are sorted by text, and null ids come first.
Other columns are ignored, and an empty table produces an empty store.
"""

import hashlib
import struct
from collections.abc import Iterator
from itertools import accumulate, chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.llm.arrays import binary_column, flat_values, lengths_to_offsets
from caserelay.llm.batches import BATCH_BYTES, WorkerSingleton, slices
from caserelay.llm.sampling import bounded_sample
from caserelay.llm.storage import create_file, open_file
from caserelay.llm.tokenizing import TextEncoder
from caserelay.sources.files import SharedFolder
from caserelay.sources.scratch import materialize

MAGIC = b"TOKENS\x00\x01"
HEADER_FORMAT = "<8sB32s"
DICTIONARY_FILE = "dictionary.zstd"
FRAME_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard int, offset long, size long"
)

# The dictionary targets short documents, so it is trained only on texts up to this size.
MAX_SAMPLE_BYTES = 4096


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    *,
    sample_docs: int = 2000,
    dictionary_bytes: int = 64 << 10,
    level: int = 3,
) -> None:
    """Tokenize every ``text``, append ``end_id`` and store the ids in a new ``folder``.

    The dictionary is trained on at most ``sample_docs`` documents, which affects only file
    size. One shard is written per non-empty shuffle partition.
    """
    spark = docs.sparkSession
    if SharedFolder(spark, folder).exists("index"):
        raise FileExistsError(f"{folder} already holds a token store")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    encoder = TextEncoder(tokenizer_json)
    id_bytes = 2 if max(encoder.largest_id(), end_id) <= 0xFFFF else 4
    sample = bounded_sample(docs, "doc_id", sample_docs)
    short_texts = sample.filter(F.octet_length("text") <= MAX_SAMPLE_BYTES).toArrow()[
        "text"
    ]
    dictionary = _train_dictionary(
        _serialize(encoder.encode(short_texts, end_id), id_bytes), dictionary_bytes
    )
    with create_file(f"{folder}/{DICTIONARY_FILE}") as file:
        file.write(dictionary)

    shared_encoder = WorkerSingleton(spark, TextEncoder, tokenizer_json)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        )
        if (first := next(chunks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        with create_file(_shard_path(folder, shard)) as file:
            writer = _ShardWriter(file, shard, dictionary, id_bytes, level)
            for chunk in chain([first], chunks):
                yield writer.add(
                    chunk["doc_id"], shared_encoder.get().encode(chunk["text"], end_id)
                )

    sorted_docs = docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    index = materialize(sorted_docs.mapInArrow(write_shard, FRAME_INDEX_SCHEMA))
    index.withColumn("start", F.col("start") + _shard_starts(index)).write.parquet(
        f"{folder}/index"
    )


def read_tokens(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` (little-endian unsigned 32-bit integers) from a store.

    ``where`` filters the index, and only matching frames are fetched. The read fails if a frame is
    corrupt or a shard was written with a different dictionary.
    """

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_file(f"{folder}/{DICTIONARY_FILE}") as file:
            dictionary = file.read()
        for batch in batches:
            for group in _group_adjacent_frames(batch):
                ids = _read_frame_group(folder, dictionary, group)
                yield group.select(["doc_id", "start"]).append_column("ids", ids)

    index = spark.read.schema(FRAME_INDEX_SCHEMA).parquet(f"{folder}/index")
    filtered_index = index if where is None else index.filter(where)
    # Index rows are about 1000x smaller than their frames, so set the partition count explicitly.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    offset_bucket = F.floor(F.col("offset") / BATCH_BYTES)
    partitioned_index = filtered_index.repartition(
        n_partitions, "shard", offset_bucket
    ).sortWithinPartitions("shard", "offset")
    return partitioned_index.mapInArrow(
        read_frames, "doc_id long, start long, ids binary"
    )


class _ShardWriter:
    """Appends frames to one shard and returns their index rows, with a shard-relative ``start``."""

    def __init__(
        self,
        file: pa.NativeFile,
        shard: int,
        dictionary: bytes,
        id_bytes: int,
        level: int,
    ):
        self._file = file
        self._shard = shard
        self._id_bytes = id_bytes
        self._tokens = 0
        self._compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        file.write(
            struct.pack(
                HEADER_FORMAT, MAGIC, id_bytes, hashlib.sha256(dictionary).digest()
            )
        )

    def add(self, doc_ids: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
        frames = [
            self._compressor.compress(row) for row in _serialize(ids, self._id_bytes)
        ]
        offsets = self._file.tell() + lengths_to_offsets(
            [len(frame) for frame in frames]
        )
        starts = self._tokens + flat_values(ids)[1]
        self._file.write(b"".join(frames))
        self._tokens = starts[-1]
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts[:-1],
                "n_tokens": np.diff(starts),
                "shard": np.full(len(frames), self._shard, np.int32),
                "offset": offsets[:-1],
                "size": np.diff(offsets),
            }
        )


def _serialize(ids: pa.ListArray, id_bytes: int) -> list[bytes]:
    values, offsets = flat_values(ids)
    return binary_column(values.astype(f"<u{id_bytes}"), offsets).to_pylist()


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a zstd dictionary, falling back to the raw samples if there is too little data."""
    content = b"".join(samples)
    if len(content) <= 2 * size or len(samples) < 10:
        return content[-size:]
    return zstandard.train_dictionary(size, samples, k=64, d=6).as_bytes()


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:07d}.bin"


def _shard_starts(index: DataFrame) -> Column:
    """Return the token offset of each row's shard. Collects one total per shard to the driver."""
    totals = dict(index.groupBy("shard").sum("n_tokens").collect())
    sizes = (totals.get(shard, 0) for shard in range(max(totals, default=0)))
    starts = F.from_json(F.lit(str(list(accumulate(sizes, initial=0)))), "array<long>")
    return F.get(starts, "shard")


def _group_adjacent_frames(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows with contiguous frames, so that each group needs one size-bounded read."""
    shard, offset, size = (
        index[name].to_numpy() for name in ("shard", "offset", "size")
    )
    skipped_bytes = offset - lengths_to_offsets(size)[:-1]
    chunk_ids = lengths_to_offsets(index["n_tokens"].to_numpy())[:-1] // BATCH_BYTES
    start = 0
    for _, rows in groupby(
        zip(shard.tolist(), skipped_bytes.tolist(), chunk_ids.tolist())
    ):
        group = index.slice(start, len(list(rows)))
        start += len(group)
        yield group


def _read_frame_group(
    folder: str, dictionary: bytes, group: pa.RecordBatch
) -> pa.Array:
    path = _shard_path(folder, group["shard"][0].as_py())
    sizes = group["size"].to_pylist()
    with open_file(path) as file:
        magic, id_bytes, digest = struct.unpack(
            HEADER_FORMAT, file.read_at(struct.calcsize(HEADER_FORMAT), 0)
        )
        frames = pa.BufferReader(file.read_at(sum(sizes), group["offset"][0].as_py()))
    if magic != MAGIC or digest != hashlib.sha256(dictionary).digest():
        raise ValueError(f"{path} was not written with this store's dictionary")
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    rows = [decompressor.decompress(frames.read(size)) for size in sizes]
    ids = np.frombuffer(b"".join(rows), f"<u{id_bytes}").astype("<u4")
    return binary_column(
        ids, lengths_to_offsets([len(row) // id_bytes for row in rows])
    )

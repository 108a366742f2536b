"""Read and write standard ``.warc`` and ``.warc.gz`` files for use with other tools."""

import gzip
import io
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.llm.batches import BATCH_BYTES
from caserelay.llm.storage import create_file, open_file
from caserelay.llm.web_archive import RECORD_END


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write each non-null ``record`` as a gzip member, with one file per non-empty partition.

    The file list is committed last, to ``_manifest``. Fails if the folder already has a manifest.
    """

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record.as_py() for batch in batches for record in batch["record"])
        if (first := next(rows, None)) is not None:
            name = f"{TaskContext.get().partitionId():07d}.warc.gz"
            with create_file(f"{folder}/{name}") as file:
                for record in chain([first], rows):
                    file.write(gzip.compress(record, compresslevel=6, mtime=0))
            yield pa.record_batch({"file": [name]})

    non_null_records = records.select("record").filter(F.col("record").isNotNull())
    non_null_records.mapInArrow(write_file, "file string").write.text(
        f"{folder}/_manifest"
    )


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's WARC files into a binary ``record`` column, streaming files of any size."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with io.BufferedReader(open_file(path), BATCH_BYTES) as file:
                for record in split_records(
                    gzip.open(file) if path.endswith(".gz") else file
                ):
                    buffer.append(record)
                    buffered_bytes += len(record)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.record_batch({"record": buffer})
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch({"record": buffer})

    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("path").mapInArrow(read_files, "record binary")


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield WARC records from an uncompressed stream, raising on malformed or truncated ones."""
    while version := stream.readline():
        header, content_length = [version], None
        while header[-1].strip():
            header.append(stream.readline())
            name, _, value = header[-1].partition(b":")
            if name.lower() == b"content-length":
                content_length = int(value)
        if not version.startswith(b"WARC/") or content_length is None:
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        body = stream.read(content_length + len(RECORD_END))
        if body[content_length:] != RECORD_END:
            raise ValueError("a WARC record does not end where its length says")
        yield b"".join([*header, body])

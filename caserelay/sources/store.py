"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder, ``<root>/<table>/part=<name>``, and becomes visible only once a
versioned manifest in ``<root>/_commits`` lists it. A job that fails midway therefore leaves the
previous version readable, and a DataFrame stays pinned to the snapshot it was read from. Files
are never overwritten or deleted.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caserelay.operators.narrowing import Prefilter, keep_all
from caserelay.operators.skew import fits_broadcast
from caserelay.session import run_concurrently
from caserelay.sources.files import SharedFolder
from caserelay.sources.tables import empty_table

log = logging.getLogger(__name__)

PART = "part"
REMOVED = "_removed"

# Compact this many same-tier parts into one, so the part count grows logarithmically.
MERGE_FAN_IN = 16


class WriteConflict(RuntimeError):
    """The commit would overwrite another job's concurrent commit. Retry the job."""


@dataclass(frozen=True)
class _TableEntry:
    """A table's manifest entry. ``parts`` maps part names, oldest first, to their write counts."""

    schema: dict
    key: list[str]
    partition_by: list[str]
    parts: dict[str, int]


class Store:
    """Transactional storage for tables and progress markers under one root folder.

    Different jobs, such as a dispatcher and a worker, can share a store if its file system
    supports atomic renames that never overwrite. Concurrent upserts are last-write-wins per key.
    Replacing a concurrently modified table or marker raises :class:`WriteConflict`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self.last_foreign_version = 0
        self._commits = SharedFolder(spark, f"{self.root}/_commits")
        self._tables: dict[str, _TableEntry] = {}
        self._marks: dict[str, int | str] = {}
        self.refresh()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, prefilter: Prefilter = keep_all) -> DataFrame:
        """Read a table's committed rows. ``prefilter`` drops keys before deduplication."""
        return self._read_table(name, self._tables[name], prefilter)

    def read_with_removed(
        self, name: str, prefilter: Prefilter = keep_all
    ) -> DataFrame:
        """Like :meth:`read`, but include the tombstone row of each deleted key."""
        return self._read_parts(name, self._tables[name], prefilter).drop(REMOVED)

    def read_or_empty(
        self, name: str, schema: StructType | str, prefilter: Prefilter = keep_all
    ) -> DataFrame:
        """Read the columns in ``schema``, or return an empty DataFrame if the table is missing."""
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if name in self:
            return self.read(name, prefilter).select(read_schema.fieldNames())
        return empty_table(self.spark, read_schema)

    def folders(self, name: str) -> list[str]:
        """List the folders in a table's current snapshot, excluding those of earlier versions."""
        return [self._folder(name, part) for part in self._tables[name].parts]

    def mark(self, name: str, default: int | str | None = None) -> int | str | None:
        """Return the last committed value of a job's progress marker."""
        return self._marks.get(name, default)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage writes and commit them atomically if the block exits without an error."""
        self.refresh()
        txn = Transaction(self)
        yield txn
        if txn.writes or txn.marks:
            while not self._try_commit(txn):
                self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest, using exponential search to avoid listing older commits."""

        def is_manifest_missing(offset: int) -> bool:
            return not self._commits.exists(_manifest_name(self.version + offset))

        upper_bound = 1
        while not is_manifest_missing(upper_bound):
            upper_bound *= 2
        if upper_bound > 1:
            self.version += bisect_left(
                range(1, upper_bound), True, key=is_manifest_missing
            )
            self.last_foreign_version = self.version
            manifest = json.loads(self._commits.read_text(_manifest_name(self.version)))
            self._tables = {
                name: _TableEntry(**entry) for name, entry in manifest["tables"].items()
            }
            self._marks = manifest["marks"]

    def _try_commit(self, txn: "Transaction") -> bool:
        if conflicts := txn.overtaken():
            raise WriteConflict(
                f"another job has changed {', '.join(conflicts)} in {self.root}"
            )
        tables = {
            name: self._merge_small_parts(name, entry)
            for name, entry in self._tables_after(txn).items()
        }
        marks = self._marks | txn.marks
        manifest = {
            "tables": {name: asdict(t) for name, t in tables.items()},
            "marks": marks,
        }
        if not self._commits.publish_text(
            _manifest_name(self.version + 1), json.dumps(manifest)
        ):
            return False
        self.version, self._tables, self._marks = self.version + 1, tables, marks
        table_names = sorted({name for name, _, _ in txn.writes})
        log.info(
            "%s version %d: wrote %s, marks %s",
            self.root,
            self.version,
            table_names,
            marks,
        )
        return True

    def _tables_after(self, txn: "Transaction") -> dict[str, _TableEntry]:
        tables = dict(self._tables)
        for name, entry, replaces in txn.writes:
            existing_parts = (
                {} if replaces or name not in tables else tables[name].parts
            )
            tables[name] = replace(entry, parts=existing_parts | entry.parts)
        return tables

    def _merge_small_parts(self, name: str, entry: _TableEntry) -> _TableEntry:
        parts = list(entry.parts.items())
        older_parts = dict(parts[:-MERGE_FAN_IN])
        recent_parts = dict(parts[-MERGE_FAN_IN:])
        # The first part may hold the full table, so a few small writes must not rewrite it.
        if not older_parts or len(set(recent_parts.values())) > 1:
            return entry
        df = self._read_parts(name, replace(entry, parts=recent_parts))
        compacted = {
            self._write_part(name, df, entry.partition_by): sum(recent_parts.values())
        }
        return self._merge_small_parts(
            name, replace(entry, parts=older_parts | compacted)
        )

    def _folder(self, name: str, part: str) -> str:
        return f"{self.root}/{name}/{PART}={part}"

    def _write_part(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        rows_per_file: int = 0,
    ) -> str:
        part = f"v{self.version + 1}-{uuid4().hex}"
        writer = df.write.partitionBy(list(partition_by))
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(self._folder(name, part))
        return part

    def _read_table(
        self, name: str, entry: _TableEntry, prefilter: Prefilter
    ) -> DataFrame:
        df = self._read_parts(name, entry, prefilter)
        return (
            df.filter(~F.col(REMOVED).eqNullSafe(True)).drop(REMOVED)
            if entry.key
            else df
        )

    def _read_parts(
        self, name: str, entry: _TableEntry, prefilter: Prefilter = keep_all
    ) -> DataFrame:
        schema = StructType.fromJson(entry.schema).add(PART, "string")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )

        def scan(parts: list[str]) -> DataFrame:
            return prefilter(
                reader.parquet(*(self._folder(name, part) for part in parts))
            )

        parts = list(entry.parts)
        if entry.key and len(parts) > 1:
            df = _get_latest_per_key(scan(parts[:1]), scan(parts[1:]), entry.key, parts)
        else:
            df = scan(parts)
        return df.select(schema.fieldNames()[:-1])


class Transaction:
    """A set of writes that are committed atomically.

    Writes run eagerly. The DataFrames they return are read back from storage, so downstream
    steps can reuse them without recomputing their lineage or repeating its side effects.
    """

    def __init__(self, store: Store):
        self.store = store
        self.writes: list[tuple[str, _TableEntry, bool]] = []
        self.marks: dict[str, int | str] = {}
        self._tables_before = store._tables
        self._marks_before = store._marks

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return self.store._read_table(
            name, self.store._tables_after(self)[name], keep_all
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> DataFrame:
        """Overwrite the table with ``df``."""
        return self._write(
            name,
            df,
            partition_by=partition_by,
            replaces=True,
            rows_per_file=rows_per_file,
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.store.spark, *writes)))

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to the table."""
        return self._write(name, df, partition_by=partition_by)

    def append_by_day(self, name: str, df: DataFrame, day: str) -> None:
        """Append ``df`` partitioned by ``day``, rebalancing large partitions across tasks."""
        self._add_part(name, df.hint("rebalance", day), partition_by=[day])

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        remove_where: Column | None = None,
        whole_table: bool = False,
    ) -> DataFrame:
        """Upsert one row per key; rows matching ``remove_where`` delete their key.

        Only ``df`` is written, and readers take the latest row per key (merge-on-read). Set
        ``whole_table`` when ``df`` covers every key, so that readers can skip earlier writes.
        """
        is_deleted = (
            F.lit(False) if remove_where is None else remove_where.eqNullSafe(True)
        )
        flagged_df = df.withColumn(REMOVED, is_deleted)
        return self._write(name, flagged_df, key=key, replaces=whole_table).drop(
            REMOVED
        )

    def mark(self, name: str, value: int | str) -> None:
        """Set a progress marker that is committed atomically with this transaction's writes."""
        self.marks[name] = value

    def overtaken(self) -> list[str]:
        """List the tables replaced and markers set here that another job changed concurrently."""
        tables = self.store._tables
        marks = self.store._marks
        replaced = (name for name, _, replaces in self.writes if replaces)
        return [
            *(
                name
                for name in replaced
                if tables.get(name) != self._tables_before.get(name)
            ),
            *(
                name
                for name in self.marks
                if marks.get(name) != self._marks_before.get(name)
            ),
        ]

    def _write(self, name: str, df: DataFrame, **write_options) -> DataFrame:
        return self.store._read_parts(name, self._add_part(name, df, **write_options))

    def _add_part(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        replaces: bool = False,
        rows_per_file: int = 0,
    ) -> _TableEntry:
        part = self.store._write_part(name, df, partition_by, rows_per_file)
        entry = _TableEntry(
            df.schema.jsonValue(), list(key), list(partition_by), {part: 1}
        )
        self.writes.append((name, entry, replaces))
        return entry


def _get_latest_per_key(
    base_df: DataFrame, updates_df: DataFrame, key: list[str], parts: list[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row from the latest of ``parts`` that contains it.

    In the common case of a large ``base_df`` and a small ``updates_df``, the base is not shuffled.
    """
    part_index = F.array_position(F.lit(parts), F.col(PART))
    aggs = [
        F.max_by(name, part_index).alias(name)
        for name in base_df.columns
        if name not in key
    ]
    updated_keys_df = updates_df.select(key)
    if fits_broadcast(base_df) or not fits_broadcast(updated_keys_df):
        return base_df.unionByName(updates_df).groupBy(key).agg(*aggs)
    unchanged_df = base_df.join(F.broadcast(updated_keys_df), key, "left_anti")
    return unchanged_df.unionByName(updates_df.groupBy(key).agg(*aggs))


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"

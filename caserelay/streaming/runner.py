"""Read tables as streams and apply each micro-batch to the store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import timedelta
from math import ceil
from threading import Event, Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caserelay.sources.files import SharedFolder
from caserelay.sources.schemas import get_declared_schema
from caserelay.sources.store import Transaction
from caserelay.sync.dispatcher import TICK_INTERVAL
from caserelay.workspace import Workspace

# Files with fewer rows than this do not justify the overhead of a separate task.
MIN_FILE_ROWS = 25_000


@dataclass(frozen=True)
class Cadence:
    """Trigger and micro-batch size settings for a stream.

    By default a job processes the available data in about ``batches`` micro-batches and returns.
    With ``follow`` it polls for new files every ``interval`` until the query is stopped. In both
    modes a batch reads at most ``max_files`` files, which limits reprocessing after a restart.
    """

    follow: bool = False
    interval: timedelta = TICK_INTERVAL
    batches: int = 3
    max_files: int = 10_000


DEFAULT_TRIGGER_POLICY = Cadence()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query checkpointed under the store root, so checkpoint and data stay together."""

    space: Workspace
    name: str
    cadence: Cadence
    _single_files: list[tuple[str, tuple[str, ...]]] = field(
        default_factory=list, init=False
    )

    def feed(self, table: str, *columns: str) -> DataFrame:
        """Stream some or all columns of a Parquet source table, using its declared schema.

        Folders are streamed in place. The file source reads each file whole and only once, so a
        single-file table is staged as multiple files, and rows added later are staged as well.
        """
        spark = self.space.spark
        path = self.space.source.path(table)
        declared_schema = get_declared_schema(table)
        columns = columns or tuple(declared_schema.names)
        if not SharedFolder(spark, path).is_folder():
            path = self._pass_on(table, columns)
            self._single_files.append((table, columns))
        max_files = self.cadence.max_files
        if not self.cadence.follow:
            num_files = SharedFolder(spark, path).count_files()
            max_files = min(max_files, max(1, ceil(num_files / self.cadence.batches)))
        schema = StructType([declared_schema[name] for name in columns])
        return (
            spark.readStream.option("maxFilesPerTrigger", max_files)
            .schema(schema)
            .parquet(path)
        )

    def appended(self, table: str, schema: str) -> DataFrame:
        """Stream all rows written to a store table, including uncommitted writes."""
        reader = self.space.spark.readStream.option(
            "maxFilesPerTrigger", self.cadence.max_files
        )
        return reader.schema(schema).parquet(f"{self.space.store.root}/{table}/*")

    def start(
        self, stream_df: DataFrame, on_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start the query. Spark may replay the last micro-batch after a restart."""
        interval = f"{self.cadence.interval.total_seconds()} seconds"
        trigger = (
            {"processingTime": interval}
            if self.cadence.follow
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(on_batch)
            .outputMode("update")
            .option(
                "checkpointLocation", f"{self.space.store.root}/_streams/{self.name}"
            )
            .trigger(**trigger)
            .start()
        )

    def wait(
        self, query: StreamingQuery, on_interval: Callable[[], None] = lambda: None
    ) -> None:
        """Block until the query terminates. An ``availableNow`` run counts as one interval."""
        try:
            if self.cadence.follow:
                while not query.awaitTermination(self.cadence.interval.total_seconds()):
                    for table, columns in self._single_files:
                        self._pass_on(table, columns)
                    on_interval()
            else:
                query.awaitTermination()
                on_interval()
        finally:
            query.stop()

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], object],
        when_idle: Callable[[Transaction], object] = lambda txn: None,
        afterwards: Callable[[], object] = lambda: None,
    ) -> None:
        """Run ``process_batch`` in a separate transaction per micro-batch until the stream ends.

        Replayed batches are skipped if already committed. ``when_idle`` runs instead in intervals
        with no new rows, and ``afterwards`` runs after either one commits. Filters inside
        ``process_batch`` are not pushed down to the file scan, so apply them to ``stream_df``.
        """
        store = self.space.store
        last_batch_key = f"{self.name}.last_batch"
        lock, batch_received = Lock(), Event()

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with lock:
                with store.transaction() as txn:
                    if batch_id <= store.mark(last_batch_key, -1):
                        return
                    batch_received.set()
                    process_batch(txn, batch_df)
                    txn.mark(last_batch_key, batch_id)
                afterwards()

        def on_interval() -> None:
            if not batch_received.is_set():
                with lock:
                    with store.transaction() as txn:
                        when_idle(txn)
                    afterwards()
            batch_received.clear()

        self.wait(self.start(stream_df, on_batch), on_interval)

    def _pass_on(self, table: str, columns: tuple[str, ...]) -> str:
        """Stage a single-file table's new rows, split into enough files to use all cores.

        New rows are found by diffing against the staged data, so a retry completes a partial write.
        """
        spark = self.space.spark
        path = f"{self.space.store.root}/feeds/{self.name}_{table}"
        staging_dir = SharedFolder(spark, path)
        fingerprint = self.space.source.stamp(table)
        if not staging_dir.exists(fingerprint):
            df = self.space.source.read(table).select(*columns)
            if staging_dir.exists("rows"):
                df = df.exceptAll(spark.read.schema(df.schema).parquet(f"{path}/rows"))
            batch_size = ceil(df.count() / self.cadence.batches)
            files_per_batch = max(
                1,
                min(spark.sparkContext.defaultParallelism, batch_size // MIN_FILE_ROWS),
            )
            writer = df.write.option(
                "maxRecordsPerFile", ceil(batch_size / files_per_batch)
            )
            writer.parquet(f"{path}/rows", mode="append")
            staging_dir.publish_text(fingerprint, "")
        return f"{path}/rows"

"""Streaming aggregation of the case history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.operators.picking import latest_per_key
from caserelay.sources.store import Store
from caserelay.streaming.runner import DEFAULT_TRIGGER_POLICY, Cadence, StreamJob
from caserelay.workspace import Workspace

LATEST_ENTRIES = "latest_entries"
LATEST_ENTRY_SCHEMA = """
    voc_master_id string, tracking_id string, status string, detail string,
    created_at timestamp_ntz, entries bigint
"""

# One note per case is too much state for Spark's default on-heap state store.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def latest_tracking_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cadence: Cadence = DEFAULT_TRIGGER_POLICY,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the latest history entry and the entry count for each case.

    A backdated entry is counted but does not replace a newer one. Spark's state store holds one
    row per case, so the cost of a batch depends only on its own size.

    ``state_partitions`` cannot change after the first run: allow one partition per few million
    cases at the eventual data size. It defaults to the session's shuffle partitions if set,
    otherwise 16.
    """
    workspace = Workspace(
        _create_stateful_session(spark, state_partitions), data_dir, work_dir
    )
    job = StreamJob(workspace, "latest_tracking", cadence)
    feed = job.feed(
        "voc_tracking", "voc_master_id", "id", "status", "detail", "created_at"
    )
    entries = feed.withColumnRenamed("id", "tracking_id")
    latest = latest_per_key(
        entries,
        ["voc_master_id"],
        ["created_at", "tracking_id"],
        F.count("*").alias("entries"),
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        # A replayed batch must be re-executed to update the state store. Its rows are totals,
        # not increments, so the upsert is idempotent.
        with workspace.store.transaction() as txn:
            txn.upsert(LATEST_ENTRIES, batch, ["voc_master_id"])

    job.wait(job.start(latest, upsert_batch))
    return Store(spark, workspace.store.root).read_or_empty(
        LATEST_ENTRIES, LATEST_ENTRY_SCHEMA
    )


def _create_stateful_session(
    spark: SparkSession, num_partitions: int | None
) -> SparkSession:
    """Clone the session so that the state store settings do not affect other jobs."""
    settings = {SHUFFLE_PARTITIONS: "16"} | ROCKSDB_STATE_SETTINGS | spark.conf.getAll
    if num_partitions:
        settings[SHUFFLE_PARTITIONS] = str(num_partitions)
    session = spark.newSession()
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session

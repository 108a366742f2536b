"""Dispatch cycles that enqueue and claim due cases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.plans import SNAPSHOT_TIME
from caserelay.sync.dispatcher import BATCH_SIZE, dispatch, read_outbox
from caserelay.sync.state import save_state, read_stored_states
from caserelay.sync.triage import parse_messages
from caserelay.workspace import Workspace


def dispatch_cycle(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run one tick: enqueue and claim the oldest due cases, and return their stored state."""
    workspace = Workspace(spark, data_dir, work_dir)
    dispatched = dispatch(workspace, now, batch_size)
    return dispatched.join(read_stored_states(workspace.store), "id").select(
        "id",
        F.col("pick_no").cast("int"),
        "voc_no",
        "updated_at",
        "run_status",
        "run_date",
        "payload",
    )


def dispatch_backlog(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Enqueue and claim the entire backlog in one tick, and save the state of all cases."""
    workspace = Workspace(spark, data_dir, work_dir)
    dispatch(workspace, now, batch_size=None)
    with workspace.store.transaction() as txn:
        save_state(txn, workspace.cases(), all_cases=True)

    counts = (
        parse_messages(read_outbox(workspace.store))
        .groupBy(F.col("case_id").alias("id"))
        .count()
    )
    message_count = F.zeroifnull("count").alias("messages")
    cases = workspace.cases().join(counts, "id", "left")
    return cases.select("id", message_count, "run_status", "run_date", "updated_at")

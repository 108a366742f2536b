"""Reports on queued messages awaiting a worker."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caserelay.functions.times import hour_number, hour_start
from caserelay.operators.digest import (
    BloomFilter,
    build_bloom_filter,
    probe_bloom_filter,
)
from caserelay.sources.scratch import materialize
from caserelay.sources.store import Store
from caserelay.sync.triage import parse_messages
from caserelay.workspace import Workspace

CASE_DIGEST = "case_digest"
CASE_DIGEST_SIZE = "case_digest.size"

HOURS_PER_WEEK = 168


def queue_depth_hourly(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report hourly counts of enqueued, dequeued and waiting messages."""
    table = Workspace(spark, data_dir, work_dir).table
    return compute_hourly_queue_depth(
        table("queue_messages"), table("delivery_attempts")
    )


def compute_hourly_queue_depth(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the queue depth for each clock hour, including hours with no activity.

    Depth is a running sum partitioned by week and seeded with the messages carried over from the
    previous week. Messages that were never dequeued do not count towards it.
    """
    flows = materialize(_count_hourly_flows(messages, attempts))
    first, last = flows.agg(
        F.min("entered"), F.max(F.greatest("entered", "left"))
    ).first()
    hours = flows.sparkSession.range(
        *((0, 0) if first is None else (first, last + 1))
    ).toDF("hour")

    dequeued = flows.filter(F.isnotnull("left"))
    message_count = F.col("messages")
    weeks = F.sequence(
        *(F.floor(F.col(name) / HOURS_PER_WEEK) for name in ("entered", "left"))
    )
    carryover = dequeued.select(
        F.posexplode(weeks).alias("nth", "week"), message_count
    ).filter(F.col("nth") > 0)
    events = {
        "enqueued": flows.select("entered", message_count),
        "never_served": flows.filter(F.isnull("left")).select("entered", message_count),
        "taken": dequeued.select("left", message_count),
        "carried_in": carryover.select(F.col("week") * HOURS_PER_WEEK, message_count),
    }
    for name, counts in events.items():
        hours = hours.unionByName(counts.toDF("hour", name), allowMissingColumns=True)
    hourly = hours.groupBy("hour").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in events)
    )

    week_window = Window.partitionBy(F.floor(F.col("hour") / HOURS_PER_WEEK)).orderBy(
        "hour"
    )
    depth_delta = (
        F.col("carried_in") + F.col("enqueued") - F.col("never_served") - F.col("taken")
    )
    return hourly.select(
        hour_start(F.col("hour")).alias("hour_start"),
        "enqueued",
        "never_served",
        "taken",
        F.sum(depth_delta).over(week_window).alias("waiting_at_end"),
    )


def _count_hourly_flows(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count messages by enqueue hour (``entered``) and dequeue hour (``left``)."""
    first_attempts = attempts.groupBy(F.col("message_seq").alias("seq")).agg(
        F.min("started_at").alias("started_at")
    )
    dequeued_at = F.when(
        F.isnotnull("started_at"), F.greatest("started_at", "enqueued_at")
    )
    enqueue_hour = hour_number(F.col("enqueued_at"))
    dequeue_hour = hour_number(dequeued_at)
    flows = (
        messages.join(first_attempts, "seq", "left")
        .groupBy(enqueue_hour, dequeue_hour)
        .count()
    )
    return flows.toDF("entered", "left", "messages")


def ghost_message_screen(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check messages against a Bloom filter of case ids, which has no false negatives."""
    workspace = Workspace(spark, data_dir, work_dir)
    store_case_digest(workspace.store, workspace.table("voc_master"))
    return prefilter_messages(workspace.store, workspace.table("queue_messages"))


def store_case_digest(store: Store, cases: DataFrame) -> None:
    """Build a Bloom filter of the case ids and overwrite the stored one."""
    bloom_filter = build_bloom_filter(cases, "id")
    with store.transaction() as txn:
        txn.replace(CASE_DIGEST, bloom_filter.blocks)
        txn.mark(CASE_DIGEST_SIZE, bloom_filter.size)


def prefilter_messages(store: Store, messages: DataFrame) -> DataFrame:
    """Flag well-formed messages whose case id may exist, using only the stored Bloom filter."""
    bloom_filter = BloomFilter(store.read(CASE_DIGEST), store.mark(CASE_DIGEST_SIZE))
    valid_messages = (
        parse_messages(messages).filter(F.isnotnull("case_id")).select("seq", "case_id")
    )
    return probe_bloom_filter(valid_messages, "case_id", bloom_filter, "maybe_known")

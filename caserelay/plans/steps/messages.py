"""Steps that parse, validate and build queue messages and user-entered keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.keys import numeric_key
from caserelay.functions.messages import job_message
from caserelay.operators.picking import first_per_key
from caserelay.sync.triage import (
    find_referenced_cases,
    parse_messages,
    with_claim_status,
)
from caserelay.workspace import Workspace


def message_fields(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the queue and return both raw fields of each message."""
    return _read_parsed_messages(spark, data_dir, work_dir).select(
        "seq", "enqueued_at", "raw_id", "raw_voc_no"
    )


def messages_with_id(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the messages whose case id is neither null nor empty."""
    return (
        _read_parsed_messages(spark, data_dir, work_dir)
        .filter(F.col("raw_id") != "")
        .select("seq", "raw_id")
    )


def message_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the case key parsed from each message's id, or null if it is not a valid UUID."""
    return _read_parsed_messages(spark, data_dir, work_dir).select(
        "seq", "raw_id", "case_id"
    )


def first_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages by case id, keeping the first message and a count per case."""
    valid_messages = (
        _read_parsed_messages(spark, data_dir, work_dir)
        .select("case_id", "seq", "enqueued_at")
        .dropna()
    )
    return first_per_key(
        valid_messages, ["case_id"], ["seq"], F.count("*").alias("messages")
    )


def ghost_flags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flag whether each well-formed message references a nonexistent case."""
    valid_messages = _read_messages_with_claim_status(spark, data_dir, work_dir).filter(
        F.isnotnull("case_id")
    )
    return valid_messages.select(
        "seq", "case_id", F.isnull("claimed").alias("is_ghost")
    )


def claimed_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the messages whose case is currently in flight."""
    return (
        _read_messages_with_claim_status(spark, data_dir, work_dir)
        .filter("claimed")
        .select("seq", "case_id")
    )


def job_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse each request's job reference into a job id, or null if it is invalid."""
    requests = Workspace(spark, data_dir, work_dir).table("job_requests")
    return requests.select(
        "request_id", "job_ref", numeric_key(F.col("job_ref")).alias("job_id")
    )


def job_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the message that starting each job would enqueue."""
    jobs = Workspace(spark, data_dir, work_dir).table("job_records")
    return jobs.select("id", job_message(F.col("id"), F.col("name")).alias("payload"))


def _read_parsed_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    return parse_messages(Workspace(spark, data_dir, work_dir).table("queue_messages"))


def _read_messages_with_claim_status(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    workspace = Workspace(spark, data_dir, work_dir)
    messages = workspace.table("queue_messages")
    return with_claim_status(
        messages, find_referenced_cases(messages, workspace.cases())
    )

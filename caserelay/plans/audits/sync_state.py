"""Audits of change detection and of the stored sync state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.attempts import is_accepted, is_delivered, is_finished
from caserelay.functions.cases import (
    CATEGORY_LEVELS,
    COMPLETE,
    ERROR,
    has_prefix,
    is_claimed,
)
from caserelay.functions.changes import is_dated
from caserelay.functions.times import millis_between
from caserelay.operators.picking import latest_per_key
from caserelay.operators.timeline import Timeline, last_before
from caserelay.sync.attempt_log import get_last_finished_attempts
from caserelay.sync.changes import VERSION_ORDER
from caserelay.sync.triage import parse_messages
from caserelay.workspace import Workspace


def lost_update_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find cases that appear up to date but were edited after their last payload was read."""
    workspace = Workspace(spark, data_dir, work_dir)
    return find_lost_updates(workspace.cases(), workspace.table("delivery_attempts"))


def find_lost_updates(cases: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return completed cases edited between the start of their latest delivery and ``run_date``."""
    started_at = F.col("started_at")
    updated_at = F.col("updated_at")
    completed_cases = cases.filter(
        has_prefix()
        & (F.col("run_status") == COMPLETE)
        & (F.col("run_date") >= updated_at)
    )
    deliveries = attempts.filter(is_delivered()).select(
        F.col("voc_master_id").alias("id"), "started_at", "attempt_id"
    )
    latest_deliveries = latest_per_key(deliveries, ["id"], ["started_at", "attempt_id"])
    missed_by_ms = millis_between(started_at, updated_at).alias("missed_by_ms")
    lost_updates = completed_cases.join(latest_deliveries, "id").filter(
        updated_at > started_at
    )
    return lost_updates.select(
        "id", "voc_no", "attempt_id", started_at, updated_at, missed_by_ms
    )


def state_reconciliation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List cases whose sync state is inconsistent with the queue or the attempt log."""
    workspace = Workspace(spark, data_dir, work_dir)
    return find_state_conflicts(
        workspace.cases(),
        workspace.table("delivery_attempts"),
        workspace.table("queue_messages"),
    )


def find_state_conflicts(
    cases: DataFrame, attempts: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return each case's first conflict with its latest finished attempt or latest message."""
    latest_messages = (
        parse_messages(messages)
        .groupBy(F.col("case_id").alias("id"))
        .agg(F.max("enqueued_at").alias("enqueued_at"))
    )
    run_date = F.col("run_date")
    run_status = F.col("run_status")
    has_message = (F.col("enqueued_at") >= run_date).eqNullSafe(True)
    finding = (
        F.when(
            (run_status == COMPLETE) & is_finished() & ~is_accepted(),
            "complete_but_failed",
        )
        .when((run_status == ERROR) & is_accepted(), "error_but_delivered")
        .when(is_claimed() & run_date.isNull(), "claim_without_date")
        .when(is_claimed() & (F.col("finished_at") > run_date), "outcome_unrecorded")
        .when(is_claimed() & ~has_message, "claim_without_message")
    )
    return (
        cases.filter(run_status.isNotNull())
        .join(get_last_finished_attempts(attempts), "id", "left")
        .join(latest_messages, "id", "left")
        .select("id", finding.alias("finding"), "run_date", "attempt_id")
        .filter(F.isnotnull("finding"))
    )


def needless_resend_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the edits per day that make a case due without changing any payload field."""
    return count_redundant_edits_by_day(
        Workspace(spark, data_dir, work_dir).table("case_changes")
    )


def count_redundant_edits_by_day(changes: DataFrame) -> DataFrame:
    """Count the edits per day that leave the case number, status and categories unchanged."""
    payload_cols = ("voc_no", "status", *CATEGORY_LEVELS)
    edits = changes.filter(is_dated()).select("id", *VERSION_ORDER, *payload_cols)
    payload_values = F.struct(*payload_cols)
    with_previous = Timeline(edits, "id", VERSION_ORDER).scan(
        edits.distinct(), previous=last_before(payload_values)
    )
    # Struct comparison treats null fields as equal.
    is_redundant = payload_values.eqNullSafe(F.col("previous"))
    return (
        with_previous.filter(has_prefix())
        .groupBy(F.col("updated_at").cast("date").alias("edit_day"))
        .agg(
            F.count("*").alias("edits"),
            F.count_if(is_redundant).alias("needless_edits"),
            F.count_distinct(F.when(is_redundant, F.col("id"))).alias("cases_affected"),
        )
        .withColumn("needless_share", F.col("needless_edits") / F.col("edits"))
    )

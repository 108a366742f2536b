"""Sync state recovery after worker shutdowns, lost writes and undetected changes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.attempts import classify_outcome
from caserelay.functions.cases import has_prefix, is_out_of_date
from caserelay.plans import SNAPSHOT_TIME
from caserelay.sync.attempt_log import get_last_finished_attempts
from caserelay.sync.dispatcher import (
    CLAIM_TIMEOUT,
    dispatch,
    find_interrupted_claims,
    queue_and_claim,
    find_stale_claims,
)
from caserelay.sync.enrichment import with_mapping
from caserelay.sync.state import (
    STATE_COLUMNS,
    build_released_states,
    save_state,
    read_stored_states,
)
from caserelay.workspace import Workspace

LOGGED_OUTCOMES = "logged_outcomes"


def rescue_stale(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    timeout: timedelta = CLAIM_TIMEOUT,
) -> DataFrame:
    """Requeue cases with stale claims and reset their claim timestamps."""
    workspace = Workspace(spark, data_dir, work_dir)
    stale_claims = find_stale_claims(workspace.cases(), now, timeout).select(
        *STATE_COLUMNS, "voc_no", "updated_at", F.col("run_date").alias("claimed_at")
    )
    requeued = queue_and_claim(workspace.store, stale_claims, now)
    return requeued.join(read_stored_states(workspace.store), "id").select(
        "id", "voc_no", "claimed_at", "run_date", "run_status", "payload"
    )


def restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Release the claims held by stopped workers, then enqueue all due cases.

    The result shows the state after the release but before the new claims.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    with workspace.store.transaction() as txn:
        claims = find_interrupted_claims(
            workspace.cases(), workspace.table("delivery_attempts")
        )
        released = save_state(txn, build_released_states(claims))

    restarted_workspace = Workspace(spark, data_dir, workspace.store.root)
    cases_after_release = restarted_workspace.cases()
    requeued = dispatch(restarted_workspace, now, batch_size=None)

    affected_cases = released.select("id", F.lit(True).alias("released")).join(
        requeued.select("id", F.lit(True).alias("requeued")), "id", "full"
    )
    return cases_after_release.join(affected_cases.fillna(False), "id").select(
        "id", "released", "run_date", "run_status", "requeued"
    )


def record_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge unrecorded results from the attempt log into the sync state.

    Each case's latest result is written to ``logged_outcomes``, partitioned by outcome so that
    unknown cases are isolated in their own partition.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    with workspace.store.transaction() as txn:
        reconciled = reconcile_logged_results(
            workspace.cases(), workspace.table("delivery_attempts")
        )
        outcomes = txn.replace(LOGGED_OUTCOMES, reconciled, partition_by=["outcome"])
        save_state(txn, outcomes.filter(F.col("outcome") == "applied"))
    return outcomes.withColumnRenamed("id", "voc_master_id")


def reconcile_logged_results(cases: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each case's latest finished attempt, its merge outcome and the resulting state."""
    states = cases.select("id", "run_date", "run_status", F.lit(True).alias("known"))
    is_newer = F.col("known") & (
        F.isnull("run_date") | (F.col("run_date") < F.col("finished_at"))
    )
    outcome = F.when(F.isnull("known"), "unknown_case").when(is_newer, "applied")
    joined = get_last_finished_attempts(attempts).join(states, "id", "left")
    return joined.select(
        "id",
        "attempt_id",
        outcome.otherwise("unchanged").alias("outcome"),
        F.when(is_newer, classify_outcome())
        .otherwise(F.col("run_status"))
        .alias("run_status"),
        F.when(is_newer, F.col("finished_at"))
        .otherwise(F.col("run_date"))
        .alias("run_date"),
    )


def stale_payload_resend(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Requeue otherwise unchanged cases whose history or mapping changed since the last send."""
    workspace = Workspace(spark, data_dir, work_dir)
    stale = find_stale_payloads(
        workspace.cases(),
        workspace.table("voc_mapping"),
        workspace.table("voc_tracking"),
    )
    requeued = queue_and_claim(
        workspace.store, stale.withColumn("sent_at", F.col("run_date")), now
    )
    last_sent_at = F.col("sent_at").alias("run_date")
    return requeued.select("id", "voc_no", last_sent_at, "newer_note", "newer_mapping")


def find_stale_payloads(
    cases: DataFrame, mapping: DataFrame, tracking: DataFrame
) -> DataFrame:
    """Return in-scope cases that are not due but have a note or mapping newer than ``run_date``."""
    up_to_date_cases = with_mapping(
        cases.filter(has_prefix() & ~is_out_of_date()), mapping
    )
    latest_notes = tracking.groupBy(F.col("voc_master_id").alias("id")).agg(
        F.max("created_at").alias("noted_at")
    )
    flagged = up_to_date_cases.join(latest_notes, "id", "left").select(
        *STATE_COLUMNS,
        "voc_no",
        "updated_at",
        (F.col("noted_at") > F.col("run_date")).eqNullSafe(True).alias("newer_note"),
        (F.col("mapped_at") > F.col("run_date"))
        .eqNullSafe(True)
        .alias("newer_mapping"),
    )
    return flagged.filter(F.col("newer_note") | F.col("newer_mapping"))

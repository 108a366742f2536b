"""Steps that enqueue cases, post their documents and apply state transitions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.attempts import classify_outcome, is_accepted, is_finished
from caserelay.functions.cases import is_claimed
from caserelay.functions.changes import UPDATE
from caserelay.operators.updates import update_by_key
from caserelay.plans import SNAPSHOT_TIME
from caserelay.plans.cycles.delivering import redeliver_until_settled
from caserelay.plans.integrity.propagation import delete_cases
from caserelay.plans.steps.enriching import case_documents
from caserelay.sources.rules import REQUESTS
from caserelay.sync.attempt_log import deduplicate_attempts, get_last_finished_attempts
from caserelay.sync.changes import get_latest_changes
from caserelay.sync.delivery import post_documents, unpaced
from caserelay.sync.dispatcher import (
    dispatch,
    find_interrupted_claims,
    select_due_cases,
    read_outbox,
)
from caserelay.sync.endpoints import MixedEndpoint
from caserelay.sync.state import (
    STATE_COLUMNS,
    build_claimed_states,
    build_released_states,
    build_result_states,
    with_state,
)
from caserelay.workspace import Workspace

DRY_RUN_POSTS = "rehearsed_posts"


def backlog_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Enqueue every due case and return the stored outbox."""
    workspace = Workspace(spark, data_dir, work_dir)
    dispatch(workspace, now, batch_size=None)
    return read_outbox(workspace.store)


def rehearsed_posts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Post every case's document to the stub endpoint without changing the sync state."""
    attempts = post_documents(
        case_documents(spark, data_dir, work_dir), unpaced(MixedEndpoint())
    )
    with Workspace(spark, data_dir, work_dir).store.transaction() as txn:
        stored = txn.replace(DRY_RUN_POSTS, attempts)
    return stored.select(
        "id", "http_status", F.isnotnull("error_text").alias("no_reply")
    )


def attempt_results(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify each finished attempt in the log as COMPLETE or ERROR."""
    attempts = Workspace(spark, data_dir, work_dir).table("delivery_attempts")
    outcome = classify_outcome().alias("run_status")
    return deduplicate_attempts(attempts.filter(is_finished()), "http_status", outcome)


def state_after_claims(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Preview the sync state with every due case claimed."""
    cases = Workspace(spark, data_dir, work_dir).cases()
    return with_state(
        cases, build_claimed_states(select_due_cases(cases, batch_size=None), now)
    ).select(*STATE_COLUMNS)


def state_after_successes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Preview the sync state, marking cases COMPLETE if their last post-claim attempt succeeded."""
    return _preview_state_after_results(
        Workspace(spark, data_dir, work_dir), is_accepted()
    )


def state_after_failures(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Preview the sync state, marking cases ERROR if their last post-claim attempt failed."""
    return _preview_state_after_results(
        Workspace(spark, data_dir, work_dir), ~is_accepted()
    )


def state_after_releases(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Preview the sync state after releasing the claims held by stopped workers."""
    workspace = Workspace(spark, data_dir, work_dir)
    interrupted = find_interrupted_claims(
        workspace.cases(), workspace.table("delivery_attempts")
    )
    return with_state(workspace.cases(), build_released_states(interrupted)).select(
        *STATE_COLUMNS
    )


def state_after_retry(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simulate one cycle and one retry from its stored state; return the state of all cases."""
    root = Workspace(spark, data_dir, work_dir).store.root
    redeliver_until_settled(spark, data_dir, root, max_cycles=2)
    return Workspace(spark, data_dir, root).cases().select(*STATE_COLUMNS)


def updated_statuses(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Preview updating status and topic, by key, from each case's latest change feed update.

    Updates with no matching case are also returned, flagged as ``rejected``.
    """
    table = Workspace(spark, data_dir, work_dir).table
    columns = ["id", "status", "topic"]
    updates = get_latest_changes(
        table("case_changes").filter(F.col("op") == UPDATE)
    ).select(columns)
    updated, rejected = update_by_key(
        table("voc_master").select(columns), updates, "id"
    )
    return updated.withColumn("rejected", F.lit(False)).union(
        rejected.withColumn("rejected", F.lit(True))
    )


def remaining_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Preview the type change requests that remain after cascading the change feed's deletes."""
    return delete_cases(Workspace(spark, data_dir, work_dir)).tables[REQUESTS]


def _preview_state_after_results(
    workspace: Workspace, attempt_filter: Column
) -> DataFrame:
    cases = workspace.cases()
    last_attempts = get_last_finished_attempts(
        workspace.table("delivery_attempts")
    ).filter(attempt_filter)
    is_after_claim = F.isnull("run_date") | (F.col("run_date") < F.col("finished_at"))
    pending_results = last_attempts.join(cases.filter(is_claimed()), "id").filter(
        is_after_claim
    )
    return with_state(cases, build_result_states(pending_results)).select(
        *STATE_COLUMNS
    )

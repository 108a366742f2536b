"""Processing of logged job API requests.

Write requests are applied only once: runs that share a ``work_dir`` skip the requests already
recorded there as processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.cases import IN_PROGRESS
from caserelay.sources.store import Transaction
from caserelay.sync.jobs import (
    STARTED,
    StatusRule,
    evaluate_run_flag_requests,
    evaluate_start_requests,
    look_up_jobs,
    build_new_jobs,
    update_started_jobs,
)
from caserelay.workspace import Workspace

JOBS = "job_records"
JOB_OUTBOX = "job_outbox"
CREATE_REQUESTS = "create_requests"
START_REQUESTS = "start_requests"


def job_list(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List every job record as it is stored."""
    return Workspace(spark, data_dir, work_dir).table(JOBS)


def job_insert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create a job for each create request, assigning the next available id."""
    workspace = Workspace(spark, data_dir, work_dir)
    with workspace.store.transaction() as txn:
        if JOBS not in workspace.store:
            workspace.begin_copy(txn, JOBS)
            txn.replace(JOBS, workspace.table(JOBS))
        jobs = workspace.table(JOBS)
        requests = _filter_unprocessed(
            workspace, CREATE_REQUESTS, _read_requests(workspace, "create")
        )
        created = txn.append(CREATE_REQUESTS, build_new_jobs(jobs, requests))
        txn.append(JOBS, created.select(jobs.columns))
    return created.select("request_id", "id", "name", "status")


def job_lookup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process all job lookup requests. A non-numeric job reference matches no job."""
    workspace = Workspace(spark, data_dir, work_dir)
    return look_up_jobs(workspace.table(JOBS), _read_requests(workspace, "get")).select(
        "request_id", "job_id", "job_found", "name", "status", "is_run"
    )


def job_start(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    required_status: str = IN_PROGRESS,
    resulting_status: str = IN_PROGRESS,
) -> DataFrame:
    """Start jobs through the validating service, which rejects unknown jobs and wrong statuses."""
    workspace = Workspace(spark, data_dir, work_dir)
    rule = StatusRule(required_status, resulting_status)
    with workspace.store.transaction() as txn:
        workspace.begin_copy(txn, JOBS)
        jobs = workspace.table(JOBS)
        requests = _filter_unprocessed(
            workspace, START_REQUESTS, _read_requests(workspace, "start", via="service")
        )
        outcomes = evaluate_start_requests(jobs, requests, rule)
        return _apply_start_outcomes(txn, jobs, outcomes, status=rule.resulting).drop(
            "started"
        )


def job_flag_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Start jobs through the unvalidated route, and count the messages queued for each job."""
    workspace = Workspace(spark, data_dir, work_dir)
    with workspace.store.transaction() as txn:
        workspace.begin_copy(txn, JOBS)
        jobs = workspace.table(JOBS)
        requests = _filter_unprocessed(
            workspace, START_REQUESTS, _read_requests(workspace, "start", via="route")
        )
        outcomes = evaluate_run_flag_requests(jobs, requests)
        started = _apply_start_outcomes(txn, jobs, outcomes, is_run=True).filter(
            "started"
        )
    message_counts = started.groupBy(F.col("job_id").alias("id")).count()
    report = workspace.table(JOBS).join(message_counts, "id", "left")
    return report.select(
        "id", "status", "is_run", F.zeroifnull("count").alias("messages")
    )


def _read_requests(
    workspace: Workspace, verb: str, via: str | None = None
) -> DataFrame:
    requests = workspace.table("job_requests").filter(F.col("verb") == verb)
    return requests.filter(F.col("via") == via) if via else requests


def _filter_unprocessed(
    workspace: Workspace, log_table: str, requests: DataFrame
) -> DataFrame:
    processed = workspace.store.read_or_empty(log_table, "request_id bigint")
    return requests.join(processed, "request_id", "left_anti")


def _apply_start_outcomes(
    txn: Transaction, jobs: DataFrame, outcomes: DataFrame, **updates: str | bool
) -> DataFrame:
    """Store the outcomes partitioned by ``started``, queue outbox messages and update the jobs."""
    flagged = outcomes.withColumn("started", F.col("outcome") == STARTED)
    stored = txn.append(START_REQUESTS, flagged, partition_by=["started"])
    started = stored.filter("started")
    txn.append(JOB_OUTBOX, started.select("request_id", "job_id", "payload"))
    txn.replace(JOBS, update_started_jobs(jobs, started, **updates))
    return stored

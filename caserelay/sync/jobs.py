"""Bulk operations for the job API: create, look up and start named background jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caserelay.functions.cases import IN_PROGRESS
from caserelay.functions.keys import numeric_key
from caserelay.functions.messages import job_message, job_run_message
from caserelay.operators.defaults import fill_defaults
from caserelay.operators.skew import lookup_join
from caserelay.operators.updates import update_by_key
from caserelay.sources.rules import JOB_DEFAULTS

RUNNING = "RUNNING"

# Response messages that callers of the job service expect.
NOT_FOUND = "Job not found"
WRONG_STATUS = "Job already started or completed"
STARTED = "Job started"


class StatusRule(NamedTuple):
    """The status required to start a job, and its status once started."""

    required: str = IN_PROGRESS
    resulting: str = IN_PROGRESS


def build_new_jobs(jobs: DataFrame, requests: DataFrame) -> DataFrame:
    """Build one job per request, assigning ids in request order after the existing ``jobs``.

    Only requests made via the service set a status; those made via the route leave it null.
    """
    new_jobs = requests.select(
        "request_id",
        "name",
        F.when(F.col("via") == "service", IN_PROGRESS).alias("status"),
        F.lit(None).cast("boolean").alias("is_run"),
    )
    return fill_defaults(new_jobs, JOB_DEFAULTS, row_key="request_id", stored=jobs)


def look_up_jobs(jobs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's ``job_id``, a ``job_found`` flag and the matching job's columns."""
    job_refs = requests.select(
        "request_id", numeric_key(F.col("job_ref")).alias("job_id")
    )
    lookup = jobs.withColumnRenamed("id", "job_id").withColumn("job_found", F.lit(True))
    return lookup_join(job_refs, lookup, ["job_id"]).fillna(False, ["job_found"])


def evaluate_start_requests(
    jobs: DataFrame, requests: DataFrame, rule: StatusRule
) -> DataFrame:
    """Return the service's ``outcome`` and the ``payload`` to enqueue for each start request.

    If starting a job changes its status, only the first request for that job can succeed.
    """
    allowed = F.col("status").eqNullSafe(rule.required)
    if rule.resulting != rule.required:
        by_job = requests.groupBy(numeric_key(F.col("job_ref")).alias("id"))
        jobs = jobs.join(by_job.agg(F.min("request_id").alias("first_request")), "id")
        allowed &= F.col("request_id") == F.col("first_request")
    outcome = (
        F.when(~F.col("job_found"), NOT_FOUND)
        .when(allowed, STARTED)
        .otherwise(WRONG_STATUS)
    )
    return look_up_jobs(jobs, requests).select(
        "request_id",
        "job_id",
        outcome.alias("outcome"),
        F.when(allowed, job_message(F.col("job_id"), F.col("name"))).alias("payload"),
    )


def evaluate_run_flag_requests(jobs: DataFrame, requests: DataFrame) -> DataFrame:
    """Evaluate start requests made via the route.

    Like :func:`evaluate_start_requests`, but any existing job starts regardless of its status.
    """
    found = F.col("job_found")
    return look_up_jobs(jobs.select("id"), requests).select(
        "request_id",
        "job_id",
        F.when(found, STARTED).otherwise(NOT_FOUND).alias("outcome"),
        F.when(found, job_run_message(F.col("job_id"))).alias("payload"),
    )


def update_started_jobs(
    jobs: DataFrame, started: DataFrame, **values: str | bool
) -> DataFrame:
    """Return the job table with ``values`` set on every job referenced in ``started``."""
    started_ids = started.select(F.col("job_id").alias("id")).distinct()
    updates = started_ids.withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )
    return update_by_key(jobs, updates, "id").table

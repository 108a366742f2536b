"""Test the records persisted and the messages enqueued by the job API."""

from caserelay.plans.jobs import requests
from caserelay.sources.store import Store
from tests.rows import add_file, call, values

PENDING_TO_RUNNING = {"required_status": "PENDING", "resulting_status": "RUNNING"}


def read_queued_payloads(spark, work_dir) -> list[str]:
    return values(Store(spark, work_dir).read(requests.JOB_OUTBOX), "payload")


def test_job_insert_assigns_next_id_and_is_idempotent(spark, tables, work_dir):
    data_dir = tables(
        job_records=[{"id": 1, "name": "first"}, {"id": 2, "name": "second"}],
        job_requests=[call(5, "create", "route", name="third")],
    )
    assert values(requests.job_insert(spark, data_dir, work_dir), "id") == [3]
    add_file(data_dir, "job_requests", [call(4, "create", name="late")])
    assert values(requests.job_insert(spark, data_dir, work_dir), "id") == [4]
    assert values(
        requests.job_list(spark, data_dir, work_dir), "id", "name", "status"
    ) == [
        (1, "first", None),
        (2, "second", None),
        (3, "third", None),
        (4, "late", "IN_PROGRESS"),
    ]


def test_first_job_gets_id_one_and_can_be_looked_up(spark, tables, work_dir):
    data_dir = tables(
        job_requests=[call(1, "create", name="export"), call(2, "get", job_ref="1")]
    )
    requests.job_insert(spark, data_dir, work_dir)
    assert values(requests.job_lookup(spark, data_dir, work_dir), "name") == ["export"]


def test_rejected_start_requests_have_no_effect(spark, tables, work_dir):
    data_dir = tables(
        job_records=[{"id": 1, "status": "COMPLETED"}],
        job_requests=[call(1, "start", job_ref="999"), call(2, "start", job_ref="1")],
    )
    outcomes_df = requests.job_start(spark, data_dir, work_dir, **PENDING_TO_RUNNING)
    assert values(outcomes_df, "request_id", "outcome") == [
        (1, "Job not found"),
        (2, "Job already started or completed"),
    ]
    assert read_queued_payloads(spark, work_dir) == []
    assert values(requests.job_list(spark, data_dir, work_dir), "status") == [
        "COMPLETED"
    ]


def test_job_start_with_status_transition_succeeds_only_once(spark, tables, work_dir):
    data_dir = tables(
        job_records=[{"id": 1, "name": "export", "status": "PENDING"}],
        job_requests=[call(1, "start", job_ref="1"), call(2, "start", job_ref="01")],
    )
    outcomes_df = requests.job_start(spark, data_dir, work_dir, **PENDING_TO_RUNNING)
    assert values(outcomes_df.filter("outcome = 'Job started'"), "request_id") == [1]
    assert read_queued_payloads(spark, work_dir) == ['{"jobId":1,"name":"export"}']
    assert values(requests.job_list(spark, data_dir, work_dir), "status") == ["RUNNING"]


def test_route_enqueues_each_valid_request_once_and_records_rejections(
    spark, tables, work_dir
):
    job_refs = ["1", "1", "2", "one"]
    data_dir = tables(
        job_records=[{"id": 1, "status": "FAILED"}],
        job_requests=[
            call(n, "start", "route", job_ref=ref) for n, ref in enumerate(job_refs)
        ],
    )
    for _ in range(2):
        requests.job_flag_run(spark, data_dir, work_dir)
    assert read_queued_payloads(spark, work_dir) == ['{"id":1}'] * 2
    rejected_df = (
        Store(spark, work_dir).read(requests.START_REQUESTS).filter("NOT started")
    )
    assert values(rejected_df, "request_id") == [2, 3]

"""Tests for reports and individual pipeline steps on small inputs with hand-computed results."""

import pytest

from caserelay.catalog import all_jobs
from tests.rows import (
    CATEGORY_PATH,
    at,
    attempt,
    case,
    change,
    claimed,
    detail,
    mapping,
    message,
    note,
    status,
    uid,
    values,
    write_tables,
)

JOBS = all_jobs()
SECONDS_PER_HOUR = 3600


def make_failed_attempt(
    attempt_id: int, case_number: int, offset_seconds: float = 0
) -> dict:
    return attempt(attempt_id, case_number, offset_seconds, http_status=500)


def test_cases_as_of_returns_point_in_time_snapshot(spark, tables):
    changes = [
        change(1, 1, 0, status="A"),
        change(2, 1, 10, status="B"),
        change(3, 1, 11),
    ]
    changes += [change(4, 2, 0), change(5, 2, 10, op="DELETE"), change(6, 3, 11)]
    result_df = JOBS["cases_as_of"](spark, tables(case_changes=changes), moment=at(10))
    assert values(result_df) == [(uid(1), 2, "C1", "B", at(10))]


def test_edit_is_on_time_if_delivered_within_one_hour(spark, tables):
    data_dir = tables(
        case_changes=[change(n, n) for n in (1, 1, 2, 3, 4)],
        delivery_attempts=[
            *(
                attempt(1, 1, SECONDS_PER_HOUR - 10),
                attempt(2, 2, SECONDS_PER_HOUR - 9),
            ),
            *(make_failed_attempt(3, 3, 5), attempt(4, 4, -1)),
        ],
    )
    assert values(JOBS["sync_freshness_daily"](spark, data_dir)) == [
        (at(0).date(), 4, 1, 1, 2, 0.25)
    ]


def test_queue_blocker_requires_two_failures_since_last_success(spark, tables):
    attempts = [
        make_failed_attempt(1, 1),
        attempt(2, 1, 20),
        make_failed_attempt(3, 1, 40),
        make_failed_attempt(4, 1, 60),
    ]
    data_dir = tables(
        voc_master=[case(1), case(2, updated_at=at(1)), case(3, updated_at=at(-1))],
        delivery_attempts=[
            *attempts,
            make_failed_attempt(5, 2),
            make_failed_attempt(5, 2),
        ],
    )
    assert values(JOBS["queue_blockers"](spark, data_dir)) == [
        (uid(1), "C1", 2, at(40), 500, 1)
    ]


def test_queue_depth_carries_forward_through_empty_hours(spark, tables):
    data_dir = tables(
        queue_messages=[message(seq, 1) for seq in (1, 2, 3)],
        delivery_attempts=[attempt(1, 1, -5), attempt(2, 1, 2 * SECONDS_PER_HOUR)],
    )
    assert values(JOBS["queue_depth_hourly"](spark, data_dir)) == [
        (at(0), 3, 1, 1, 1),
        (at(SECONDS_PER_HOUR), 0, 0, 0, 1),
        (at(2 * SECONDS_PER_HOUR), 0, 0, 1, 0),
    ]


def test_outage_spans_midnight_but_ends_at_empty_hour(spark, tables):
    attempts = [
        make_failed_attempt(1, 1, -1),
        make_failed_attempt(2, 1),
        make_failed_attempt(3, 2),
        attempt(4, 3),
        make_failed_attempt(5, 1, 2 * SECONDS_PER_HOUR),
    ]
    attempts += [
        make_failed_attempt(6, 1, 3 * SECONDS_PER_HOUR),
        attempt(7, 1, 3 * SECONDS_PER_HOUR),
    ]
    assert values(
        JOBS["endpoint_outages"](spark, tables(delivery_attempts=attempts))
    ) == [
        (at(-SECONDS_PER_HOUR), at(SECONDS_PER_HOUR), 4, 3, 2),
        (at(2 * SECONDS_PER_HOUR), at(3 * SECONDS_PER_HOUR), 1, 1, 1),
    ]


def test_state_reconciliation_reports_each_mismatch_type(spark, tables):
    cases = [claimed(1, run_status="COMPLETE"), claimed(2, run_status="ERROR")]
    data_dir = tables(
        voc_master=[
            *cases,
            claimed(3, run_date=None),
            claimed(4),
            claimed(5),
            claimed(6),
        ],
        delivery_attempts=[make_failed_attempt(1, 1), attempt(2, 2), attempt(4, 4)],
        queue_messages=[message(1, 5), message(2, 6, enqueued_at=at(1))],
    )
    assert values(
        JOBS["state_reconciliation"](spark, data_dir), "id", "finding", "attempt_id"
    ) == [
        (uid(1), "complete_but_failed", 1),
        (uid(2), "error_but_delivered", 2),
        (uid(3), "claim_without_date", None),
        (uid(4), "outcome_unrecorded", 4),
        (uid(5), "claim_without_message", None),
    ]


@pytest.fixture(scope="module")
def small_service(spark, tmp_path_factory):
    """Write a small dataset covering several delivery outcomes.

    Case 1 was delivered before being claimed. After being claimed, case 2 was delivered
    and case 3 failed. Case 4 has an unfinished attempt.
    """
    other_cases = [
        case(5, voc_no="R5", status="ODD"),
        claimed(6, run_status="COMPLETE"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("service"),
        voc_master=[
            claimed(1, **CATEGORY_PATH),
            claimed(2),
            claimed(3),
            claimed(4),
            *other_cases,
        ],
        voc_detail=[detail(1, 1), detail(2, 1)],
        voc_mapping=[mapping(1, topic_name="Power", issue_name="Cut"), mapping(2)],
        voc_status=[status(1, cc_maping="A")],
        voc_tracking=[
            note(1, 1),
            note(2, 1),
            note(3, 1, created_at=at(-1)),
            note(4, 9),
        ],
        queue_messages=[
            *(message(1, 1), message(2, 1), message(3, 6), message(4, 9)),
            message(5, 0, payload='{"vocMasterId":""}'),
        ],
        delivery_attempts=[
            *(attempt(1, 1, -9), attempt(2, 2), make_failed_attempt(3, 3)),
            attempt(4, 4, finished_at=None),
        ],
    )


IN_FLIGHT = (at(1), "IN_PROGRESS")
UNTOUCHED = [(None, None), (at(1), "COMPLETE")]


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("cases_with_prefix", "voc_no", ["C1", "C2", "C3", "C4", "C6"]),
        ("out_of_date_cases", "id", [uid(n) for n in (1, 2, 3, 4, 5)]),
        ("oldest_due_cases", "id", [uid(n) for n in (1, 2, 3, 4)]),
        ("queued_cases", "id", [uid(1), uid(6)]),
        ("messages_with_id", "seq", [1, 2, 3, 4]),
        ("claimed_messages", "seq", [1, 2]),
        ("first_messages", "seq", [1, 3, 4]),
        ("cases_per_detail", "id", [uid(n) for n in (1, 1, 2, 3, 4, 5, 6)]),
        ("mapped_cases", "cc_code", [None] * 5 + ["CC1", "CC2"]),
        ("translated_cases", "cc_maping", [None] + ["A"] * 5),
        ("noted_cases", "detail", [None] * 5 + ["note 2"]),
        ("latest_entries", "detail", ["note 2", "note 4"]),
        ("case_descriptions", "desc", [""] * 5 + ["Power > Cut"]),
        ("attempt_results", "run_status", ["COMPLETE", "COMPLETE", "ERROR"]),
        (
            "state_after_successes",
            "run_date run_status",
            [*UNTOUCHED, *[IN_FLIGHT] * 3, (at(10), "COMPLETE")],
        ),
        (
            "state_after_failures",
            "run_date run_status",
            [*UNTOUCHED, *[IN_FLIGHT] * 3, (at(10), "ERROR")],
        ),
        (
            "state_after_releases",
            "run_date run_status",
            [(None, None), *UNTOUCHED, *[IN_FLIGHT] * 3],
        ),
    ],
)
def test_pipeline_step_returns_expected_rows(
    spark, small_service, name, columns, expected
):
    assert values(JOBS[name](spark, small_service), *columns.split()) == expected

"""Test dispatcher and worker messages and persisted state, including across interruptions."""

from datetime import timedelta

import pytest
from caserelay.plans.cycles import recovery
from caserelay.plans.cycles.dispatching import dispatch_backlog, dispatch_cycle
from caserelay.sync.dispatcher import read_outbox
from caserelay.sync.service import run_service
from caserelay.sync.triage import parse_messages
from caserelay.workspace import Workspace
from tests.doubles import stopped_at_commit
from tests.rows import at, attempt, case, claimed, message, note, values


def get_queued_voc_numbers(workspace: Workspace) -> list[str]:
    messages_df = parse_messages(read_outbox(workspace.store))
    return [voc_no for _, voc_no in values(messages_df, "seq", "raw_voc_no")]


def test_dispatch_cycle_requeues_oldest_cases_while_in_flight(spark, tables, work_dir):
    data_dir = tables(
        voc_master=[case(1, updated_at=at(2)), case(2, updated_at=at(1)), case(3)]
    )
    for _ in range(2):
        dispatch_cycle(spark, data_dir, work_dir, now=at(60), batch_size=2)

    workspace = Workspace(spark, data_dir, work_dir)
    assert get_queued_voc_numbers(workspace) == ["C3", "C2", "C3", "C2"]
    assert values(
        workspace.cases(), "voc_no", "updated_at", "run_date", "run_status"
    ) == [
        ("C1", at(2), None, None),
        ("C2", at(1), at(60), "IN_PROGRESS"),
        ("C3", at(0), at(60), "IN_PROGRESS"),
    ]


def test_dispatch_cycle_without_due_cases_writes_nothing(
    spark, tables, tmp_path, work_dir
):
    data_dir = tables(voc_master=[case(1, run_date=at(0), run_status="COMPLETE")])
    assert dispatch_cycle(spark, data_dir, work_dir).isEmpty()
    assert not (tmp_path / "work").exists()


def test_interrupted_dispatch_loses_no_cases(spark, tables, work_dir):
    data_dir = tables(voc_master=[case(1), case(2)])
    with stopped_at_commit():
        dispatch_backlog(spark, data_dir, work_dir)
    assert values(dispatch_backlog(spark, data_dir, work_dir), "messages") == [1, 1]


def test_run_service_rejects_unknown_mode(spark, tables):
    with pytest.raises(ValueError, match="mode"):
        run_service("both", Workspace(spark, tables()))


def test_stale_claim_recovery_is_idempotent(spark, tables, work_dir):
    data_dir = tables(
        voc_master=[claimed(1, run_date=at(0)), claimed(2, run_date=at(1))]
    )
    settings = {"now": at(61), "timeout": timedelta(minutes=1)}
    assert values(
        recovery.rescue_stale(spark, data_dir, work_dir, **settings), "voc_no"
    ) == ["C1"]
    assert recovery.rescue_stale(spark, data_dir, work_dir, **settings).isEmpty()
    assert get_queued_voc_numbers(Workspace(spark, data_dir, work_dir)) == ["C1"]


def test_released_case_with_other_prefix_keeps_null_run_state(spark, tables, work_dir):
    data_dir = tables(
        voc_master=[claimed(1), claimed(2, voc_no="R2")],
        delivery_attempts=[attempt(n, n, finished_at=None) for n in (1, 2)],
    )
    recovery.restart_after_stop(spark, data_dir, work_dir, now=at(60))
    workspace = Workspace(spark, data_dir, work_dir)
    assert get_queued_voc_numbers(workspace) == ["C1"]
    states = values(workspace.cases(), "run_date", "run_status")
    assert states == [(None, None), (at(60), "IN_PROGRESS")]


def test_logged_outcomes_are_applied_once(spark, tables, work_dir):
    data_dir = tables(
        voc_master=[claimed(1)], delivery_attempts=[attempt(1, 1), attempt(2, 9)]
    )
    for outcome in ("applied", "unchanged"):
        outcomes_df = recovery.record_outcomes(spark, data_dir, work_dir)
        assert values(outcomes_df, "outcome") == [outcome, "unknown_case"]
        cases_df = Workspace(spark, data_dir, work_dir).cases()
        assert values(cases_df, "run_date", "run_status") == [(at(10), "COMPLETE")]

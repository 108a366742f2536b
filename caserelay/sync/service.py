"""Run the dispatcher and the worker as one service."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import functions as F

from caserelay.functions.cases import ERROR, is_due
from caserelay.functions.times import timestamp_literal, utc_now
from caserelay.sources.scratch import temporary_copy
from caserelay.sync.delivery import Sender
from caserelay.sync.dispatcher import (
    BATCH_SIZE,
    LAST_QUEUED_SEQ,
    TICK_INTERVAL,
    dispatch,
)
from caserelay.sync.worker import send, work_off_outbox
from caserelay.workspace import Workspace

DISPATCHER = "dispatcher"
WORKER = "worker"

FINISHED_CYCLES = "redelivery.finished_cycles"
LAST_CYCLE_FAILURES = "redelivery.last_cycle_failures"


def run_service(
    mode: str,
    workspace: Workspace,
    *,
    now: datetime | None = None,
    batch_size: int | None = BATCH_SIZE,
    sender: Sender | None = None,
    stamp: str = "read_at",
) -> int:
    """Run the dispatcher or the worker once; return the number of messages queued or handled.

    ``now`` and ``batch_size`` apply to the dispatcher; ``sender`` and ``stamp`` to the worker.
    """
    if mode == DISPATCHER:
        previous_seq = workspace.store.mark(LAST_QUEUED_SEQ, 0)
        dispatch(workspace, now or utc_now(), batch_size)
        return workspace.store.mark(LAST_QUEUED_SEQ, 0) - previous_seq
    if mode != WORKER:
        raise ValueError(f"the mode must be {DISPATCHER!r} or {WORKER!r}, not {mode!r}")
    if sender is None:
        raise ValueError("the worker needs a sender")
    return work_off_outbox(workspace, sender, F.col(stamp))


def redeliver(
    workspace: Workspace,
    first_claim_at: datetime,
    sender_factory: Callable[[int, datetime], Sender],
    max_cycles: int | None = None,
) -> None:
    """Send all due cases in cycles one tick apart, until a cycle has no failures.

    ``sender_factory`` receives each cycle's number and claim time. Every cycle re-reads the cases,
    so it picks up any that were edited or became due in the meantime. There is no backoff and no
    per-case retry limit. After an interruption or reaching ``max_cycles``, a call with the same
    ``first_claim_at`` resumes from the last finished cycle.
    """
    store = workspace.store
    cycles_key, failures_key = (
        f"{key}@{first_claim_at.isoformat()}"
        for key in (FINISHED_CYCLES, LAST_CYCLE_FAILURES)
    )
    cycle = store.mark(cycles_key, 0)
    while store.mark(failures_key) != 0 and (max_cycles is None or cycle < max_cycles):
        claimed_at = first_claim_at + cycle * TICK_INTERVAL
        cycle += 1
        sender = sender_factory(cycle, claimed_at)
        sender.clock.wait_until(claimed_at)
        timestamps = {
            "run_date": timestamp_literal(claimed_at),
            "read_at": timestamp_literal(sender.clock.now()),
        }
        with store.transaction() as txn, temporary_copy(
            workspace.cases().filter(is_due())
        ) as due:
            outcomes = send(
                workspace, txn, due.withColumns(timestamps), sender, is_wanted=is_due
            )
            txn.mark(cycles_key, cycle)
            txn.mark(
                failures_key, outcomes.filter(F.col("run_status") == ERROR).count()
            )

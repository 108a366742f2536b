"""Streaming jobs that post documents. Without a sender they run against a stub endpoint.

``workers``, ``min_attempt_time`` and ``commit_every`` override the sender's settings.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.cases import ERROR, has_prefix, is_due, is_out_of_date
from caserelay.functions.times import timestamp_literal
from caserelay.operators.narrowing import Prefilter, keep_all, narrowing_to
from caserelay.operators.picking import latest_per_key
from caserelay.plans import SNAPSHOT_TIME
from caserelay.session import run_concurrently
from caserelay.sources.schemas import get_declared_schema
from caserelay.sources.store import Transaction
from caserelay.sources.tables import empty_table
from caserelay.streaming.runner import DEFAULT_TRIGGER_POLICY, Cadence, StreamJob
from caserelay.sync.changes import (
    CASES,
    KEPT,
    read_current_versions,
    is_tombstone,
    merge_changes,
    quarantine_unusable,
    save_versions,
)
from caserelay.sync.clocks import RehearsalClock
from caserelay.sync.delivery import MIN_ATTEMPT_TIME, Sender, unpaced
from caserelay.sync.dispatcher import OUTBOX, TICK_INTERVAL, dispatch, read_outbox
from caserelay.sync.endpoints import AcceptingEndpoint, MixedEndpoint
from caserelay.sync.notes import keep_latest_notes
from caserelay.sync.state import (
    build_claimed_states,
    save_state,
    read_stored_states,
    with_state,
)
from caserelay.sync.triage import parse_messages
from caserelay.sync.worker import (
    HANDLED_MESSAGES,
    handle_messages,
    handle_outbox,
    read_outcomes,
    send,
    work_off_outbox,
)
from caserelay.workspace import Workspace


def sync_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    sender: Sender | None = None,
    workers: int | None = None,
    min_attempt_time: timedelta | None = None,
    commit_every: int | None = None,
    cadence: Cadence = DEFAULT_TRIGGER_POLICY,
) -> DataFrame:
    """Sync the change feed to the external system and return each case as it was last sent."""
    workspace = Workspace(spark, data_dir, work_dir)
    sender = (sender or unpaced(AcceptingEndpoint())).tuned(
        workers, min_attempt_time, commit_every
    )
    job = StreamJob(workspace, "sync", cadence)
    sync = ChangeSyncProcessor(workspace, sender)
    job.run(
        job.feed("case_changes"),
        sync.merge_and_claim,
        sync.claim_due,
        sync.send_claimed,
    )

    sent = read_outcomes(workspace.store).select(
        "id",
        "store_version",
        "voc_no",
        "status",
        "updated_at",
        "cc_code",
        "detail",
        "run_status",
    )
    last_sent = latest_per_key(sent, ["id"], ["store_version"]).drop("store_version")
    return last_sent.join(
        workspace.table(CASES).filter(has_prefix()), "id", "left_semi"
    )


class ChangeSyncProcessor:
    """Merges each micro-batch of changes into the case table, then sends all due cases.

    The merged cases and their claims are committed before anything is sent, so after a restart
    only the unsent cases are in flight.

    A batch scans every case, unless this processor has been the only writer to the store and the
    source case table since the previous batch. Then only newly changed or previously failed cases
    can be due, and a small batch avoids shuffling the large tables.
    """

    def __init__(self, workspace: Workspace, sender: Sender):
        self.space, self.sender = workspace, sender
        self._claimed: DataFrame | None = None
        self._failed: DataFrame | None = None
        self._outside_writes: tuple | None = None
        self._version: int | None = None

    def merge_and_claim(self, txn: Transaction, changes: DataFrame) -> None:
        """Quarantine invalid changes, merge the valid ones, and claim every due case."""
        run_concurrently(
            self.space.spark,
            partial(quarantine_unusable, txn, changes),
            partial(keep_latest_notes, self.space, txn),
            partial(self._claim, txn, changes, self._known_due()),
        )

    def claim_due(self, txn: Transaction) -> None:
        """Claim cases that are due without a new change. Write nothing if there are none."""
        known_ids = self._known_due()
        due = (
            self.space.cases().filter(is_due()).select("id")
            if known_ids is None
            else known_ids
        )
        if due.isEmpty():
            self._failed = due.limit(0)
        else:
            no_changes = empty_table(
                self.space.spark, get_declared_schema("case_changes")
            )
            self._claim(txn, no_changes, known_ids)

    def send_claimed(self) -> None:
        """Send the cases whose claims have just been committed."""
        claimed, self._claimed = self._claimed, None
        if claimed is not None:
            with self.space.store.transaction() as txn:
                run_date = F.greatest("read_at", "updated_at")
                outcomes = send(self.space, txn, claimed, self.sender, run_date)
            self._failed = outcomes.filter(F.col("run_status") == ERROR).select("id")
        self._version = self.space.store.version

    def _known_due(self) -> DataFrame | None:
        """Return the ids of all due cases if known without a table scan, otherwise ``None``."""
        store = self.space.store
        previous = (self._outside_writes, self._version)
        self._outside_writes = (
            store.last_foreign_version,
            self.space.source.stamp(CASES),
        )
        return (
            self._failed if (self._outside_writes, store.version) == previous else None
        )

    def _claim(
        self, txn: Transaction, changes: DataFrame, due: DataFrame | None
    ) -> None:
        def save_all_cases() -> DataFrame:
            return save_versions(txn, self._merged(changes, keep_all), all_cases=True)

        now = self.sender.clock.now()
        if CASES in self.space.store:
            prefilter = (
                keep_all
                if due is None
                else narrowing_to(changes.select("id").union(due))
            )
            merged = self._merged(changes, prefilter).filter(
                (F.col("outcome") != KEPT) | F.col("due")
            )
            saved = save_versions(txn, merged, all_cases=False)
        else:
            saved = self.space.begin_copy(txn, CASES, meanwhile=save_all_cases)
        timestamps = dict.fromkeys(("run_date", "read_at"), timestamp_literal(now))
        self._claimed = saved.filter("due").withColumns(timestamps)
        save_state(txn, build_claimed_states(self._claimed, now))

    def _merged(self, changes: DataFrame, prefilter: Prefilter) -> DataFrame:
        """Return the merged version of each case with a ``due`` flag."""
        versions = with_state(
            read_current_versions(self.space, prefilter).withColumn(
                "tried_here", F.lit(False)
            ),
            read_stored_states(self.space.store, prefilter).withColumn(
                "tried_here", F.lit(True)
            ),
        )
        # A late-arriving change predates the last send, so its timestamp alone won't make it due.
        supersedes_sent = F.col("tried_here") & (F.col("outcome") != KEPT)
        due = has_prefix() & ~is_tombstone() & (is_out_of_date() | supersedes_sent)
        return (
            merge_changes(versions, changes).withColumn("due", due).drop("tried_here")
        )


def worker_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    sender: Sender | None = None,
    workers: int | None = None,
    min_attempt_time: timedelta | None = None,
    commit_every: int | None = None,
    cadence: Cadence = DEFAULT_TRIGGER_POLICY,
) -> DataFrame:
    """Consume the queue and the outbox, sending each claimed case once.

    The dispatcher's outbox is drained after every batch and in every idle interval. Returns the
    message and send counts for each case, with its latest HTTP status and run status.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    sender = (sender or unpaced(MixedEndpoint())).tuned(
        workers, min_attempt_time, commit_every
    )

    def drain_outbox() -> None:
        _update_notes(workspace)
        work_off_outbox(workspace, sender)

    _update_notes(workspace)
    job = StreamJob(workspace, "worker", cadence)
    process_batch = partial(handle_messages, workspace, sender=sender)
    job.run(job.feed("queue_messages"), process_batch, afterwards=drain_outbox)

    handled = workspace.store.read_or_empty(HANDLED_MESSAGES, "case_id string")
    message_counts = handled.groupBy("case_id").count().toDF("id", "messages")
    outcomes = read_outcomes(workspace.store).select(
        "id", "store_version", "http_status"
    )
    last_sent = latest_per_key(
        outcomes, ["id"], ["store_version"], F.count("*").alias("sends")
    )
    return (
        message_counts.join(workspace.cases(), "id")
        .join(last_sent, "id", "left")
        .select(
            "id",
            "messages",
            F.zeroifnull("sends").alias("sends"),
            "http_status",
            "run_status",
        )
    )


def consume_outbox(
    workspace: Workspace,
    sender: Sender,
    cadence: Cadence = DEFAULT_TRIGGER_POLICY,
    stop_at: int | None = None,
) -> None:
    """Run a streaming worker on the dispatcher's outbox, sending in queue order.

    A batch may contain out-of-order messages or messages from a tick that never committed. It is
    therefore used only as a high-water mark, and committed messages up to that mark are processed.
    With ``stop_at`` the worker stops on reaching that message; see :func:`handle_outbox`.
    """
    process_outbox = partial(handle_outbox, workspace, sender=sender, stop_at=stop_at)

    def process_batch(txn: Transaction, messages: DataFrame) -> None:
        _update_notes(workspace)
        process_outbox(txn, through=messages.agg(F.max("seq")).first()[0])

    job = StreamJob(workspace, "outbox_worker", cadence)
    job.run(job.appended(OUTBOX, "seq bigint"), process_batch, when_idle=process_outbox)


def dispatcher_worker_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
    missed_ticks: int = 2,
) -> DataFrame:
    """Simulate a worker outage between ticks and return the outcome of every message.

    The worker stops on the last message of the first tick, misses some ticks, and then resumes.
    Rerunning with the same ``now`` resumes an interrupted simulation.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    ticks = [now + i * TICK_INTERVAL for i in range(missed_ticks + 1)]

    def get_last_message() -> tuple[int | None, datetime | None]:
        return (
            read_outbox(workspace.store).agg(F.max("seq"), F.max("enqueued_at")).first()
        )

    def create_sender(tick: datetime) -> Sender:
        return unpaced(MixedEndpoint(), RehearsalClock(tick + MIN_ATTEMPT_TIME))

    last_tick = get_last_message()[1] or datetime.min
    for tick in ticks:
        if tick > last_tick:
            dispatch(workspace, tick, batch_size=None)
        if tick == now >= last_tick:
            consume_outbox(
                workspace, create_sender(tick), stop_at=get_last_message()[0]
            )
    consume_outbox(workspace, create_sender(ticks[-1]))

    messages = parse_messages(read_outbox(workspace.store, with_found_state=True))
    sent = read_outcomes(workspace.store).select("seq", F.lit(True).alias("sent"))
    tick_no = F.array_position(
        F.array(*map(timestamp_literal, ticks)), F.col("enqueued_at")
    )
    return (
        messages.withColumns({"id": F.col("case_id"), "tick_no": tick_no.cast("int")})
        .filter(F.col("tick_no") > 0)
        .join(sent, "seq", "left")
        .join(read_stored_states(workspace.store), "id")
        .select(
            "tick_no",
            "id",
            "found_status",
            "found_date",
            "sent",
            "run_status",
            "run_date",
        )
        .fillna(False, ["sent"])
    )


def _update_notes(workspace: Workspace) -> None:
    with workspace.store.transaction() as txn:
        keep_latest_notes(workspace, txn)

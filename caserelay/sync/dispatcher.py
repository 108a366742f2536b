"""The dispatcher: select due cases, enqueue a message for each and claim them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caserelay.functions.cases import SYNCED_PREFIX, is_claimed, is_due
from caserelay.functions.messages import case_message
from caserelay.functions.times import timestamp_literal
from caserelay.operators.numbering import number_rows
from caserelay.operators.picking import latest_per_key
from caserelay.sources.schemas import SCHEMAS
from caserelay.sources.store import Store
from caserelay.sync.state import STATE_COLUMNS, build_claimed_states, save_state
from caserelay.workspace import Workspace

OUTBOX = "outbox"
LAST_QUEUED_SEQ = "outbox.last_seq"

# Default dispatch rate, and the timeout after which a claim is considered stale.
BATCH_SIZE = 5
TICK_INTERVAL = timedelta(minutes=1)
CLAIM_TIMEOUT = timedelta(minutes=15)

QUEUE_ORDER = ["updated_at", "id"]
PREVIOUS_STATE_SCHEMA = "found_status string, found_date timestamp_ntz"


def read_outbox(store: Store, with_found_state: bool = False) -> DataFrame:
    """Read all messages enqueued so far, using the ``queue_messages`` schema.

    ``with_found_state`` adds the sync state that each message's claim replaced.
    """
    schema = SCHEMAS["queue_messages"]
    return store.read_or_empty(
        OUTBOX, f"{schema}, {PREVIOUS_STATE_SCHEMA}" if with_found_state else schema
    )


def select_due_cases(
    cases: DataFrame, batch_size: int | None = BATCH_SIZE, prefix: str = SYNCED_PREFIX
) -> DataFrame:
    """Return the ``batch_size`` longest-waiting due cases, or all of them if it is ``None``.

    Failed cases keep their queue position, so a few that always fail can fill every limited batch.
    """
    due = cases.filter(is_due(prefix))
    return due if batch_size is None else due.orderBy(*QUEUE_ORDER).limit(batch_size)


def find_stale_claims(
    cases: DataFrame, now: datetime, timeout: timedelta = CLAIM_TIMEOUT
) -> DataFrame:
    """Return the cases that have been in flight for longer than ``timeout``."""
    return cases.filter(
        is_claimed() & (F.col("run_date") < timestamp_literal(now - timeout))
    )


def find_interrupted_claims(cases: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the in-flight cases whose latest logged attempt never finished."""
    case_attempts = attempts.select(
        F.col("voc_master_id").alias("id"), "started_at", "attempt_id", "finished_at"
    )
    latest = latest_per_key(case_attempts, ["id"], ["started_at", "attempt_id"])
    return cases.filter(is_claimed()).join(
        latest.filter(F.isnull("finished_at")), "id", "left_semi"
    )


def queue_and_claim(store: Store, cases: DataFrame, now: datetime) -> DataFrame:
    """Append one message per case to the outbox, oldest case first, and claim the cases.

    Messages and claims are committed atomically, so no worker sees one without the other. Nothing
    is committed if ``cases`` is empty. Returns the input rows with ``pick_no`` and ``payload``
    added and the sync state columns dropped.
    """
    batch, row_count = number_rows(cases, QUEUE_ORDER, "pick_no")
    batch = batch.withColumn("payload", case_message(F.col("id"), F.col("voc_no")))
    if row_count:
        with store.transaction() as txn:
            last_seq = store.mark(LAST_QUEUED_SEQ, 0)
            messages = batch.select(
                (F.col("pick_no") + last_seq).alias("seq"),
                timestamp_literal(now).alias("enqueued_at"),
                "payload",
                F.col("run_status").alias("found_status"),
                F.col("run_date").alias("found_date"),
            )
            txn.append(OUTBOX, messages)
            save_state(txn, build_claimed_states(batch, now))
            txn.mark(LAST_QUEUED_SEQ, last_seq + row_count)
    return batch.drop("run_status", "run_date")


def dispatch(
    workspace: Workspace,
    now: datetime,
    batch_size: int | None = BATCH_SIZE,
    prefix: str = SYNCED_PREFIX,
) -> DataFrame:
    """Run one tick. Returns ``id``, ``voc_no``, ``updated_at``, ``pick_no`` and ``payload``."""
    due = select_due_cases(workspace.cases(), batch_size, prefix)
    return queue_and_claim(
        workspace.store, due.select(*STATE_COLUMNS, "voc_no", "updated_at"), now
    )

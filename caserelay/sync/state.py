"""Per-case sync state: the time (``run_date``) and status (``run_status``) of the last attempt.

The case table supplies the initial state. Each later step upserts one narrow row per affected
case, so claiming a few cases never rewrites the others and cannot modify ``updated_at``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caserelay.functions.attempts import classify_outcome
from caserelay.functions.cases import IN_PROGRESS
from caserelay.functions.times import timestamp_literal
from caserelay.operators.narrowing import Prefilter, keep_all
from caserelay.operators.updates import update_by_key
from caserelay.sources.store import Store, Transaction

SYNC_STATE = "sync_state"
STATE_COLUMNS = ("id", "run_date", "run_status")
STATE_SCHEMA = "id string, run_date timestamp_ntz, run_status string"


def build_claimed_states(cases: DataFrame, now: datetime) -> DataFrame:
    """Build state rows that mark cases as claimed for the workers at ``now``."""
    return _build_state(cases, timestamp_literal(now), F.lit(IN_PROGRESS))


def build_released_states(cases: DataFrame) -> DataFrame:
    """Build state rows that reset cases to never sent."""
    return _build_state(
        cases, F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("string")
    )


def build_result_states(
    outcomes: DataFrame, run_date: Column | None = None
) -> DataFrame:
    """Build COMPLETE or ERROR states from attempts. ``run_date`` defaults to ``finished_at``."""
    return _build_state(
        outcomes,
        F.col("finished_at") if run_date is None else run_date,
        classify_outcome(),
    )


def save_state(
    txn: Transaction, states: DataFrame, all_cases: bool = False
) -> DataFrame:
    """Upsert one state row per case. With ``all_cases`` they supersede all earlier states."""
    return txn.upsert(
        SYNC_STATE, states.select(*STATE_COLUMNS), ["id"], whole_table=all_cases
    )


def read_stored_states(store: Store, prefilter: Prefilter = keep_all) -> DataFrame:
    """Read the latest state of every case that has one in ``store``."""
    return store.read_or_empty(SYNC_STATE, STATE_SCHEMA, prefilter)


def with_state(cases: DataFrame, states: DataFrame) -> DataFrame:
    """Return the cases updated with the given states."""
    return update_by_key(cases, states, "id").table


def with_stored_state(
    cases: DataFrame, store: Store, prefilter: Prefilter = keep_all
) -> DataFrame:
    """Apply the last committed state to the cases. ``prefilter`` must keep all their ids."""
    return (
        with_state(cases, read_stored_states(store, prefilter))
        if SYNC_STATE in store
        else cases
    )


def _build_state(df: DataFrame, run_date: Column, run_status: Column) -> DataFrame:
    return df.select("id", run_date.alias("run_date"), run_status.alias("run_status"))

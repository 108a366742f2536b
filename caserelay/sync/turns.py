"""Process the stored cases in sequential batches ("turns"), each reading only its own partition.

A batch with too many ids to broadcast scans and shuffles every table it reads. When the ids for all
turns are known up front, each table is instead joined to them once and staged, partitioned by turn.
Later writes are merged with the staged copy on read, so no turn sees stale rows.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caserelay.operators.narrowing import Prefilter, keep_all
from caserelay.operators.picking import latest_per_key
from caserelay.sources.scratch import temporary_copy
from caserelay.sources.store import PART, Store, _TableEntry
from caserelay.sync.changes import CASES
from caserelay.sync.notes import LATEST_NOTES
from caserelay.sync.state import SYNC_STATE
from caserelay.workspace import Workspace

TURN = "turn"
KEYED_BY_CASE = (CASES, SYNC_STATE, LATEST_NOTES)


def stage_by_turn(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Stage a temporary copy partitioned by ``turn``, rebalancing large turns across tasks."""
    return temporary_copy(df.hint("rebalance", TURN), TURN)


@contextmanager
def in_turns(space: Workspace, needs: DataFrame) -> Iterator["TurnWorkspace"]:
    """Yield a temporary view of ``space``. ``needs`` lists every ``id`` each ``turn`` reads."""
    with ExitStack() as exit_stack:
        yield TurnWorkspace(space, needs, exit_stack)


class TurnWorkspace(Workspace):
    """A workspace whose reads may omit cases that the current turn does not need."""

    def __init__(self, space: Workspace, needs: DataFrame, exit_stack: ExitStack):
        super().__init__(space.spark, space.source, space.store.root)
        self.store = _TurnStore(space.store, needs, exit_stack)

    def begin(self, turn: int) -> None:
        """Advance to ``turn`` and refresh the store to the latest commit."""
        self.store.turn = turn
        self.store.refresh()

    def narrowing_to(self, keys: DataFrame) -> Prefilter:
        """Return a prefilter for ``keys``, or a no-op once an oversized batch has caused staging.

        Staged copies are already filtered by turn, so later batches skip the size check.
        """
        return keep_all if self.store.copies else super().narrowing_to(keys)


class _StagedTable(NamedTuple):
    """A staged copy of a table's oldest ``parts``, with each row repeated per turn needing it."""

    parts: set[str]
    rows: DataFrame


class _TurnStore(Store):
    """A store that serves full reads of case-keyed tables from the current turn's partition."""

    def __init__(self, store: Store, needs: DataFrame, exit_stack: ExitStack):
        super().__init__(store.spark, store.root)
        self.turn: int | None = None
        self.copies: dict[str, _StagedTable] = {}
        self._needs, self._scratch = needs, exit_stack

    def _read_parts(
        self, name: str, table: _TableEntry, prefilter: Prefilter = keep_all
    ) -> DataFrame:
        # Parts that were just written, or are being merged, must be read in full.
        is_committed = table is self._tables.get(name)
        if not (
            name in KEYED_BY_CASE
            and table.key
            and is_committed
            and prefilter is keep_all
        ):
            return super()._read_parts(name, table, prefilter)

        schema = StructType.fromJson(table.schema)
        staged = self._copy(name, table)
        df = staged.rows.filter(F.col(TURN) == self.turn).drop(TURN)
        if new_parts := [part for part in table.parts if part not in staged.parts]:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.root}/{name}"
            )
            updates = reader.parquet(*(self._folder(name, part) for part in new_parts))
            updates = updates.withColumn(
                PART, F.array_position(F.lit(new_parts), F.col(PART))
            )
            combined = df.withColumn(PART, F.lit(0)).unionByName(
                updates, allowMissingColumns=True
            )
            df = latest_per_key(combined, table.key, [PART])
        return df.select(schema.fieldNames())

    def _copy(self, name: str, table: _TableEntry) -> _StagedTable:
        """Return a table's staged copy, building it on first use and after a table rewrite."""
        if name not in self.copies or not self.copies[name].parts.issubset(table.parts):
            turn_keys = self._turns.toDF(*table.key, TURN)
            matched_rows = super()._read_parts(name, table).join(turn_keys, table.key)
            staged_rows = self._scratch.enter_context(stage_by_turn(matched_rows))
            self.copies[name] = _StagedTable(set(table.parts), staged_rows)
        return self.copies[name]

    @cached_property
    def _turns(self) -> DataFrame:
        remaining_turns = self._needs.select("id", TURN).filter(
            F.col(TURN) >= self.turn
        )
        return self._scratch.enter_context(temporary_copy(remaining_turns.distinct()))

"""Job workspace: read-only source tables plus a store for job output."""

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.changes import DELETE
from caserelay.operators.narrowing import Prefilter, keep_all, narrowing_to
from caserelay.operators.picking import latest_per_key
from caserelay.session import run_concurrently
from caserelay.sources.schemas import get_declared_schema
from caserelay.sources.scratch import new_work_dir
from caserelay.sources.store import Store, Transaction
from caserelay.sources.tables import ParquetSource, Source
from caserelay.sync.state import with_stored_state


class Workspace:
    """Read-only source tables merged with the output of earlier jobs in ``work_dir``.

    ``source`` is a directory of Parquet tables or any other :class:`Source`. Jobs that share a
    ``work_dir`` see each other's results. If it is omitted, a new one is used under the
    cluster's shared checkpoint directory.
    """

    def __init__(
        self, spark: SparkSession, source: str | Source, work_dir: str | None = None
    ):
        self.spark = spark
        self.source = (
            ParquetSource(spark, source) if isinstance(source, str) else source
        )
        self.store = Store(spark, work_dir or new_work_dir(spark))

    def table(self, name: str, prefilter: Prefilter = keep_all) -> DataFrame:
        """Return a source table with all stored changes applied."""
        df = self.versions(name, prefilter)
        columns = get_declared_schema(name).fieldNames()
        if "op" in df.columns and "op" not in columns:
            df = df.filter(~F.col("op").eqNullSafe(DELETE))
        return df.select(columns)

    def cases(self, prefilter: Prefilter = keep_all) -> DataFrame:
        """Return cases with their current sync state, applying ``prefilter`` before any shuffle."""
        return with_stored_state(
            self.table("voc_master", prefilter), self.store, prefilter
        )

    def narrowing_to(self, keys_df: DataFrame) -> Prefilter:
        """Build the prefilter for reading a batch of cases from this workspace."""
        return narrowing_to(keys_df)

    def versions(self, name: str, prefilter: Prefilter = keep_all) -> DataFrame:
        """Like :meth:`table`, but include tombstones and any columns added by jobs.

        Source inserts, updates and deletes since the last snapshot are merged into the stored
        table, unless the stored row has a later ``updated_at``.
        """
        if name not in self.store:
            return prefilter(self.source.read(name))
        stored_df = self.store.read_with_removed(name, prefilter)
        if self.store.mark(_as_copied(name)) in (None, self.source.stamp(name)):
            return stored_df

        source_df = prefilter(self._hashed(name))
        snapshot_df = self.store.read(_as_copied(name), prefilter)
        upserts_df = source_df.join(
            snapshot_df, ["id", "_hash"], "left_anti"
        ).withColumn("_live", F.lit(True))
        deletes_df = snapshot_df.join(source_df, "id", "left_anti").withColumn(
            "_live", F.lit(False)
        )
        combined_df = stored_df.unionByName(
            upserts_df.unionByName(deletes_df, True), allowMissingColumns=True
        )
        latest_df = latest_per_key(
            combined_df, ["id"], [*_get_edit_time_columns(source_df), "_live"]
        )
        return latest_df.filter(~F.col("_live").eqNullSafe(False)).select(
            stored_df.columns
        )

    def begin_copy(
        self,
        transaction: Transaction,
        *names: str,
        meanwhile: Callable[[], Any] = lambda: None,
    ) -> Any:
        """Snapshot the source row hashes before ``transaction`` stores these tables in full.

        ``meanwhile`` runs concurrently with the snapshot writes and may itself store the tables.
        Its result is returned.
        """
        writes = []
        for name in names:
            source_version = self.source.stamp(name)
            if source_version not in (None, self.store.mark(_as_copied(name))):
                source_df = self._hashed(name)
                hashes_df = source_df.select(
                    "id", *_get_edit_time_columns(source_df), "_hash"
                )
                writes.append(partial(transaction.replace, _as_copied(name), hashes_df))
                transaction.mark(_as_copied(name), source_version)
        return run_concurrently(self.spark, meanwhile, *writes)[0]

    def _hashed(self, name: str) -> DataFrame:
        return self.source.read(name).withColumn(
            "_hash", F.xxhash64(F.struct("*").cast("string"))
        )


def _as_copied(name: str) -> str:
    return f"{name}_as_copied"


def _get_edit_time_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name == "updated_at"]

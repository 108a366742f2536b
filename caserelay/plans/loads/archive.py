"""Incremental archive of case history, partitioned by entry date."""

from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.operators.narrowing import prefilter_if_large
from caserelay.sources.arrivals import Arrivals, find_arrivals
from caserelay.sources.ledger import in_batch_range
from caserelay.sources.schemas import get_declared_schema
from caserelay.sources.scratch import temporary_copy
from caserelay.sources.store import Store, Transaction
from caserelay.workspace import Workspace

ARCHIVE = "tracking_archive"
ARCHIVED_FILES = "tracking_archive_files"

# Each monthly batch may scan the full history. Above this many batches, they share one temporary
# copy sorted by month.
MAX_DIRECT_RUNS = 3


def tracking_incremental_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive new history entries in monthly batches and return a daily summary."""
    workspace = Workspace(spark, data_dir, work_dir)
    if arrivals := find_arrivals(
        workspace.source, "voc_tracking", workspace.store, ARCHIVED_FILES
    ):
        archive_new_entries(workspace.store, arrivals)
    schema = get_declared_schema("voc_tracking").add("entry_day", "date")
    return summarise_archive_by_day(workspace.store.read_or_empty(ARCHIVE, schema))


def archive_new_entries(store: Store, arrivals: Arrivals) -> None:
    """Append unarchived entries in one batch per calendar month of ``updated_at``.

    Backdated entries go to the partition for their entry date, with no lateness cutoff. Files are
    marked as loaded only with the last batch, so they are rechecked after an interrupted load.
    """
    month = F.trunc(F.col("updated_at").cast("date"), "month")
    unarchived = _filter_unarchived(store, arrivals.rows).withColumn("month", month)
    months = sorted(
        row.month for row in unarchived.select("month").distinct().collect()
    )
    needs_staging = len(months) > MAX_DIRECT_RUNS
    with (
        temporary_copy(unarchived, "month")
        if needs_staging
        else nullcontext(unarchived)
    ) as df:

        def load_month(txn: Transaction, month: date) -> None:
            batch = df.filter(F.col("month") == month).drop("month")
            txn.append_by_day(ARCHIVE, batch, "entry_day")

        for batch_month in months[:-1]:
            with store.transaction() as txn:
                load_month(txn, batch_month)
                txn.mark(
                    ARCHIVED_FILES, f"through {batch_month:%Y-%m} of {arrivals.stamp}"
                )
        with store.transaction() as txn:
            if months:
                load_month(txn, months[-1])
            arrivals.record(txn)


def summarise_archive_by_day(archive: DataFrame) -> DataFrame:
    """Count entries, distinct cases and late entries per archived day."""
    return archive.groupBy("entry_day").agg(
        F.count("*").alias("entries"),
        F.count_distinct("voc_master_id").alias("cases"),
        F.count_if(F.col("updated_at").cast("date") > F.col("entry_day")).alias(
            "late_entries"
        ),
        F.max("updated_at").alias("last_written_at"),
    )


def _filter_unarchived(store: Store, entries: DataFrame) -> DataFrame:
    incoming = entries.withColumn("entry_day", F.col("created_at").cast("date"))
    if ARCHIVE not in store:
        return incoming
    archived_ids = (
        store.read(ARCHIVE).filter(in_batch_range(incoming, "entry_day")).select("id")
    )
    return incoming.join(
        prefilter_if_large(archived_ids, incoming.select("id")), "id", "left_anti"
    )

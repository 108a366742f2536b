"""Steps that read and filter cases."""

from pyspark.sql import DataFrame, SparkSession

from caserelay.functions.cases import SYNCED_PREFIX, has_prefix, is_out_of_date
from caserelay.sources.tables import ParquetSource
from caserelay.sync.dispatcher import BATCH_SIZE, select_due_cases
from caserelay.sync.triage import find_referenced_cases
from caserelay.workspace import Workspace


def verified_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    name: str = "voc_master"
) -> DataFrame:
    """Read a table after validating its source against the declared schema."""
    ParquetSource(spark, data_dir).verify(name)
    return Workspace(spark, data_dir, work_dir).table(name)


def cases_with_prefix(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    prefix: str = SYNCED_PREFIX
) -> DataFrame:
    """Return the cases whose case number matches ``prefix``."""
    cases = Workspace(spark, data_dir, work_dir).table("voc_master")
    return cases.filter(has_prefix(prefix)).select("id", "voc_no", "status")


def out_of_date_cases(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return unattempted, changed, failed and in-flight cases, regardless of prefix."""
    cases = Workspace(spark, data_dir, work_dir).cases()
    return cases.filter(is_out_of_date()).select(
        "id", "updated_at", "run_date", "run_status"
    )


def oldest_due_cases(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Preview the cases that the next dispatcher run would select, without claiming them."""
    cases = Workspace(spark, data_dir, work_dir).cases()
    return select_due_cases(cases, batch_size).select("id", "voc_no", "updated_at")


def queued_cases(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Look up, by key, every case referenced by a queued message."""
    workspace = Workspace(spark, data_dir, work_dir)
    return find_referenced_cases(
        workspace.table("queue_messages"), workspace.cases()
    ).drop("seq")

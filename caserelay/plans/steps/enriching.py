"""Enrichment joins and expressions that build a case's summary and SOAP document."""

from pyspark.sql import DataFrame, SparkSession

from caserelay.functions.envelope import payload_columns, soap_envelope
from caserelay.plans.summaries.cases import case_summary
from caserelay.sync import enrichment
from caserelay.workspace import Workspace


def cases_per_detail(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each case once per complaint record, or once if it has none."""
    table = Workspace(spark, data_dir, work_dir).table
    cases = table("voc_master").select("id", "voc_no")
    return enrichment.replicate_per_detail(cases, table("voc_detail"))


def mapped_cases(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join each case to every mapping row that matches its category path."""
    table = Workspace(spark, data_dir, work_dir).table
    mapped = enrichment.with_mapping(
        table("voc_master"), table("voc_mapping"), all_matches=True
    )
    return mapped.select("id", "mapping_id", "cc_code", "desc")


def translated_cases(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join each case to every translation of its business status."""
    table = Workspace(spark, data_dir, work_dir).table
    translated = enrichment.with_status(
        table("voc_master"), table("voc_status"), all_matches=True
    )
    return translated.select("id", "status", "status_id", "cc_maping")


def chosen_code_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the mapping row and status row selected for each case's payload."""
    table = Workspace(spark, data_dir, work_dir).table
    mapped = enrichment.with_mapping(table("voc_master"), table("voc_mapping"))
    translated = enrichment.with_status(mapped, table("voc_status"))
    return translated.select("id", "mapping_id", "cc_code", "status_id", "cc_maping")


def latest_entries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest history entry per case id, including ids with no matching case."""
    tracking = Workspace(spark, data_dir, work_dir).table("voc_tracking")
    return enrichment.get_latest_notes(tracking, "detail")


def noted_cases(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each case with its latest history entry, if it has one."""
    table = Workspace(spark, data_dir, work_dir).table
    cases = table("voc_master").select("id", "voc_no")
    return enrichment.with_latest_note(cases, table("voc_tracking"))


def summary_of_all_cases(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the seven summary columns for all cases, regardless of prefix."""
    return case_summary(spark, data_dir, work_dir, prefix="")


def case_descriptions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each case's category path as the single string used in its document."""
    table = Workspace(spark, data_dir, work_dir).table
    return enrichment.with_mapping(table("voc_master"), table("voc_mapping")).select(
        "id", "desc"
    )


def document_values(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the five fields of each case's document, with nulls replaced by empty strings."""
    columns = (column.alias(name) for name, column in payload_columns().items())
    return _build_all_payloads(Workspace(spark, data_dir, work_dir)).select(
        "id", *columns
    )


def case_documents(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    escape: bool = True
) -> DataFrame:
    """Render the SOAP document for every case, regardless of prefix."""
    payloads = _build_all_payloads(Workspace(spark, data_dir, work_dir))
    return payloads.select("id", soap_envelope(escape).alias("body"))


def _build_all_payloads(workspace: Workspace) -> DataFrame:
    return enrichment.payloads(
        *map(workspace.table, ("voc_master", "voc_mapping", "voc_tracking"))
    )

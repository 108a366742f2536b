"""Data quality audits for the case summary and outgoing SOAP payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.cases import CATEGORY_LEVELS, has_prefix
from caserelay.functions.envelope import (
    ELEMENT_COLUMNS,
    null_to_empty,
    has_control,
    has_markup,
)
from caserelay.sync.enrichment import (
    join_lookup_table,
    get_latest_notes,
    build_path_lookup,
    payloads,
    build_status_lookup,
    with_detail_count,
    with_mapping,
)
from caserelay.workspace import Workspace


def mapping_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List category paths whose cases would be sent with a missing or unreliable external code."""
    table = Workspace(spark, data_dir, work_dir).table
    return find_mapping_gaps(
        table("voc_master").filter(has_prefix()), table("voc_mapping")
    )


def find_mapping_gaps(cases: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return category paths in use that do not have exactly one mapping row with a code.

    ``problem`` is the first check that the path fails.
    """
    mapping_counts = (
        build_path_lookup(mapping)
        .groupBy(*CATEGORY_LEVELS)
        .agg(
            F.count("*").alias("mapping_rows"),
            F.count_distinct(F.nullif("cc_code", F.lit(""))).alias("codes"),
        )
    )
    case_counts = cases.groupBy(*CATEGORY_LEVELS).agg(F.count("*").alias("cases"))
    problem = (
        F.when(F.greatest(*map(F.isnull, CATEGORY_LEVELS)), "incomplete_path")
        .when(F.col("mapping_rows") == 0, "unmapped")
        .when(F.col("codes") == 0, "no_code")
        .when(F.col("codes") > 1, "ambiguous")
        .when(F.col("mapping_rows") > 1, "repeated")
    )
    return (
        join_lookup_table(case_counts, mapping_counts, CATEGORY_LEVELS)
        .fillna(0, ["mapping_rows", "codes"])
        .select(
            *CATEGORY_LEVELS, problem.alias("problem"), "cases", "mapping_rows", "codes"
        )
        .filter(F.isnotnull("problem"))
    )


def outdated_mapping_names(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the category names in sent descriptions that differ from those in the category tree."""
    table = Workspace(spark, data_dir, work_dir).table
    in_scope_cases = table("voc_master").filter(has_prefix())
    return find_name_mismatches(
        in_scope_cases, table("voc_mapping"), table("voc_categories")
    )


def find_name_mismatches(
    cases: DataFrame, mapping: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return category name mismatches per mapping row in use and level, with case counts."""
    path_counts = cases.groupBy(*CATEGORY_LEVELS).agg(F.count("*").alias("cases"))
    used_mappings = with_mapping(path_counts, mapping).select("mapping_id", "cases")
    level_structs = [
        F.struct(
            F.lit(level).alias("kind"),
            F.col(f"{level}_id").alias("category_id"),
            F.col(f"{level}_name").alias("sent_name"),
        )
        for level in CATEGORY_LEVELS
    ]
    sent_names = mapping.select(
        F.col("id").alias("mapping_id"), F.inline(F.array(*level_structs))
    )
    current = categories.select("kind", "id", "name").toDF(
        "kind", "category_id", "current_name"
    )
    return (
        sent_names.join(current, ["kind", "category_id"])
        .filter(~F.col("sent_name").eqNullSafe(F.col("current_name")))
        .join(used_mappings, "mapping_id")
        .select(*sent_names.columns, "current_name", "cases")
    )


def status_translation_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the translation of each business status in use, and count history mismatches."""
    table = Workspace(spark, data_dir, work_dir).table
    in_scope_cases = table("voc_master").filter(has_prefix())
    return validate_status_translations(
        in_scope_cases, table("voc_status"), table("voc_tracking")
    )


def validate_status_translations(
    cases: DataFrame, statuses: DataFrame, tracking: DataFrame
) -> DataFrame:
    """Return the case count, translation and validation result for each status."""
    latest_notes = get_latest_notes(tracking, F.col("status").alias("noted_status"))
    case_counts = (
        cases.select("id", "status")
        .join(latest_notes, "id", "left")
        .groupBy("status")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(F.col("noted_status") != F.col("status")).alias(
                "history_differs"
            ),
        )
    )
    translations = (
        build_status_lookup(statuses)
        .groupBy("status")
        .agg(
            F.min_by("cc_maping", "status_id").alias("cc_maping"),
            # Wrap in a struct so that count_distinct includes null translations.
            F.count_distinct(F.struct("cc_maping")).alias("translations"),
        )
    )
    verdict = (
        F.when(F.isnull("translations"), "unlisted")
        .when(F.col("translations") > 1, "ambiguous")
        .when(null_to_empty(F.col("cc_maping")) == "", "untranslated")
        .otherwise("ok")
    )
    return join_lookup_table(case_counts, translations, ("status",)).select(
        "status", "cases", "cc_maping", verdict.alias("verdict"), "history_differs"
    )


def summary_fanout_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report cases duplicated in the summary and the tables that cause the join fan-out."""
    table = Workspace(spark, data_dir, work_dir).table
    in_scope_cases = table("voc_master").filter(has_prefix())
    return find_fanout_cases(
        in_scope_cases, table("voc_detail"), table("voc_mapping"), table("voc_status")
    )


def find_fanout_cases(
    cases: DataFrame, details: DataFrame, mapping: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return cases with multiple summary rows, using join key counts to avoid the fan-out."""
    counts = with_detail_count(cases, details)
    for name, lookup, keys in (
        ("mapping_rows", build_path_lookup(mapping), CATEGORY_LEVELS),
        ("status_rows", build_status_lookup(statuses), ("status",)),
    ):
        counts = join_lookup_table(
            counts, lookup.groupBy(*keys).agg(F.count("*").alias(name)), keys
        )
    count_cols = ["detail_rows", "mapping_rows", "status_rows"]
    detail_rows, mapping_rows, status_rows = (
        F.greatest(name, F.lit(1)) for name in count_cols
    )
    return (
        counts.select("id", "voc_no", *count_cols)
        .fillna(0, count_cols)
        .withColumn("summary_rows", detail_rows * mapping_rows * status_rows)
        .filter(F.col("summary_rows") > 1)
    )


def envelope_markup_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the values that would break or alter a SOAP document if inserted unescaped."""
    table = Workspace(spark, data_dir, work_dir).table
    in_scope_cases = table("voc_master").filter(has_prefix())
    return find_unsafe_xml_values(
        payloads(in_scope_cases, table("voc_mapping"), table("voc_tracking"))
    )


def find_unsafe_xml_values(payload_df: DataFrame) -> DataFrame:
    """Return one row per payload element that contains XML markup or a control character."""
    elements = payload_df.select(
        "id",
        *(F.col(column).alias(element) for element, column in ELEMENT_COLUMNS.items()),
    )
    value = F.col("value")
    flagged = elements.unpivot(
        "id", list(ELEMENT_COLUMNS), "element_name", "value"
    ).select(
        "id",
        "element_name",
        has_markup(value).alias("has_markup"),
        has_control(value).alias("has_control"),
    )
    return flagged.filter(F.col("has_markup") | F.col("has_control"))

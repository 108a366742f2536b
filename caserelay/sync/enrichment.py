"""Enrich cases with their external code, translated status and latest history note."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caserelay.functions.cases import CATEGORY_LEVELS, category_path
from caserelay.operators.picking import first_per_key, latest_per_key
from caserelay.operators.skew import find_hot_keys, lookup_join, repeat_rows

SUMMARY_COLUMNS = (
    "voc_no",
    "cc_code",
    "desc",
    "status",
    "cc_maping",
    "detail",
    "created_at",
)

# Lookup tables do not grow with the number of cases. Above this size, a salted shuffle join
# replaces the broadcast join.
MAX_LOOKUP_TABLE_BYTES = 16 * 1024 * 1024


def join_lookup_table(
    df: DataFrame, lookup: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    """Left-join a category, mapping or status lookup table."""
    return lookup_join(
        df, lookup, join_keys, max_broadcast_bytes=MAX_LOOKUP_TABLE_BYTES
    )


def build_path_lookup(mapping: DataFrame) -> DataFrame:
    """Build a lookup keyed by the case table's four category columns, with the path as ``desc``.

    Rows with a null join key cannot match any case and are dropped.
    """
    return mapping.select(
        *(F.col(f"{level}_id").alias(level) for level in CATEGORY_LEVELS),
        F.col("id").alias("mapping_id"),
        "cc_code",
        category_path().alias("desc"),
        F.col("updated_at").alias("mapped_at"),
    ).dropna(subset=list(CATEGORY_LEVELS))


def build_status_lookup(statuses: DataFrame) -> DataFrame:
    """Build a lookup of status translations keyed by the case table's ``status`` column."""
    return statuses.select(
        F.col("status_en").alias("status"), F.col("id").alias("status_id"), "cc_maping"
    )


def with_mapping(
    cases: DataFrame, mapping: DataFrame, all_matches: bool = False
) -> DataFrame:
    """Join the lowest-id mapping of each case's category path, or all with ``all_matches``."""
    lookup = build_path_lookup(mapping)
    if not all_matches:
        lookup = first_per_key(lookup, CATEGORY_LEVELS, ["mapping_id"])
    return join_lookup_table(cases, lookup, CATEGORY_LEVELS).fillna("", ["desc"])


def with_status(
    cases: DataFrame, statuses: DataFrame, all_matches: bool = False
) -> DataFrame:
    """Join the lowest-id translation of each case's status, or all with ``all_matches``."""
    lookup = build_status_lookup(statuses)
    if not all_matches:
        lookup = first_per_key(lookup, ["status"], ["status_id"])
    return join_lookup_table(cases, lookup, ("status",))


def get_latest_notes(tracking: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the latest history entry for each case.

    The result contains ``id``, ``created_at``, ``tracking_id`` and ``columns``.
    """
    entries = tracking.select(
        F.col("voc_master_id").alias("id"),
        "created_at",
        F.col("id").alias("tracking_id"),
        *columns,
    )
    return latest_per_key(entries, ["id"], ["created_at", "tracking_id"])


def with_latest_note(cases: DataFrame, tracking: DataFrame) -> DataFrame:
    """Add the latest note's ``tracking_id``, ``detail`` and ``created_at``.

    The note's ``created_at`` replaces the case's.
    """
    return cases.drop("created_at").join(
        get_latest_notes(tracking, "detail"), "id", "left"
    )


def with_detail_count(cases: DataFrame, details: DataFrame) -> DataFrame:
    """Add ``detail_rows``, the number of complaint records for each case."""
    counts = (
        details.groupBy(F.col("voc_master_id").alias("id"))
        .count()
        .toDF("id", "detail_rows")
    )
    return cases.join(counts, "id", "left").fillna(0, ["detail_rows"])


def replicate_per_detail(cases: DataFrame, details: DataFrame) -> DataFrame:
    """Replicate each case per complaint record, like a left join that keeps only case columns.

    The records are counted before any shuffle, and hot keys are replicated across multiple tasks.
    """
    counted = with_detail_count(cases, details)
    has_hot_keys = bool(find_hot_keys(details, ["voc_master_id"]))
    return repeat_rows(counted, F.col("detail_rows"), spread=has_hot_keys).drop(
        "detail_rows"
    )


def summarise(
    cases: DataFrame,
    details: DataFrame,
    mapping: DataFrame,
    statuses: DataFrame,
    tracking: DataFrame,
) -> DataFrame:
    """Return one row for each combination of a case's detail, mapping and status rows."""
    mapped = with_status(
        with_mapping(cases, mapping, all_matches=True), statuses, all_matches=True
    )
    return replicate_per_detail(with_latest_note(mapped, tracking), details).select(
        *SUMMARY_COLUMNS
    )


def payloads(cases: DataFrame, mapping: DataFrame, tracking: DataFrame) -> DataFrame:
    """Return one row per case with all the fields of its SOAP document."""
    return with_latest_note(with_mapping(cases, mapping), tracking)

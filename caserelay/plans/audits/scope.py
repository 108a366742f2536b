"""Audits of sync scope: cases skipped by the prefix filter and deleted cases still being sent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.functions.attempts import is_delivered
from caserelay.functions.cases import has_prefix, is_due
from caserelay.operators.narrowing import narrowing_to
from caserelay.operators.skew import lookup_join
from caserelay.sync.attempt_log import deduplicate_attempts
from caserelay.workspace import Workspace

# Homoglyphs of Latin C: Cyrillic Es, Greek lunate sigma and full-width C, in upper and lower case.
C_HOMOGLYPHS = "\u0421\u0441\u03f9\u03f2\uff23\uff43"
# Leading whitespace, control characters and invisible formatting characters.
PADDING_PATTERN = r"^[\p{Z}\p{Cc}\p{Cf}]+"


def near_miss_case_numbers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find cases that are never sent because their number has a malformed C prefix."""
    return find_near_miss_numbers(
        Workspace(spark, data_dir, work_dir).table("voc_master")
    )


def find_near_miss_numbers(cases: DataFrame) -> DataFrame:
    """Return each near-miss number with its ``flaw``, its correction and whether that is in use."""
    trimmed_number = F.regexp_replace("voc_no", PADDING_PATTERN, "")
    first_char = F.left(trimmed_number, F.lit(1))
    flaw = (
        F.when(first_char.isin(*C_HOMOGLYPHS), "look_alike")
        .when(first_char == "c", "lower_case")
        .when(first_char == "C", "padded")
    )
    corrected_number = F.overlay(trimmed_number, F.lit("C"), 1)
    near_misses = (
        cases.filter(~has_prefix())
        .select(
            "id", "voc_no", flaw.alias("flaw"), corrected_number.alias("meant_voc_no")
        )
        .filter(F.isnotnull("flaw"))
    )
    existing_numbers = cases.filter(has_prefix()).select(
        F.col("voc_no").alias("meant_voc_no")
    )
    conflicts = narrowing_to(near_misses.select("meant_voc_no"))(
        existing_numbers
    ).distinct()
    flagged = lookup_join(
        near_misses, conflicts.withColumn("is_taken", F.lit(True)), ["meant_voc_no"]
    )
    return flagged.fillna(False, ["is_taken"]).select(*near_misses.columns, "is_taken")


def sends_after_deletion(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the soft-deleted cases that were still delivered after their deletion."""
    workspace = Workspace(spark, data_dir, work_dir)
    return find_deliveries_after_deletion(
        workspace.cases(), workspace.table("delivery_attempts")
    )


def find_deliveries_after_deletion(cases: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count deliveries started after ``deleted_at`` per case, and flag cases that are still due."""
    deleted_cases = cases.filter("is_deleted").select(
        "id", "voc_no", "deleted_at", is_due().alias("still_due")
    )
    deliveries = attempts.filter(is_delivered()).withColumnRenamed(
        "voc_master_id", "id"
    )
    candidates = narrowing_to(deleted_cases.select("id"))(deliveries)
    deduplicated = deduplicate_attempts(candidates, "id", "started_at")
    return (
        lookup_join(deduplicated, deleted_cases, ["id"], "inner", keys_like=candidates)
        .filter(F.col("started_at") > F.col("deleted_at"))
        .groupBy(*deleted_cases.columns)
        .agg(
            F.count("*").alias("deliveries"),
            F.max("started_at").alias("last_started_at"),
        )
    )

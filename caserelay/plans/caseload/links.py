"""Case hierarchy resolution and grouping of related cases."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.operators.graph import connected_components, follow_links
from caserelay.operators.skew import lookup_join
from caserelay.sources.scratch import materialize
from caserelay.workspace import Workspace


def main_case_roots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve every case to its root main case, flagging dangling references and cycles."""
    return resolve_main_cases(Workspace(spark, data_dir, work_dir).table("voc_master"))


def resolve_main_cases(cases: DataFrame) -> DataFrame:
    """Follow each case's parent links and return the last existing case and the hop count to it.

    ``ending`` records how the traversal terminated: root, dangling or loop.
    """
    parent_id = F.col("main_voc_master_id")
    paths = follow_links(
        cases.filter(parent_id.isNotNull()).select("id", parent_id.alias("target"))
    )
    existing_ids = cases.select(F.col("id").alias("end"), F.lit(True).alias("stored"))
    end_exists, hops = F.col("stored"), F.col("hops")
    ending = (
        F.when(F.isnull("end"), "loop").when(end_exists, "root").otherwise("dangling")
    )
    resolved = lookup_join(paths, existing_ids, ["end"]).select(
        "id",
        ending.alias("ending"),
        F.when(end_exists, F.col("end"))
        .otherwise(F.col("before_end"))
        .alias("root_id"),
        F.when(end_exists, hops).otherwise(hops - 1).cast("int").alias("hops"),
    )
    return resolved.union(
        cases.filter(parent_id.isNull()).select("id", F.lit("root"), "id", F.lit(0))
    )


def related_case_groups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group cases by complainant or household, using follow-up links and shared contacts."""
    table = Workspace(spark, data_dir, work_dir).table
    return group_related_cases(table("voc_master"), table("voc_detail"))


def group_related_cases(cases: DataFrame, details: DataFrame) -> DataFrame:
    """Label each case with the minimum id and the size of its connected component."""
    follow_up_edges = lookup_join(
        cases.select("id", "source_complaint_id").dropna(),
        cases.select(F.col("id").alias("source_complaint_id")),
        ["source_complaint_id"],
        "left_semi",
    )
    nodes = connected_components(
        follow_up_edges.union(build_shared_contact_edges(cases, details))
    )
    groups = nodes.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    case_groups = lookup_join(nodes, groups, ["component"]).withColumnRenamed(
        "node", "id"
    )
    return cases.join(case_groups, "id", "left").select(
        "id",
        F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def build_shared_contact_edges(cases: DataFrame, details: DataFrame) -> DataFrame:
    """Build an edge from each case to the lowest case id with the same phone, email or meter.

    Using a star graph per contact avoids generating all pairwise edges.
    """
    phone_digits = F.regexp_replace("phone", "[^0-9]", "")
    normalised = details.select(
        F.col("voc_master_id").alias("id"),
        F.when(F.col("phone").rlike("[1-9]"), phone_digits).alias("phone"),
        F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase).alias("email"),
        "meter_number",
    )
    contacts = materialize(
        normalised.unpivot("id", None, "kind", "contact")
        .filter(F.col("contact") != "")
        .distinct()
        .transform(
            lookup_join, cases.select("id"), ["id"], "left_semi", keys_like=normalised
        )
    )
    hubs = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("id").alias("hub"), F.count("*").alias("cases"))
        .filter(F.col("cases") > 1)
    )
    return lookup_join(contacts, hubs, ["kind", "contact"], "inner").select("id", "hub")

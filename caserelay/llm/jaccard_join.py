"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Based on "Spatio-Textual Similarity Joins" (Bouros, Ge and Mamoulis, 2012):

1. Order shingles by corpus frequency. Two sets can only match if their prefixes in that order
   overlap, and most documents' prefixes contain only shingles unique to that document.
2. Collapse sets that differ only in their unique shingles, such as duplicates and filled-in
   templates, into one member. Members with the same size and prefix form one group.
3. Apply prefix, size and positional filters to pairs of groups.
4. Expand only the remaining candidates into their members and compare the full sets.

Pairs are never materialized as rows. Groups are partitioned into cells of bounded size, which tend
to co-locate near-duplicates. Steps 3 and 4 run in tiles: one per cell, and one per pair of cells
with candidate matches. A tile returns one row per member, so a very large cluster of
near-duplicates is spread over many tasks instead of one skewed task.
"""

from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caserelay.llm.batches import BATCH_BYTES, pack_other_columns
from caserelay.llm.blocks import (
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    KeyCounter,
    group_round_robin,
    assign_blocks,
)
from caserelay.llm.shingle_sets import ShingleSimilarity, link_tile, profile_sets
from caserelay.operators.graph import connected_components
from caserelay.operators.skew import lookup_join
from caserelay.sources.scratch import materialize

PROFILE_SCHEMA = (
    "doc_id long, size long, private long, prefix array<long>, anchor long, set_key binary, "
    "text string"
)

# A set with more shingles than this counts as multiple members towards its cell's capacity.
SHINGLES_PER_MEMBER = 512


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    block_bytes: int = BATCH_BYTES,
    cell_members: int = 768,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Each text is represented by its distinct word shingles, with A to Z lowercased. A text with too
    few words forms a single shingle. Two rows are linked if their Jaccard similarity is at least
    ``threshold``, and ``component_id`` is the smallest ``doc_id`` in the connected component.

    Null or blank texts have no shingles and no links. Texts are never truncated. Every row is a
    document, so duplicate rows link to each other; null ids are ignored when choosing a component's
    id. Other columns are ignored, and empty input gives an empty result. ``block_bytes``,
    ``cell_members`` and ``max_fan_out`` limit task size and do not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("a shingle needs a word, and the threshold must lie in (0, 1]")
    similarity = ShingleSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    profiles = materialize(_build_profiles(docs, similarity, block_bytes, max_fan_out))
    is_candidate = F.col("text").isNotNull()
    candidates = profiles.filter(is_candidate)

    members = materialize(
        candidates.groupBy("set_key", "size", "private", "prefix", "anchor").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    groups = materialize(_build_cell_groups(members, cell_members))
    texts = candidates.groupBy("set_key").agg(F.any_value("text").alias("text"))
    tile_links = materialize(
        _assign_tiles(groups, similarity)
        .join(texts, "set_key")
        .groupBy("low_cell", "high_cell")
        .applyInArrow(
            lambda tile: link_tile(similarity, tile),
            "set_key binary, root binary, links long",
        )
    )

    doc_keys = profiles.select("doc_id", "size", "set_key")
    return lookup_join(
        doc_keys, _label_components(members, tile_links, similarity), ["set_key"]
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component, with all its columns.

    Rows with the same id are deduplicated to the one with the smallest text, and rows with a null
    id are dropped. Null and blank texts never match and are kept.
    """
    components = jaccard_join(docs, shingle_words, threshold)
    dedup_flags = components.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        (F.count("*") > 1).alias("repeats"),
    )
    flagged_ids = materialize(dedup_flags.filter(~F.col("stays") | F.col("repeats")))
    rows = docs.filter(F.isnotnull("doc_id")).select(
        "doc_id", pack_other_columns(docs).alias("row")
    )
    deduped = rows.join(flagged_ids, "doc_id", "left_anti")
    if not (duplicate_ids := flagged_ids.filter("stays")).isEmpty():
        min_text_row = F.min_by("row", F.coalesce("row.text", F.lit("")))
        deduped = deduped.union(
            rows.join(duplicate_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(min_text_row)
        )
    return deduped.select("row.*")


def _build_profiles(
    docs: DataFrame, similarity: ShingleSimilarity, block_bytes: int, max_fan_out: int
) -> DataFrame:
    """Compute each document's set size and prefix, keeping the text only for match candidates."""
    blocks = assign_blocks(
        docs.select(F.col("doc_id").cast("long"), "text"), block_bytes
    )
    counter = KeyCounter(blocks.count, key_bytes=4, max_fan_out=max_fan_out)

    def request_counts(block: pa.Table) -> pa.Table:
        return counter.ask(block, similarity.sets(block["text"])[0])

    def profile_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, offsets = similarity.sets(block["text"])
        columns = profile_sets(
            similarity, shingles, offsets, counter.levels(responses, shingles)
        )
        has_prefix = pc.greater(columns["prefix"].value_lengths(), 0)
        text = pc.if_else(has_prefix, block["text"], None)
        return pa.table({"doc_id": block["doc_id"], **columns, "text": text})

    responses = counter.answer(
        blocks.grouped.applyInArrow(request_counts, REQUEST_SCHEMA)
    )
    return blocks.grouped.cogroup(group_round_robin(responses)).applyInArrow(
        profile_block, PROFILE_SCHEMA
    )


def _build_cell_groups(members: DataFrame, cell_members: int) -> DataFrame:
    """Assign members to cells and group them, salting skewed anchors across several cells."""
    weighted_count = F.sum(F.greatest(F.col("size") / SHINGLES_PER_MEMBER, F.lit(1)))
    cell_counts = members.groupBy("anchor").agg(
        F.ceil(weighted_count / cell_members).alias("cells")
    )
    salt = F.pmod(F.xxhash64("set_key"), F.coalesce("cells", F.lit(1)))
    return (
        lookup_join(members, cell_counts.filter(F.col("cells") > 1), ["anchor"])
        .withColumn("cell", F.xxhash64("anchor", salt))
        .repartition("cell")
        .groupBy("cell", "size", "private", "prefix")
        .agg(
            F.min("set_key").alias("group"),
            F.collect_list(F.struct("set_key", "copies")).alias("members"),
        )
        .withColumn(
            "in_cell", F.sum(F.size("members")).over(Window.partitionBy("cell"))
        )
    )


def _assign_tiles(groups: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Replicate each member to every tile in which its group may have a match."""
    postings = groups.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).select(
        "shingle",
        "cell",
        "group",
        "size",
        (F.col("size") - F.col("private") - F.col("place")).alias("remaining"),
    )
    # Compare each group with a cell's best-case bounds rather than with every group in the cell.
    cell_bounds = postings.groupBy("shingle", F.col("cell").alias("other")).agg(
        F.min("size").alias("other_size"), F.max("remaining").alias("other_remaining")
    )
    max_overlap = F.least("remaining", "other_remaining")
    is_candidate = similarity.is_enough(max_overlap, F.col("size"), F.col("other_size"))
    cross_cell = postings.join(cell_bounds, "shingle").filter(
        (F.col("cell") != F.col("other")) & is_candidate
    )
    same_cell = groups.filter(F.col("in_cell") > 1).select("group", "cell")
    assignments = cross_cell.select("group", "other").union(same_cell).distinct()
    return groups.join(assignments, "group").select(
        F.least("cell", "other").alias("low_cell"),
        F.greatest("cell", "other").alias("high_cell"),
        *("cell", "group", "size", "private", "prefix"),
        F.inline("members"),
    )


def _label_components(
    members: DataFrame, tile_links: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the ``component_id`` and ``n_links`` of each ``set_key`` that has links."""
    size = F.col("size")
    copies_match = similarity.is_enough(size - F.col("private"), size, size)
    components = connected_components(tile_links.select("set_key", "root"))
    partial_stats = (
        members.select(
            "set_key",
            "first_id",
            F.when(copies_match, F.col("copies") - 1).alias("links"),
        )
        .unionByName(tile_links.drop("root"), allowMissingColumns=True)
        .unionByName(components.toDF("set_key", "component"), allowMissingColumns=True)
    )
    set_stats = partial_stats.groupBy("set_key").agg(
        F.min("first_id").alias("first_id"),
        F.sum("links").alias("n_links"),
        F.coalesce(F.min("component"), "set_key").alias("component"),
    )
    linked_sets = materialize(set_stats.filter(F.col("n_links") > 0))
    component_ids = linked_sets.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(linked_sets, component_ids, ["component"]).select(
        "set_key", "component_id", "n_links"
    )

"""Graph traversal to arbitrary depth in a logarithmic number of joins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caserelay.operators.skew import lookup_join
from caserelay.sources.scratch import materialize

PASSES_PER_RANKING = 4


def follow_links(links: DataFrame) -> DataFrame:
    """Follow the single ``target`` of each ``id`` until reaching a node with no outgoing link.

    Returns ``id``, ``end`` (the terminal node), ``before_end`` (its predecessor on the path) and
    ``hops``. The last three are null for a path that enters a cycle.

    Uses pointer jumping: each pass joins every active path to the path starting at its current
    end, doubling its length. The shortest remaining acyclic path always completes in the next
    pass, so if a pass completes none, all remaining paths lead into cycles.
    """
    paths = materialize(
        links.select(
            "id",
            F.col("target").alias("end"),
            F.col("id").alias("before_end"),
            F.lit(1).cast("bigint").alias("hops"),
            F.lit(False).alias("ended"),
        )
    )
    completed, active_count = [], paths.count()
    while active_count:
        next_paths = reduce(DataFrame.unionByName, completed, paths).select(
            F.col("id").alias("end"),
            F.struct("end", "before_end", "hops", "ended").alias("next"),
        )
        extended = materialize(
            lookup_join(paths, next_paths, ["end"]).select(
                "id",
                F.coalesce("next.end", "end").alias("end"),
                F.coalesce("next.before_end", "before_end").alias("before_end"),
                (F.col("hops") + F.zeroifnull("next.hops")).alias("hops"),
                F.coalesce("next.ended", F.lit(True)).alias("ended"),
            )
        )
        completed.append(extended.filter("ended"))
        paths = extended.filter(~F.col("ended"))
        previous_count = active_count
        active_count = paths.count()
        if active_count == previous_count:
            break
    resolved = reduce(DataFrame.unionByName, completed, paths.limit(0)).drop("ended")
    return resolved.unionByName(paths.select("id"), allowMissingColumns=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge table with its connected ``component``.

    The label is the id of an arbitrary member. Nodes with only self-loops are omitted.

    Each pass relabels every node with the lowest-ranked of itself and its neighbours, then drops
    the resulting self-loops. Random ranks contract any graph by a constant fraction per pass
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The first
    ranking is by id, and each ranking is reused for a few passes: a hub takes its lowest-ranked
    neighbour's label in one pass, and its other neighbours merge into it in the next.
    """
    edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(
            _lowest_neighbours(edges, len(mappings) // PASSES_PER_RANKING)
        )
        relabelled = edges
        for endpoint in ("a", "b"):
            relabelled = lookup_join(
                relabelled,
                mapping.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                keys_like=edges,
            )
        edges = materialize(
            _normalize_edges(relabelled.select("new_a", "new_b").toDF("a", "b"))
        )
        mappings.append(mapping)

    # Compose from the last (smallest) mapping so each large mapping is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        composed = lookup_join(
            mapping, labels.toDF("component", "final"), ["component"]
        )
        final_label = F.coalesce("final", "component").alias("component")
        labels = materialize(composed.select("node", final_label))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _lowest_neighbours(edges: DataFrame, rank_seed: int) -> DataFrame:
    ranked = [
        F.struct(
            (F.xxhash64(endpoint, F.lit(rank_seed)) if rank_seed else F.lit(0)).alias(
                "rank"
            ),
            F.col(endpoint).alias("id"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("lower")
        )
        .groupBy("node")
        .agg(F.min("lower")["id"].alias("component"))
    )

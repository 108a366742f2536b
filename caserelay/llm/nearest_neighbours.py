"""Approximate maximum inner product search, using one pruned graph per shard.

Vectors are partitioned by direction into shards of bounded size (see :mod:`shard_routing`), each
with its own graph (see :mod:`pruned_graph`). Blocks of queries probe the most promising shards,
and the candidates are scored exactly and merged. The index is an ordinary table.

Both functions read ``vec_id`` and ``embedding`` and ignore other columns. A row is dropped if its
id is null, or its vector is null, empty or zero, or has a null or non-finite component. Rows with
the same id are deduplicated to the one with the smallest vector. Vectors of different dimensions
are never compared. Empty input gives an empty result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from caserelay.llm.arrays import (
    flat_values,
    list_column,
    lengths_to_offsets,
    concat_ranges,
)
from caserelay.llm.blocks import group_round_robin
from caserelay.llm.pruned_graph import (
    NO_NODE,
    Graph,
    GraphParams,
    beam_search,
    build_graph,
)
from caserelay.llm.sampling import bounded_sample
from caserelay.llm.shard_routing import (
    fit_shards,
    calibrate_probes,
    read_routing_tables,
    route_queries,
)
from caserelay.sources.scratch import materialize

INDEX_SCHEMA = (
    "dimensions int, shard int, node long, vec_ids array<long>, embedding array<double>, "
    "neighbours array<int>, is_entry boolean, centre array<double>"
)
SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double, shard int"
CALIBRATION_QUERIES = 256


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    graph_params: GraphParams = GraphParams(),
) -> DataFrame:
    """Build and materialize the graph index, with one row per node.

    Identical vectors in a shard share a node. In each shard, the first node of each cell stores
    the centroid of the cell's nodes in ``centre``.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        unique_vectors, first_indices, row_to_node, counts = np.unique(
            _to_matrix(shard["embedding"]), True, True, True, axis=0
        )
        graph = build_graph(unique_vectors, graph_params)
        ids = shard["vec_id"].to_numpy()[np.argsort(row_to_node.ravel(), kind="stable")]
        nodes = np.arange(len(unique_vectors))
        rows = shard.take(first_indices)
        cells = rows["cell"].to_numpy()
        centroids = [None] * len(nodes)
        for cell, first_node in zip(*np.unique(cells, return_index=True)):
            centroids[first_node] = unique_vectors[cells == cell].mean(axis=0)
        return pa.table(
            {
                "dimensions": rows["dimensions"],
                "shard": rows["shard"],
                "node": nodes,
                "vec_ids": list_column(ids, lengths_to_offsets(counts)),
                "embedding": rows["embedding"],
                "neighbours": list(graph.neighbours),
                "is_entry": np.isin(nodes, graph.entries),
                "centre": pa.array(centroids, pa.list_(pa.float64())),
            }
        )

    valid_vectors = _filter_valid_vectors(vectors)
    assign_shards = fit_shards(valid_vectors, shard_rows)
    shards = group_round_robin(
        assign_shards(_deduplicate_by_id(valid_vectors)), "shard", "dimensions"
    )
    return materialize(shards.applyInArrow(build_shard, INDEX_SCHEMA))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 128,
    block_rows: int = 2048,
    coverage: float = 0.99,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id, rank, vec_id, score``.

    ``score`` is the exact inner product in double precision, and ties go to the smaller id. A
    query never matches its own id. A larger ``beam_width`` improves recall but takes longer.

    A bounded calibration sample of the queries probes every shard. The remaining queries probe as
    many shards as were needed to cover the ``coverage`` fraction of that sample's top results.
    With a ``coverage`` of 1, all queries probe every shard.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if not 0 < coverage <= 1:
        raise ValueError("coverage must be above 0 and at most 1")
    valid_queries = _deduplicate_by_id(_filter_valid_vectors(queries))
    routes = read_routing_tables(index)

    def search(query_subset: DataFrame, probes: dict[int, int]) -> DataFrame:
        routed_queries = materialize(route_queries(query_subset, routes, probes, k))
        return _search_shards(
            index.drop("centre"), routed_queries, k, beam_width, block_rows
        )

    if coverage == 1 or all(len(route.shards) == 1 for route in routes.values()):
        return search(valid_queries, {}).drop("shard")
    sample_queries = materialize(
        bounded_sample(valid_queries, "vec_id", CALIBRATION_QUERIES)
    )
    sample_results = materialize(search(sample_queries, {}))
    remaining_queries = valid_queries.join(
        F.broadcast(sample_queries.select("vec_id")), "vec_id", "left_anti"
    )
    probes = calibrate_probes(sample_queries, sample_results, routes, coverage)
    return sample_results.unionByName(search(remaining_queries, probes)).drop("shard")


def _search_shards(
    index: DataFrame, queries: DataFrame, k: int, beam_width: int, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` results across its ``shards``, with their source ``shard``."""

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            empty_ids = np.empty(0, np.int64)
            empty_result = pa.table(
                {
                    "query_id": empty_ids,
                    "vec_id": empty_ids,
                    "score": empty_ids.astype(float),
                }
            )
            return empty_result.append_column("shard", pa.array([], pa.int32()))
        nodes = nodes.sort_by("node")
        node_vectors = _to_matrix(nodes["embedding"])
        query_vectors = _to_matrix(query_block["embedding"])
        graph = Graph(
            _to_matrix(nodes["neighbours"]),
            np.flatnonzero(nodes["is_entry"].to_numpy()),
        )
        candidates = beam_search(
            node_vectors, graph, query_vectors, max(beam_width, 2 * k)
        )
        query_indices, slots = np.nonzero(candidates != NO_NODE)
        node_indices = candidates[query_indices, slots]
        scores = np.zeros(len(query_indices))
        # Sum one dimension at a time so a pair gets exactly the same score in any shard.
        for node_values, query_values in zip(
            node_vectors.T.copy(), query_vectors.T.copy()
        ):
            scores += node_values[node_indices] * query_values[query_indices]
        top_k = _top_k_rows(
            query_block["vec_id"].to_numpy()[query_indices],
            nodes["vec_ids"],
            node_indices,
            scores,
            k,
        )
        return top_k.append_column("shard", pa.repeat(nodes["shard"][0], len(top_k)))

    shard_keys = ["dimensions", "shard"]
    shard_queries = queries.withColumn("shard", F.explode("shards")).drop("shards")
    block_counts = shard_queries.groupBy(*shard_keys).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    last_tile = F.sum("blocks").over(Window.partitionBy("dimensions").orderBy("shard"))
    tiles = F.broadcast(materialize(block_counts.withColumn("last_tile", last_tile)))

    def group_by_tile(df: DataFrame, block: Column) -> GroupedData:
        df = df.join(tiles, shard_keys).withColumn("block", block)
        tile = ((F.col("last_tile") - F.col("block")) % (1 << 31)).cast("int")
        df = df.withColumn("tile", tile).drop("blocks", "last_tile", "block")
        return group_round_robin(df, "tile", *shard_keys)

    grouped_nodes = group_by_tile(
        index, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    grouped_queries = group_by_tile(
        shard_queries, F.pmod(F.xxhash64("vec_id"), "blocks")
    )
    shard_results = grouped_nodes.cogroup(grouped_queries).applyInArrow(
        search_shard, SEARCH_RESULT_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "shard"
    )
    return ranked.filter(F.col("rank") <= k)


def _top_k_rows(
    query_ids: np.ndarray,
    ids: pa.ChunkedArray,
    nodes: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` rows. Only a node's first ``k + 1`` ids can qualify."""
    ids, offsets = flat_values(ids)
    counts = np.minimum(np.diff(offsets)[nodes], k + 1)
    ids = ids[concat_ranges(offsets[nodes], counts)]
    query_ids = np.repeat(query_ids, counts)
    scores = np.repeat(scores, counts)
    order = np.lexsort((ids, -scores, query_ids))
    order = order[ids[order] != query_ids[order]]
    top_k = order[
        np.arange(len(order)) - query_ids[order].searchsorted(query_ids[order]) < k
    ]
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": ids[top_k], "score": scores[top_k]}
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector, and add ``dimensions``."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        vector.alias("embedding"),
        F.size(vector).alias("dimensions"),
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    deduped = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduped.withColumn("dimensions", F.size("embedding"))


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return flat_values(column)[0].reshape(len(column), -1)

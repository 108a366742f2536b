"""Tests for graph-based nearest neighbour search, validated against brute-force scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caserelay.llm import nearest_neighbours, pruned_graph
from caserelay.llm.nearest_neighbours import build_index, search_index
from caserelay.llm.pruned_graph import (
    NO_NODE,
    GraphParams,
    to_euclidean_points,
    robust_prune,
)


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def generate_vectors(kind, count=4000):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, 48))
    if kind == "unequal lengths":
        vectors *= rng.lognormal(0, 0.7, (count, 1))
    if kind == "a third near one point":
        vectors[::3] = vectors[0] + vectors[::3] / 100
    if kind == "a third at one point":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(float)


@pytest.mark.parametrize(
    "kind",
    [
        "no structure",
        "unequal lengths",
        "a third near one point",
        "a third at one point",
    ],
)
def test_recall_is_high_and_scores_are_exact(spark, kind):
    vectors = generate_vectors(kind)
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, shard_rows=2500)
    results = search_index(
        index, vectors_df.where("vec_id % 20 = 0"), 20, block_rows=120
    ).toPandas()
    results = results.sort_values(["query_id", "rank"])

    scores = np.stack([(vectors * query).sum(axis=1) for query in vectors[::20]])
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    expected_ids = np.argsort(-scores, kind="stable")[:, :20]
    hits = (
        results.vec_id.to_numpy().reshape(200, 20, 1) == expected_ids[:, None]
    ).sum()
    assert hits / expected_ids.size >= 0.97
    assert results["rank"].tolist() == list(range(1, 21)) * 200
    assert results.score.tolist() == pytest.approx(
        scores[results.query_id // 20, results.vec_id], 1e-12
    )
    assert results.equals(
        results.sort_values(["query_id", "score", "vec_id"], ascending=[1, 0, 1])
    )


def test_pruning_keeps_an_edge_for_each_direction():
    points = to_euclidean_points(np.array([[0], [0.10], [0.11], [-0.3]]))
    edges = robust_prune(
        points, np.array([0]), np.array([[3, 2, 1]]), GraphParams(degree=3)
    )
    assert edges.tolist() == [[1, 3, NO_NODE]]


def test_handles_invalid_vectors_ties_duplicate_rows_and_column_name_collisions(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [2, 1]),
        (2, [2, -1]),
        (4, [-1, 0]),
        (5, [1, 1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
    ]
    vectors_df = embeddings(
        spark, [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, 10)]
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(("shard", "score", "rank"), F.lit("extra"))
    )
    results = search_index(build_index(vectors_df), vectors_df, k=20).collect()
    assert (
        {row.query_id for row in results}
        == {row.vec_id for row in results}
        == {1, 2, 3, 4}
    )
    assert sorted(results)[:4] == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
        (2, 1, 3, 3.0),
    ]


def test_empty_index_returns_empty_result(spark):
    empty_df = embeddings(spark, [])
    assert (
        search_index(
            build_index(empty_df), embeddings(spark, [(1, [1])]), k=3
        ).collect()
        == []
    )


@pytest.fixture
def graph_searches(spark, monkeypatch):
    """Return an accumulator that counts graph searches, one per (query, shard) pair."""
    search_count = spark.sparkContext.accumulator(0)
    original_search = nearest_neighbours.beam_search

    def search_spy(vectors, graph, queries, beam):
        search_count.add(len(queries))
        return original_search(vectors, graph, queries, beam)

    monkeypatch.setattr(nearest_neighbours, "beam_search", search_spy)
    return search_count


def generate_topic_vectors(count):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(count // 40, 48))
    vectors = centroids[rng.integers(len(centroids), size=count)] + rng.normal(
        0, 0.4, (count, 48)
    )
    return vectors.astype(np.float32).astype(float)


def compute_sampled_recall(spark, vectors, shard_rows, **search_kwargs):
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, shard_rows)
    shards = index.select("shard", F.explode("vec_ids").alias("vec_id")).toPandas()
    assert sorted(shards.vec_id) == list(range(len(vectors)))
    assert shards.shard.value_counts().max() <= 1.25 * shard_rows

    results = search_index(
        index, vectors_df.where("vec_id % 4 = 0"), 20, **search_kwargs
    ).toPandas()
    query_ids = np.arange(0, len(vectors), 4)
    scores = np.stack([(vectors * query).sum(axis=1) for query in vectors[query_ids]])
    scores[query_ids // 4, query_ids] = -np.inf
    expected_ids = np.argsort(-scores, kind="stable")[:, :20]
    actual_ids = (
        results.sort_values("query_id").vec_id.to_numpy().reshape(len(query_ids), 20, 1)
    )
    return (actual_ids == expected_ids[:, None]).sum() / expected_ids.size


@pytest.mark.parametrize("shards", [8, 32])
def test_query_fan_out_is_bounded_regardless_of_shard_count(
    spark, graph_searches, shards
):
    vectors = generate_topic_vectors(shards * 240)
    assert compute_sampled_recall(spark, vectors, shard_rows=241) >= 0.97
    num_trials, num_queries = 256, len(vectors) // 4
    assert (
        num_queries
        <= graph_searches.value
        <= num_trials * shards + 3 * (num_queries - num_trials)
    )


def test_full_coverage_searches_every_shard(spark, graph_searches):
    assert (
        compute_sampled_recall(
            spark, generate_topic_vectors(8 * 240), shard_rows=241, coverage=1
        )
        >= 0.99
    )
    assert graph_searches.value == 8 * 480


@pytest.mark.parametrize(
    "kind", ["no structure", "unequal lengths", "a third at one point"]
)
def test_recall_is_high_when_neighbours_span_many_shards(spark, kind):
    assert (
        compute_sampled_recall(
            spark, generate_vectors(kind), shard_rows=300, block_rows=400
        )
        >= 0.97
    )


def test_small_shards_and_blocks_return_all_candidates(spark):
    vectors_df = embeddings(
        spark, enumerate(generate_vectors("no structure", 12).tolist())
    )
    results = search_index(
        build_index(vectors_df, shard_rows=5), vectors_df, k=20, block_rows=1
    ).collect()
    expected_pairs = [
        (query, row) for query in range(12) for row in range(12) if query != row
    ]
    assert sorted((row.query_id, row.vec_id) for row in results) == expected_pairs


def test_average_prune_count_per_node_is_bounded(monkeypatch):
    pruned_nodes = []

    def prune_spy(points, nodes, candidates, params):
        pruned_nodes.extend(nodes)
        return robust_prune(points, nodes, candidates, params)

    monkeypatch.setattr(pruned_graph, "robust_prune", prune_spy)
    graph = pruned_graph.build_graph(generate_vectors("no structure"), GraphParams())
    assert graph.neighbours.shape == (4000, GraphParams().degree)
    assert len(pruned_nodes) <= 5 * 4000

"""Assign vectors to shards and route queries to the shards they should search.

Vectors are clustered into cells by direction. Cells are ordered so that similar ones are adjacent,
then split into equal-sized shards, so a cell with many duplicates spans several shards. A shard
has one centroid per cell: the mean of its vectors in that cell. A query ranks the shards by their
best-matching centroid and probes the top few.

Rows have ``vec_id``, ``embedding`` and ``dimensions``; each dimensionality is sharded separately.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caserelay.llm.arrays import flat_values, lengths_to_offsets
from caserelay.llm.batches import map_column
from caserelay.llm.sampling import bounded_sample

CELLS_PER_SHARD = 32
MAX_CELLS = 4096
SAMPLE_PER_CELL = 32
MAX_SAMPLE_VALUES = 1 << 23
KMEANS_ITERATIONS = 8
ROW_BATCH_SIZE = 256

# Calibration is unreliable with fewer queries than this, so searches fall back to every shard.
MIN_CALIBRATION_QUERIES = 64


class RoutingTable(NamedTuple):
    """Shard ids, row counts, stacked centroids, and each shard's start offset in the centroids."""

    shards: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray
    firsts: np.ndarray

    def ranked(self, queries: np.ndarray) -> np.ndarray:
        """Return all shard indices for each query, best centroid match first."""
        scores = _l2_normalize(queries) @ self.centres.T
        return np.argsort(
            -np.maximum.reduceat(scores, self.firsts, axis=1), kind="stable"
        )


def fit_shards(df: DataFrame, shard_rows: int) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds ``cell`` and ``shard`` columns to ``df`` or any subset of it.

    Cells are fitted on a bounded sample, but their sizes are counted over all rows.
    """
    centroids_by_dim = {
        dimensions: _fit_cells(df, dimensions, count // shard_rows + 1)
        for dimensions, count in df.groupBy("dimensions").count().collect()
        if count >= shard_rows
    }
    if not centroids_by_dim:
        return lambda subset_df: subset_df.withColumns(
            {"cell": F.lit(0), "shard": F.lit(0)}
        )
    centroids_bc = df.sparkSession.sparkContext.broadcast(centroids_by_dim)

    def assign_cells(column: pa.Array) -> list:
        cells = np.zeros(len(column), np.int32)
        for dimensions, indices, vectors in _batch_by_dimensions(column):
            if dimensions in centroids_bc.value:
                cells[indices] = _nearest_centroids(
                    _l2_normalize(vectors), centroids_bc.value[dimensions]
                )
        return [cells]

    cells = map_column(df, "embedding", assign_cells, "cell int").groupBy(
        "dimensions", "cell"
    )
    window = Window.partitionBy("dimensions")
    layout = cells.count().withColumns(
        {
            "end": F.sum("count").over(window.orderBy("cell")),
            "total": F.sum("count").over(window),
        }
    )
    position = F.col("end") - 1 - F.pmod(F.xxhash64("vec_id"), "count")
    shard = position * (F.floor(F.col("total") / shard_rows) + 1) / F.col("total")

    def assign_shards(subset_df: DataFrame) -> DataFrame:
        assigned_df = map_column(
            subset_df, "embedding", assign_cells, "cell int", keep_source=True
        )
        assigned_df = assigned_df.join(
            F.broadcast(layout), ["dimensions", "cell"], "left"
        )
        # Rounding may assign a vector on a cell boundary to a cell that was counted as empty.
        return assigned_df.select(
            *subset_df.columns, "cell", F.zeroifnull(shard.cast("int")).alias("shard")
        )

    return assign_shards


def read_routing_tables(index: DataFrame) -> dict[int, RoutingTable]:
    """Build a routing table for each dimensionality from the centroids stored in the index."""
    shards = index.groupBy("dimensions", "shard").agg(
        F.sum(F.size("vec_ids")), F.collect_list("centre")
    )
    shards_by_dim = {}
    for dimensions, *shard in sorted(shards.collect()):
        shards_by_dim.setdefault(dimensions, []).append(shard)
    routing_tables = {}
    for dimensions, rows in shards_by_dim.items():
        shard_ids, sizes, centroids = zip(*rows)
        starts = lengths_to_offsets(
            [len(shard_centroids) for shard_centroids in centroids]
        )[:-1]
        routing_tables[dimensions] = RoutingTable(
            np.int32(shard_ids), np.array(sizes), np.vstack(centroids), starts
        )
    return routing_tables


def route_queries(
    queries: DataFrame,
    routing_tables: dict[int, RoutingTable],
    probes: dict[int, int],
    k: int,
) -> DataFrame:
    """Add a ``shards`` column listing the shards each query should search.

    ``probes`` sets the shard count per dimensionality, defaulting to all shards. More shards are
    added as needed to cover ``k`` rows besides the query itself.
    """
    # Use plain tuples: broadcasts do not ship class definitions, and the executors may not have
    # this module.
    table_tuples = {
        dimensions: tuple(table) for dimensions, table in routing_tables.items()
    }
    tables_bc = queries.sparkSession.sparkContext.broadcast(table_tuples)

    def select_shards(column: pa.Array) -> list:
        selected = [None] * len(column)
        for dimensions, indices, vectors in _batch_by_dimensions(column):
            if dimensions in tables_bc.value:
                table = RoutingTable(*tables_bc.value[dimensions])
                ranked = table.ranked(vectors)
                min_probes = (table.sizes[ranked].cumsum(axis=1) <= k).sum(axis=1) + 1
                counts = np.maximum(
                    min_probes, probes.get(dimensions, len(table.shards))
                )
                for i, order, count in zip(indices, ranked, counts):
                    selected[i] = table.shards[order[:count]]
        return [pa.array(selected, pa.list_(pa.int32()))]

    return map_column(
        queries, "embedding", select_shards, "shards array<int>", keep_source=True
    )


def calibrate_probes(
    queries: DataFrame,
    results: DataFrame,
    routing_tables: dict[int, RoutingTable],
    coverage: float,
) -> dict[int, int]:
    """Return the probe count per dimensionality that covers a ``coverage`` fraction of ``results``.

    ``results`` holds the matches found by searching every shard with a small sample of queries.
    """
    result_shards = results.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.collect_list("shard")
    )
    ranks_by_dim = {}
    for _, dimensions, vector, shards in (
        queries.select("vec_id", "dimensions", "embedding")
        .join(result_shards, "vec_id")
        .collect()
    ):
        table = routing_tables[dimensions]
        shard_ranks = table.ranked(np.array([vector]))[0].argsort() + 1
        ranks_by_dim.setdefault(dimensions, []).append(
            shard_ranks[table.shards.searchsorted(shards)]
        )
    return {
        dimensions: int(np.quantile(np.concatenate(ranks), coverage, method="higher"))
        for dimensions, ranks in ranks_by_dim.items()
        if len(ranks) >= MIN_CALIBRATION_QUERIES
    }


def _fit_cells(df: DataFrame, dimensions: int, n_shards: int) -> np.ndarray:
    """Fit cell centroids by spherical k-means and return them in greedy nearest-neighbour order."""
    n_cells = min(n_shards * CELLS_PER_SHARD, MAX_CELLS)
    sample_size = min(n_cells * SAMPLE_PER_CELL, MAX_SAMPLE_VALUES // dimensions + 1)
    sample = bounded_sample(
        df.filter(F.col("dimensions") == dimensions), "vec_id", sample_size
    )
    values = flat_values(sample.select("embedding").toArrow()["embedding"])[0]
    if not len(values):
        return np.ones((1, dimensions))
    points = np.unique(_l2_normalize(values.reshape(-1, dimensions)), axis=0)
    centroids = points[np.random.default_rng(0).permutation(len(points))[:n_cells]]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(points, centroids), points)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = _l2_normalize(sums[is_nonzero])
    for i in range(1, len(centroids)):
        nearest = i + (centroids[i:] @ centroids[i - 1]).argmax()
        centroids[[i, nearest]] = centroids[[nearest, i]]
    return centroids


def _batch_by_dimensions(
    column: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield batches of equal-dimension vectors as (dimensions, row indices, matrix) tuples."""
    values, offsets = flat_values(column)
    lengths = np.diff(offsets)
    for dimensions in np.unique(lengths).tolist():
        for indices in _split_batches(np.flatnonzero(lengths == dimensions)):
            yield dimensions, indices, values[
                offsets[indices, None] + np.arange(dimensions)
            ]


def _nearest_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [(batch @ centroids.T).argmax(axis=1) for batch in _split_batches(unit_vectors)]
    )


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(ROW_BATCH_SIZE, len(rows), ROW_BATCH_SIZE))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

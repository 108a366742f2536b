"""A robust-pruned proximity graph (Vamana) over the vectors of one shard.

Based on "DiskANN" (Subramanya et al., 2019), built in batches as in "ParlayANN" (Manohar et al.,
2024). Inner product is not a metric suitable for pruning, so edges are selected after inverting
the vectors in the unit sphere, which clusters the high-norm ones that top most results (Zhou et al.,
"Möbius Transformation for Fast Inner Product Search on Graph", 2019).

Points and targets are augmented with extra coordinates so that their inner product is the distance
to minimize. Searches are vectorized, with one array row per search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from caserelay.llm.arrays import concat_ranges

NO_NODE = -1
SEARCH_BATCH_SIZE = 256
ENTRY_NODES = 32

# Maximum number of coordinates gathered at once, small enough to fit in the CPU cache.
MAX_GATHER_VALUES = 1 << 16

# A beam entry is a bit-packed integer that sorts by distance. From high to low bits: the leading
# bits of the float64 distance, the node id, and a flag set once the node has been expanded.
NODE_BITS = 20
MAX_NODES = (1 << NODE_BITS) - 1
EMPTY_BEAM_ENTRY = np.iinfo(np.int64).max


class Graph(NamedTuple):
    """Each node's out-neighbours, padded with ``NO_NODE``, and the search entry nodes."""

    neighbours: np.ndarray
    entries: np.ndarray


@dataclass(frozen=True)
class GraphParams:
    """Graph construction parameters.

    Each node has at most ``degree`` edges, selected from the nodes visited by a search of width
    ``beam``. A candidate is pruned if it is ``relaxation`` times closer to an already selected
    neighbour than to the node itself.
    """

    degree: int = 32
    beam: int = 64
    relaxation: float = 1.2


def build_graph(vectors: np.ndarray, params: GraphParams) -> Graph:
    """Build a graph by inserting non-zero vectors in batches of doubling size.

    Every node is reachable from the entry nodes.
    """
    if len(vectors) > MAX_NODES:
        raise ValueError(f"a shard can hold at most {MAX_NODES} distinct vectors")
    scaled = vectors / np.abs(vectors).max()
    sq_norms = np.square(scaled).sum(axis=1).clip(min=1e-100)
    points = to_euclidean_points(scaled / sq_norms[:, None])
    order = np.random.default_rng(0).permutation(len(points))
    # Spare slots amortize pruning over several reverse edges. Without them, every edge added to a
    # full node triggers a prune, which happens more often as the graph grows.
    neighbours = np.full(
        (len(points), params.degree + params.degree // 3), NO_NODE, np.int32
    )
    n_inserted = 1
    while n_inserted < len(points):
        batch = order[n_inserted : n_inserted + min(n_inserted, SEARCH_BATCH_SIZE)]
        graph = Graph(neighbours, order[: min(n_inserted, ENTRY_NODES)])
        _, expanded = _batch_beam_search(
            points, graph, _as_targets(points[batch]), params.beam
        )
        selected = robust_prune(points, batch, expanded[:, : 2 * params.beam], params)
        neighbours[batch, : params.degree] = selected
        _add_reverse_edges(points, neighbours, batch, params)
        n_inserted += len(batch)
    neighbours = _prune_to_slots(
        points, np.arange(len(points)), neighbours, params.degree, params
    )
    entries = np.union1d(
        order[:ENTRY_NODES], np.argsort(sq_norms, kind="stable")[-ENTRY_NODES:]
    )
    return Graph(neighbours, _ensure_reachability(neighbours, entries))


def beam_search(
    vectors: np.ndarray, graph: Graph, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the top ``beam`` nodes found per query by inner product, padded with ``NO_NODE``."""
    points = np.pad(_scale_to_unit_ball(vectors), ((0, 0), (0, 1)), constant_values=1)
    targets = np.pad(
        -_scale_to_unit_ball(queries, axis=1), ((0, 0), (0, 1)), constant_values=1
    )
    batches = np.split(
        targets, range(SEARCH_BATCH_SIZE, len(targets), SEARCH_BATCH_SIZE)
    )
    return np.concatenate(
        [_batch_beam_search(points, graph, batch, beam)[0] for batch in batches]
    )


def to_euclidean_points(vectors: np.ndarray) -> np.ndarray:
    """Augment vectors so that point-target distance is half the squared Euclidean distance."""
    return np.column_stack(
        [vectors, np.square(vectors).sum(axis=1) / 2, np.ones(len(vectors))]
    )


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select each node's neighbours from its row of distinct candidates, nearest first.

    Candidates much closer to a selected neighbour than to the node are pruned, which keeps edge
    directions diverse.
    """
    rows = np.arange(len(nodes))
    distances = _distances(points, candidates, _as_targets(points[nodes]))
    distances[candidates == NO_NODE] = np.inf
    prune_mask = np.empty((*candidates.shape, candidates.shape[1]), bool)
    for chunk, chunk_points in _gather_in_chunks(points, candidates):
        pairwise_distances = _as_targets(chunk_points) @ chunk_points.transpose(0, 2, 1)
        prune_mask[chunk] = (
            pairwise_distances < distances[chunk, None] / params.relaxation**2
        )
    selected = np.full((len(nodes), params.degree), NO_NODE, np.int32)
    for slot in range(params.degree):
        nearest = distances.argmin(axis=1)
        has_candidate = distances[rows, nearest] < np.inf
        selected[has_candidate, slot] = candidates[rows, nearest][has_candidate]
        np.putmask(distances, prune_mask[rows, nearest], np.inf)
        distances[rows, nearest] = np.inf
    return selected


def _batch_beam_search(
    points: np.ndarray, graph: Graph, targets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each beam's nearest unexpanded node until none remain.

    Return the final beams and all nodes expanded by each search.
    """
    # The extra last column represents NO_NODE.
    visited = np.zeros((len(targets), len(points) + 1), bool)
    visited[:, graph.entries] = visited[:, NO_NODE] = True
    seeds = _encode_beam_entries(targets @ points[graph.entries].T, graph.entries)
    beams = np.sort(
        np.pad(seeds, ((0, 0), (0, width)), constant_values=EMPTY_BEAM_ENTRY)
    )[:, :width]
    rows, expanded = np.arange(len(targets)), []
    while rows.size:
        slots = (beams[rows] & 1).argmin(axis=1)
        is_unexpanded = beams[rows, slots] & 1 == 0
        rows = rows[is_unexpanded]
        slots = slots[is_unexpanded]
        expanded.append(np.full(len(targets), EMPTY_BEAM_ENTRY))
        expanded[-1][rows] = beams[rows, slots]
        beams[rows, slots] |= 1

        neighbours = graph.neighbours[_decode_nodes(beams[rows, slots])]
        flat_indices = rows[:, None] * visited.shape[1] + neighbours
        is_visited = visited.take(flat_indices)
        visited.ravel()[flat_indices] = True
        candidates = _encode_beam_entries(
            _distances(
                points, np.where(is_visited, NO_NODE, neighbours), targets[rows]
            ),
            neighbours,
        )
        np.putmask(candidates, is_visited, EMPTY_BEAM_ENTRY)
        merged = np.hstack([beams[rows], candidates])
        merged.sort()
        beams[rows] = merged[:, :width]
    return _decode_nodes(beams), _decode_nodes(np.sort(np.column_stack(expanded)))


def _as_targets(points: np.ndarray) -> np.ndarray:
    targets = -points
    targets[..., -2:] = points[..., :-3:-1]
    return targets


def _scale_to_unit_ball(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    return (
        vectors
        / np.abs(vectors).max(axis=axis, keepdims=True)
        / np.sqrt(vectors.shape[1])
    )


def _gather_in_chunks(
    points: np.ndarray, nodes: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of ``nodes`` together with the points they reference."""
    chunk_size = max(MAX_GATHER_VALUES // (nodes.shape[1] * points.shape[1]), 1)
    for start in range(0, len(nodes), chunk_size):
        chunk = slice(start, start + chunk_size)
        yield chunk, points.take(nodes[chunk], axis=0)


def _distances(
    points: np.ndarray, nodes: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the distance from each target to every node in its row of ``nodes``."""
    distances = np.empty(nodes.shape)
    for chunk, chunk_points in _gather_in_chunks(points, nodes):
        np.matmul(chunk_points, targets[chunk, :, None], out=distances[chunk, :, None])
    return distances


def _encode_beam_entries(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    distance_bits = np.abs(distances).view(np.int64) >> (NODE_BITS + 1)
    return (distance_bits << NODE_BITS | nodes) << 1


def _decode_nodes(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == EMPTY_BEAM_ENTRY, NO_NODE, entries >> 1 & MAX_NODES)


def _add_reverse_edges(
    points: np.ndarray, neighbours: np.ndarray, batch: np.ndarray, params: GraphParams
) -> None:
    """Add the batch's reverse edges in place, pruning nodes that exceed their edge capacity."""
    # Order by slot so that each node gives priority to the sources that rank it highest.
    slots, rows = np.nonzero(neighbours[batch].T != NO_NODE)
    dst_nodes = neighbours[batch[rows], slots]
    order = np.argsort(dst_nodes, kind="stable")
    nodes, inverse, counts = np.unique(
        dst_nodes[order], return_inverse=True, return_counts=True
    )
    ranks = concat_ranges(np.zeros_like(counts), counts)
    within_limit = ranks < params.degree
    incoming = np.full(
        (len(nodes), min(counts.max(), params.degree)), NO_NODE, np.int32
    )
    incoming[inverse[within_limit], ranks[within_limit]] = batch[rows[order]][
        within_limit
    ]

    candidates = np.hstack([neighbours[nodes], incoming])
    neighbours[nodes] = _prune_to_slots(
        points, nodes, candidates, neighbours.shape[1], params
    )


def _prune_to_slots(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    n_slots: int,
    params: GraphParams,
) -> np.ndarray:
    """Fit each node's candidates into ``n_slots`` slots, pruning only the rows that overflow."""
    candidates = np.sort(candidates)[:, ::-1]
    edges = candidates[:, :n_slots].copy()
    degrees = (candidates != NO_NODE).sum(axis=1)
    overflow_rows = np.argsort(degrees, kind="stable")[
        np.count_nonzero(degrees <= n_slots) :
    ]
    edges[overflow_rows] = NO_NODE
    for start in range(0, len(overflow_rows), SEARCH_BATCH_SIZE):
        batch = overflow_rows[start : start + SEARCH_BATCH_SIZE]
        batch_candidates = candidates[batch, : degrees[batch].max()]
        edges[batch, : params.degree] = robust_prune(
            points, nodes[batch], batch_candidates, params
        )
    return edges


def _ensure_reachability(neighbours: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Add entry nodes until all nodes are reachable; pruning can remove a node's last in-edge."""
    visited = np.append(np.zeros(len(neighbours), bool), True)
    frontier = entries
    while not visited.all():
        if not frontier.size:
            frontier = visited.argmin(keepdims=True)
            entries = np.append(entries, frontier)
        visited[frontier] = True
        adjacent = np.unique(neighbours[frontier])
        frontier = adjacent[~visited[adjacent]]
    return entries

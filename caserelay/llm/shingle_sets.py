"""Task-local kernels for the Jaccard similarity join: shingling, prefix filtering and matching."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from caserelay.llm.arrays import (
    binary_column,
    flat_values,
    list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
    whole,
)
from caserelay.llm.words import mix64, split_words, window_hashes

SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class ShingleSimilarity:
    """Two texts match if the Jaccard similarity of their word shingles is at least ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as flat values and offsets."""
        words = split_words(pc.ascii_lower(texts))
        width = self.shingle_words
        lengths = np.diff(words.offsets)
        # Pad each text so that one shorter than the shingle width still produces one shingle.
        padded_offsets = lengths_to_offsets(lengths + width)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes()
        counts = np.maximum(lengths - width + 1, lengths > 0)
        shingles = window_hashes(padded, width)[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        salts = np.repeat(mix64(np.arange(len(counts), dtype=np.uint64)), counts)
        distinct = ~pd.Index(shingles + salts).duplicated()
        return (
            shingles[distinct],
            lengths_to_offsets(distinct)[lengths_to_offsets(counts)],
        )

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length that guarantees overlap with a match under any global ordering."""
        return (
            size + (-size * self.threshold.numerator) // self.threshold.denominator + 1
        )

    def is_enough(self, overlap, size, other_size):
        """Check whether the overlap meets the Jaccard threshold. Accepts arrays or Spark columns."""
        union = size + other_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator


def profile_sets(
    similarity: ShingleSimilarity,
    shingles: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
) -> dict[str, np.ndarray | pa.Array]:
    """Compute join metadata for each set, ordering shingles by frequency level, then by hash.

    ``private`` counts the shingles unique to the document. ``prefix`` excludes those shingles,
    so a set with an empty prefix has no matches. ``set_key`` is a 128-bit hash of the set size
    and the non-private shingles: sets with the same key have the same matches.
    ``anchor`` is a MinHash of moderately rare shingles, which most near-duplicates share.
    """
    sizes = np.diff(offsets)
    private_counts = row_sums(levels == 0, offsets)
    prefix_lengths = np.maximum(similarity.prefix_length(sizes) - private_counts, 0) * (
        sizes > 0
    )
    masked = np.where(levels > 0, shingles, np.uint64(1))
    set_keys = np.column_stack(
        [row_sums(masked, offsets), row_sums(mix64(masked), offsets)]
    )

    row_indices = offsets_to_row_indices(offsets)
    shared = np.flatnonzero((levels > 0) & (prefix_lengths > 0)[row_indices])
    shared = shared[np.argsort(shingles[shared])]
    shared = shared[
        np.argsort(row_indices[shared] << 8 | levels[shared], kind="stable")
    ]
    shingles = shingles[shared]
    row_indices = row_indices[shared]
    ranks = concat_ranges(
        np.zeros_like(sizes), np.bincount(row_indices, minlength=len(sizes))
    )

    anchor_mask = (ranks >= (prefix_lengths - 1)[row_indices]) & (
        ranks < (prefix_lengths + sizes // 2)[row_indices]
    )
    anchors = np.zeros(len(sizes), np.uint64)
    np.maximum.at(anchors, row_indices[anchor_mask], mix64(shingles[anchor_mask]))
    prefixes = shingles[ranks < prefix_lengths[row_indices]]
    return {
        "size": sizes,
        "private": private_counts,
        "prefix": list_column(
            prefixes.view(np.int64), lengths_to_offsets(prefix_lengths)
        ),
        "anchor": anchors.view(np.int64),
        "set_key": binary_column(set_keys, np.arange(len(sizes) + 1)),
    }


def link_tile(similarity: ShingleSimilarity, tile: pa.Table) -> pa.Table:
    """Run the similarity join within a single cell, or between two cells.

    Returns aggregates rather than pairs. For each ``set_key`` with matches, ``links`` counts the
    matching documents and ``root`` is the smallest key in its connected component within the tile.
    """
    tile = tile.sort_by("set_key")
    sizes, cells, copies = (
        tile[name].to_numpy() for name in ("size", "cell", "copies")
    )
    is_cross_cell = (cells != cells[0]).any()
    roots = np.arange(len(tile))
    match_counts = np.zeros(len(tile), np.int64)
    for members, pair_mask in _generate_candidates(similarity, tile):
        join_sides = cells[members] if is_cross_cell else members
        pair_mask &= join_sides[:, None] != join_sides
        has_candidate = pair_mask.any(axis=1)
        if has_candidate.any():
            members = members[has_candidate]
            pair_mask = pair_mask[has_candidate][:, has_candidate]
            overlaps = _intersection_sizes(*similarity.sets(tile["text"].take(members)))
            pair_mask &= similarity.is_enough(
                overlaps, sizes[members, None], sizes[members]
            )
            roots[members] = members[
                _connected_components(len(members), *np.nonzero(np.triu(pair_mask)))
            ]
            match_counts[members] = pair_mask @ copies[members]
    keys = tile["set_key"]
    return pa.table(
        {"set_key": keys, "root": keys.take(roots), "links": match_counts}
    ).filter(match_counts > 0)


def _generate_candidates(
    similarity: ShingleSimilarity, tile: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Filter group pairs by size and prefix, then yield each cluster's rows and candidate mask."""
    group_ids = whole(tile["group"]).dictionary_encode().indices.to_numpy()
    representatives = np.unique(group_ids, return_index=True)[1]
    prefixes = whole(tile["prefix"]).take(representatives)
    sizes = tile["size"].to_numpy()[representatives]
    shared_counts = sizes - tile["private"].to_numpy()[representatives]

    shingles, offsets = flat_values(prefixes)
    _, first_indices, codes = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    shingle_groups = offsets_to_row_indices(offsets)
    cluster_ids = _connected_components(
        len(representatives), shingle_groups, shingle_groups[first_indices][codes]
    )[group_ids]
    rows = np.argsort(cluster_ids, kind="stable")
    for members in np.split(rows, np.flatnonzero(run_start_mask(cluster_ids[rows]))):
        if len(members) > 1:
            groups, inverse = np.unique(group_ids[members], return_inverse=True)
            max_overlaps = np.minimum(
                shared_counts[groups, None], shared_counts[groups]
            )
            pair_mask = similarity.is_enough(
                max_overlaps, sizes[groups, None], sizes[groups]
            )
            pair_mask &= _intersection_sizes(*flat_values(prefixes.take(groups))) > 0
            yield members, pair_mask[inverse][:, inverse]


def _intersection_sizes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes using chunked incidence matrix products."""
    n_sets = len(offsets) - 1
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_repeated = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = offsets_to_row_indices(offsets)[order][is_repeated]
    columns = np.cumsum(is_run_start[is_repeated]) - 1
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    chunk_starts = np.flatnonzero(run_start_mask(columns // SHINGLES_PER_PRODUCT))
    for chunk_rows, chunk_columns in zip(
        np.split(rows, chunk_starts)[1:], np.split(columns, chunk_starts)[1:]
    ):
        incidence = np.zeros(
            (n_sets, chunk_columns[-1] - chunk_columns[0] + 1), np.float32
        )
        incidence[chunk_rows, chunk_columns - chunk_columns[0]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, np.diff(offsets))
    return overlaps


def _connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

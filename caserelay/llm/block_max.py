"""Exact top-k cosine similarity search using a block-max inverted index.

Based on "Faster Top-k Document Retrieval Using Block-Max Indexes" (Ding and Suel, 2011). All
posting lists share the same block boundaries, and each term's maximum weight is stored per block.
This gives an upper bound on a query's score in a block, so blocks that cannot reach its k-th best
score are pruned.
"""

from typing import NamedTuple

import numpy as np

from caserelay.llm.arrays import offsets_to_row_indices, concat_ranges

BLOCK_EXAMPLES = 128
QUERY_BATCH_SIZE = 1024
NO_EXAMPLE = -1

# Weights are integer multiples of 1 / FIXED_POINT_SCALE. This makes products and sums exact in any
# order, so identical texts get identical results regardless of batching.
FIXED_POINT_SCALE = 1 << 20

# Each hit is packed into one integer that sorts by score, with ties favoring the earlier example.
EXAMPLE_BITS = 21
MAX_EXAMPLES = (1 << EXAMPLE_BITS) - 1


class SparseVectors(NamedTuple):
    """Non-negative sparse vectors in CSR layout, each with L2 norm ``FIXED_POINT_SCALE``."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def dense(self, rows: np.ndarray, n_terms: int) -> np.ndarray:
        """Return the selected rows as a dense matrix."""
        lengths = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        matrix = np.zeros((len(rows), n_terms))
        matrix[np.repeat(np.arange(len(rows)), lengths), self.terms[indices]] = (
            self.weights[indices]
        )
        return matrix


def normalize_vectors(
    terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> SparseVectors:
    """L2-normalize positive weights so that dot products give fixed-point cosine similarities."""
    row_indices = offsets_to_row_indices(offsets)
    norms = np.sqrt(np.bincount(row_indices, np.square(weights)))
    return SparseVectors(
        terms, np.rint(weights / norms[row_indices] * FIXED_POINT_SCALE), offsets
    )


class _PostingsBlock(NamedTuple):
    """Postings for a block of examples, with one row of weights per term present in the block."""

    examples: np.ndarray
    terms: np.ndarray
    postings: np.ndarray


class BlockMaxIndex:
    """Inverted index that finds each query's nearest examples by cosine similarity."""

    def __init__(self, examples: SparseVectors, n_terms: int):
        order = _order_by_dominant_terms(examples, n_terms)
        if len(order) > MAX_EXAMPLES:
            raise ValueError(f"an index can hold at most {MAX_EXAMPLES} examples")
        self._n_terms, self._blocks = n_terms, []
        self._maxima = np.zeros((n_terms, -(-len(order) // BLOCK_EXAMPLES)))
        for block_id in range(self._maxima.shape[1]):
            example_ids = order[block_id * BLOCK_EXAMPLES :][:BLOCK_EXAMPLES]
            postings = examples.dense(example_ids, n_terms).T
            self._maxima[:, block_id] = postings.max(axis=1)
            terms = np.flatnonzero(self._maxima[:, block_id])
            self._blocks.append(_PostingsBlock(example_ids, terms, postings[terms]))

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` example indices and cosine similarities, nearest first.

        Ties go to the earlier example. Only examples that share a term with the query are
        returned, and the rest of the row is padded with ``NO_EXAMPLE``.
        """
        hits = np.zeros((len(queries.offsets) - 1, k), np.int64)
        for start in range(0, len(hits) if self._blocks else 0, QUERY_BATCH_SIZE):
            rows = np.arange(start, min(start + QUERY_BATCH_SIZE, len(hits)))
            hits[rows] = self._top_hits(queries.dense(rows, self._n_terms), k)
        scores = hits >> EXAMPLE_BITS
        examples = np.where(
            scores > 0, MAX_EXAMPLES - (hits & MAX_EXAMPLES), NO_EXAMPLE
        )
        return examples, np.minimum(scores / FIXED_POINT_SCALE**2, 1)

    def _top_hits(self, queries: np.ndarray, k: int) -> np.ndarray:
        upper_bounds = queries @ self._maxima
        hits = np.zeros(
            (len(queries), k), np.int64
        )  # Ascending: column 0 is the top-k threshold
        # Score each query's highest-bound block first to raise the pruning threshold for the rest.
        is_best_block = upper_bounds.argmax(axis=1)[:, None] == np.arange(
            len(self._blocks)
        )
        for pass_bounds in (
            upper_bounds * is_best_block,
            upper_bounds * ~is_best_block,
        ):
            for block, bound in zip(self._blocks, pass_bounds.T):
                rows = np.flatnonzero(
                    bound >= np.maximum(hits[:, 0] >> EXAMPLE_BITS, 1)
                )
                scores = queries[rows][:, block.terms] @ block.postings
                meets_threshold = scores.max(axis=1) >= hits[rows, 0] >> EXAMPLE_BITS
                rows = rows[meets_threshold]
                scores = scores[meets_threshold].astype(np.int64)
                candidates = scores << EXAMPLE_BITS | (MAX_EXAMPLES - block.examples)
                hits[rows] = np.sort(np.hstack([hits[rows], candidates]))[:, -k:]
        return hits[:, ::-1]


def _order_by_dominant_terms(examples: SparseVectors, n_terms: int) -> np.ndarray:
    """Order examples by most common term, then highest-weight term, to tighten block bounds."""
    row_indices = offsets_to_row_indices(examples.offsets)
    n_examples = len(examples.offsets) - 1
    doc_freqs = np.bincount(examples.terms, minlength=n_terms)[examples.terms]
    sort_keys = np.zeros((2, n_examples), np.int64)
    for sort_key, priority in zip(
        sort_keys, (examples.weights.astype(np.int64), doc_freqs)
    ):
        np.maximum.at(sort_key, row_indices, priority * n_terms + examples.terms)
    return np.lexsort(sort_keys % max(n_terms, 1))

"""Byte-pair encoding (BPE) merges, applied to adjacent symbol pairs in score order."""

import heapq

import numpy as np
import pandas as pd

from caserelay.llm.arrays import concat_ranges

# Marks a position whose character has been merged into the symbol on its left.
MERGED_SENTINEL = -1

# Words are padded to the next of these lengths and batched; longer words are merged individually.
WIDTHS = (8, 12, 16, 32, 64)
CODE_POINTS = 0x110000


class BpeMerger:
    """Merges a word's highest-scoring adjacent pair, leftmost on ties, until no merge applies.

    A symbol is a piece id, or ``vocab_size`` plus the code point of an out-of-vocabulary character.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], vocab_size: int):
        self._symbol_of = np.arange(
            vocab_size, vocab_size + CODE_POINTS, dtype=np.int32
        )
        for piece, (piece_id, _) in pieces.items():
            if len(piece) == 1:
                self._symbol_of[ord(piece)] = piece_id
        symbols = {
            char: int(self._symbol_of[ord(char)]) for char in set("".join(pieces))
        }
        symbols |= {piece: piece_id for piece, (piece_id, _) in pieces.items()}
        self._merges = {
            _encode_pair(symbols[piece[:split]], symbols[piece[split:]]): merge
            for piece, merge in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        # The extra last entry is the fallback for pairs with no merge rule (index -1).
        merged_ids, scores = zip(*self._merges.values(), (MERGED_SENTINEL, -np.inf))
        self._merged = np.array(merged_ids)
        self._scores = np.array(scores, np.float32)

    def merge(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the symbol starting at each character of the words, or ``MERGED_SENTINEL``."""
        symbols = self._symbol_of[code_points]
        lengths = np.diff(offsets)
        buckets = np.searchsorted(WIDTHS, lengths)
        for bucket, width in enumerate(WIDTHS):
            word_indices = np.flatnonzero(buckets == bucket)
            positions = concat_ranges(offsets[word_indices], lengths[word_indices])
            mask = np.arange(width + 1) < lengths[word_indices, None]
            padded = np.full(mask.shape, MERGED_SENTINEL)
            padded[mask] = symbols[positions]
            symbols[positions] = self._merge_together(padded)[mask]
        for word_index in np.flatnonzero(buckets == len(WIDTHS)):
            positions = slice(offsets[word_index], offsets[word_index + 1])
            symbols[positions] = self._merge_alone(symbols[positions].tolist())
        return symbols

    def _merge_together(self, symbols: np.ndarray) -> np.ndarray:
        """Merge a batch of right-padded words, one per row, using a matrix of pair scores."""
        columns = np.indices(symbols.shape)[1]
        prev_pos, next_pos = columns - 1, columns + 1
        pair_scores, merged_ids = self._look_up(symbols, np.roll(symbols, -1, axis=1))
        rows = np.arange(len(symbols))
        while rows.size:
            best_left = pair_scores[rows].argmax(axis=1)
            can_merge = pair_scores[rows, best_left] > -np.inf
            rows = rows[can_merge]
            best_left = best_left[can_merge]
            best_right = next_pos[rows, best_left]
            successor = next_pos[rows, best_right]
            symbols[rows, best_left], symbols[rows, best_right] = (
                merged_ids[rows, best_left],
                MERGED_SENTINEL,
            )
            pair_scores[rows, best_right] = -np.inf
            next_pos[rows, best_left], prev_pos[rows, successor] = successor, best_left
            for left, right in (
                (prev_pos[rows, best_left], best_left),
                (best_left, successor),
            ):
                candidates = self._look_up(symbols[rows, left], symbols[rows, right])
                pair_scores[rows, left], merged_ids[rows, left] = candidates
        return symbols

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = self._pairs.get_indexer(_encode_pair(left, right).ravel()).reshape(
            left.shape
        )
        return self._scores[indices], self._merged[indices]

    def _merge_alone(self, word: list[int]) -> list[int]:
        """Merge a single word of any length in ``O(n log n)`` time using a heap."""
        symbols = [*word, MERGED_SENTINEL]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap: list[tuple[float, int, int, int]] = []

        def push_candidate(left: int) -> None:
            pair = _encode_pair(symbols[left], symbols[next_pos[left]])
            if pair in self._merges:
                merged_id, score = self._merges[pair]
                heapq.heappush(heap, (-score, left, pair, merged_id))

        for left in range(len(word)):
            push_candidate(left)
        while heap:
            _, left, pair, merged_id = heapq.heappop(heap)
            right = next_pos[left]
            if pair == _encode_pair(symbols[left], symbols[right]):
                symbols[left], symbols[right] = merged_id, MERGED_SENTINEL
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(left)
                if left:
                    push_candidate(prev_pos[left])
        return symbols[:-1]


def _encode_pair(left, right):
    """Pack two symbols (or arrays) into one integer, negative if either is ``MERGED_SENTINEL``."""
    return (left << 32) | right

"""Recompression: parse word sequences so that identical passages get identical interior symbols.

Based on "Recompression: a simple and powerful technique for word equations" (Jeż, 2016).
Each round replaces either runs of one symbol or left-right symbol pairs with new symbols. A new
symbol's name is a hash of what it replaces, and one bit of that hash makes it a left or right
symbol in each round. Names are therefore consistent across tasks without a shared dictionary.

Parsing near a passage's boundaries depends on the surrounding text, so each symbol tracks its
context: the range of words that determined it. A symbol is interior to a window if its context
lies inside that window, and it then appears at the same offset in every copy of the window.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from caserelay.llm.arrays import run_start_mask
from caserelay.llm.words import pair_hashes

# Run rounds are less frequent because they widen every context on both sides and text has few runs.
PAIR_ROUNDS_PER_RUN_ROUND = 7

# Sentinel anchor for a window with no interior symbol, such as one inside a long run.
NO_ANCHOR = 0


class Symbols(NamedTuple):
    """Ordered symbols, each spanning ``length`` words with context word range ``[low, high)``."""

    name: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))


def recompress(word_hashes: np.ndarray, pair_rounds: int) -> Iterator[Symbols]:
    """Recompress a word sequence, yielding the symbols created in each round."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, np.ones_like(positions), positions, positions + 1)
    for round_index in range(pair_rounds):
        if round_index % PAIR_ROUNDS_PER_RUN_ROUND == 0:
            symbols, new_indices = _replace_runs(symbols)
            yield symbols.take(new_indices)
        symbols, new_indices = _replace_pairs(symbols, round_index)
        yield symbols.take(new_indices)


def window_anchors(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor index of the window starting at each word, and an index-to-name lookup.

    A window's anchor is its longest interior symbol. Identical windows at different positions
    therefore have anchors with different indices but the same name.
    """
    # Each round merges a quarter of adjacent pairs, and a context is several times longer than
    # its symbol.
    rounds = max(1, math.ceil(math.log(window_size / 2, 4 / 3)))
    candidates = [
        new_symbols.take(
            np.flatnonzero(new_symbols.high - new_symbols.low <= window_size)
        )
        for new_symbols in recompress(word_hashes, rounds)
    ]
    symbols = Symbols(*map(np.concatenate, zip(*candidates)))
    # Break length ties by round, then position, so every copy of a window picks the same anchor.
    ranks = symbols.length.astype(np.int64) << 32 | np.arange(1, len(symbols.name) + 1)
    max_ranks = _range_maxima(
        len(word_hashes), (symbols.high - window_size).clip(0), symbols.low, ranks
    )
    return max_ranks & 0xFFFFFFFF, np.insert(symbols.name, NO_ANCHOR, 0)


def _replace_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Collapse each run into one symbol; return all symbols and the indices of the new ones.

    A run's context includes both neighbours, since they determine its boundaries.
    """
    starts = np.flatnonzero(run_start_mask(symbols.name))
    counts = np.diff(starts, append=len(symbols.name))
    names = symbols.name[starts]
    new_indices = np.flatnonzero(counts > 1)
    names[new_indices] = pair_hashes(
        names[new_indices], counts[new_indices].astype(np.uint64)
    )
    lengths = symbols.length[starts] * counts.astype(np.int32)
    return (
        Symbols(names, lengths, *_merge_contexts(symbols, starts - 1, starts + counts)),
        new_indices,
    )


def _replace_pairs(symbols: Symbols, round_index: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs; return all symbols and the indices of the new ones.

    Whether a left symbol is merged depends only on its right neighbour, and vice versa.
    """
    is_left = (symbols.name & np.uint64(1 << round_index)) != 0
    is_pair_end = np.zeros(len(is_left) + 1, bool)
    is_pair_end[1:-1] = is_left[:-1] & ~is_left[1:]
    starts = np.flatnonzero(~is_pair_end[:-1])
    names = symbols.name[starts]
    lengths = symbols.length[starts]
    new_indices = np.flatnonzero(is_pair_end[1:][starts])
    right_indices = starts[new_indices] + 1
    names[new_indices] = pair_hashes(names[new_indices], symbols.name[right_indices])
    lengths[new_indices] += symbols.length[right_indices]
    ends = starts + is_left[starts]
    return (
        Symbols(names, lengths, *_merge_contexts(symbols, ends - 1, ends)),
        new_indices,
    )


def _merge_contexts(
    symbols: Symbols, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the combined context of each inclusive range of symbols.

    Ranges extending past either end of the sequence get sentinel bounds that fit in no window.
    """
    sentinel = np.int32(1 << 29)
    return (
        np.append(symbols.low, -sentinel)[starts],
        np.append(symbols.high, 2 * sentinel)[ends],
    )


def _range_maxima(size: int, starts: np.ndarray, ends: np.ndarray, values: np.ndarray):
    """Return the largest value whose inclusive range covers each position, or 0 if none does.

    Each range is split into two overlapping power-of-two intervals, and each interval propagates
    its value to its two halves (a reverse sparse table).
    """
    maxima = np.zeros(size, np.int64)
    levels = np.frexp(ends - starts + 1)[1] - 1
    for level in range(levels.max(initial=0), -1, -1):
        width = 1 << level
        indices = np.flatnonzero(levels == level)
        maxima[width:] = np.maximum(maxima[width:], maxima[:-width])
        np.maximum.at(maxima, starts[indices], values[indices])
        np.maximum.at(maxima, ends[indices] - width + 1, values[indices])
    return maxima

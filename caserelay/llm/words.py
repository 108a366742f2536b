"""Vectorized tokenization and word and n-gram hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from caserelay.llm.arrays import binary_column, flat_bytes, concat_ranges

# Default word separators: space and the ASCII control characters from tab to carriage return.
WHITE_SPACE = " \t\n\v\f\r"


class Words(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded."""

    distinct: pa.Array  # vocabulary of unique words, as UTF-8 bytes
    codes: np.ndarray  # index of each word in ``distinct``
    starts: np.ndarray  # byte offset of each word in the concatenated texts
    offsets: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash per word, stable across tasks and independent across seeds."""
        vocabulary = self.distinct.to_numpy(zero_copy_only=False)
        hashed = map(xxhash.xxh3_64_intdigest, vocabulary, [seed] * len(vocabulary))
        return np.fromiter(hashed, np.uint64, len(vocabulary))[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: str = WHITE_SPACE
) -> Words:
    """Split texts into non-empty words on the ASCII ``separators``. Null texts yield no words."""
    data, offsets = flat_bytes(texts)
    byte_table = bytes(byte not in separators.encode() for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(byte_table), bool)
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    starts = np.flatnonzero(is_word_start)
    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    encoded = binary_column(word_bytes, word_offsets).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        starts.searchsorted(offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return mix64(left * np.uint64(0x9E3779B97F4A7C15) + right)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = pair_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes

"""Bulk tokenization that caches token ids to avoid re-encoding repeated words."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from caserelay.llm.arrays import (
    binary_column,
    flat_bytes,
    flat_values,
    list_column,
    whole,
)
from caserelay.llm.batches import slices

ID_LIST_TYPE = pa.list_(pa.int32())
CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 4096

# The (normalizer, pre_tokenizer) configurations for which no token spans the word boundaries
# used by TextEncoder: byte-level BPE, and BPE with end-of-word suffixes.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
}
COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
WORDWISE_LAYOUTS = [
    (None, BYTE_LEVEL | {"use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                COLLAPSE_WHITESPACE,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                WORD_SPLIT | {"invert": True},
                BYTE_LEVEL | {"use_regex": False},
            ],
        },
    ),
]


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    """Append ``end_id`` to each list of token ids."""
    values, offsets = flat_values(ids)
    return list_column(
        np.insert(values, offsets[1:], end_id), offsets + np.arange(len(offsets))
    )


class WordCache:
    """Caches token ids by word. When full, evicts all words not in the current batch."""

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(
        self, texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        """Return each text's token ids. ``find_boundaries`` flags the last byte of each word."""
        data, offsets = flat_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = find_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_column(data, boundaries).view(pa.string()).dictionary_encode()
        cache_indices = self._remember(words.dictionary)[words.indices.to_numpy()]
        values, word_offsets = flat_values(self._ids.take(cache_indices))
        return list_column(values, word_offsets[boundaries.searchsorted(offsets)])

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any misses."""
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            in_use = word_indices >= 0
            self._words, self._ids = self._words.filter(in_use), self._ids.filter(
                in_use
            )
            word_indices = word_indices[in_use]
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[hits]] = hits
        new_words = words.filter(cache_indices < 0)
        if len(new_words):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices


class TextEncoder:
    """Produces exactly the same ids as the ``tokenizers`` library, several times faster.

    Texts are split at the tokenizer's own boundaries, and only uncached words are encoded.
    Unrecognized tokenizer configurations fall back to whole texts. No special tokens are added.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _is_wordwise(json.loads(tokenizer_json))
        self._cache = WordCache(self._encode_words)

    def largest_id(self) -> int:
        """Return the largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array | pa.ChunkedArray, end_id: int) -> pa.ListArray:
        """Tokenize each text and append ``end_id``. Null texts are treated as empty."""
        texts = whole(texts)
        chunks = [
            self._cache.encode(texts[row_slice], self._find_cuts)
            for row_slice in slices(texts)
        ]
        return append_end_id(whole(pa.chunked_array(chunks, ID_LIST_TYPE)), end_id)

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        """Flag boundaries where whitespace begins or a full stop or comma follows a letter (a-z)."""
        before, after = data[:-1], data[1:]
        # Printable ASCII and the characters from U+00C0 to U+07FF are never whitespace.
        is_non_space = (before > 0x20) & (before < 0x7F)
        is_non_space[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        is_letter = (before >= ord("a")) & (before <= ord("z"))
        next_is_space = (after == ord(" ")) | (after == ord("\n"))
        next_is_punctuation = (after == ord(".")) | (after == ord(","))
        return (
            (is_non_space & next_is_space) | (is_letter & next_is_punctuation)
        ) & self._wordwise

    def _encode_words(self, words: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = (
                words[start : start + WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)


def _is_wordwise(config: dict) -> bool:
    added_tokens_safe = not any(
        set(token["content"]) & set(" \n.,")
        or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
        for token in config["added_tokens"]
    )
    layout = (config["normalizer"], config["pre_tokenizer"])
    return added_tokens_safe and layout in WORDWISE_LAYOUTS

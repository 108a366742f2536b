"""Encode and decode text with a SentencePiece BPE model.

The model normalizes the text. Each distinct word is then encoded once by merging adjacent pairs in
priority order (see :mod:`merging`), and each Arrow batch is validated against the
``sentencepiece`` library.

Each input row produces one output row, including duplicates and rows with null ids, so empty input
produces empty output. Null text is treated as empty. Other columns pass through unless a result
column has the same name. Text is never truncated.
"""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from caserelay.llm.arrays import (
    flat_bytes,
    flat_values,
    list_column,
    lengths_to_offsets,
)
from caserelay.llm.batches import WorkerSingleton, map_column
from caserelay.llm.merging import MERGED_SENTINEL, BpeMerger
from caserelay.llm.tokenizing import ID_LIST_TYPE, WordCache, append_end_id

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class SentencePieceCodec:
    """Encoder and decoder for Arrow arrays, backed by a SentencePiece model."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if processor.unk_id() in self._byte_ids:
            raise ValueError("the model must spell unknown characters as bytes")
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        pieces = {
            processor.id_to_piece(piece_id): (piece_id, processor.get_score(piece_id))
            for piece_id in range(processor.vocab_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        cross_word_pattern = re.compile(
            f"[^{SPACE_MARKER}]{SPACE_MARKER}|.\n|\n.", re.DOTALL
        )
        self._wordwise = not any(map(cross_word_pattern.search, pieces))
        self._merger = BpeMerger(pieces, processor.vocab_size())
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array, check: bool = True) -> pa.ListArray:
        """Encode each text as token ids followed by the end id.

        If ``check`` is set, raise ``ValueError`` on any mismatch with the library's output.
        """
        raw_texts = texts.fill_null("").to_pylist()
        normalized = pa.array(
            map(self._library.normalize, raw_texts), pa.large_string()
        )
        ids = self._cache.encode(normalized, self._find_cuts)
        if check and not ids.equals(
            pa.array(self._library.encode(raw_texts, num_threads=1), ID_LIST_TYPE)
        ):
            raise ValueError(
                "merging by score does not give this model's ids; is it a BPE model?"
            )
        return append_end_id(ids, self._library.eos_id())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        values, offsets = flat_values(ids)
        rows = np.split(values, offsets[1:])[:-1]
        return pa.array(
            [self._library.decode(row.tolist()) or "" for row in rows], pa.string()
        )

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark word boundaries before each run of space markers and on both sides of a newline."""
        first, second, third = SPACE_MARKER.encode()
        is_marker = np.zeros(len(data), bool)
        is_marker[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_marker[3:] &= ~is_marker[:-3]
        is_newline = data == ord("\n")
        return (is_marker[1:] | is_newline[1:] | is_newline[:-1]) & self._wordwise

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flat_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_char_start = (data & 0xC0) != 0x80
        char_offsets = lengths_to_offsets(is_char_start)
        symbols = self._merger.merge(code_points, char_offsets[offsets])[
            char_offsets[1:] - 1
        ]
        is_unknown = symbols >= self._library.vocab_size()
        emit_mask = is_unknown | (is_char_start & (symbols != MERGED_SENTINEL))
        ids = np.where(is_unknown, self._byte_ids[data], symbols)[emit_mask]
        return list_column(ids.astype(np.int32), lengths_to_offsets(emit_mask)[offsets])


def encode(docs: DataFrame, model_path: str | Path, check: bool = True) -> DataFrame:
    """Replace ``text`` with token ``ids``, terminated by the model's end id.

    Validation takes twice as long as encoding, so disable ``check`` once a model has passed it.
    """
    codec = _broadcast_codec(docs, model_path)
    return map_column(
        docs, "text", lambda texts: [codec.get().encode(texts, check)], "ids array<int>"
    )


def decode(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Replace ``ids`` with decoded ``text``. Control ids and null lists decode to empty text."""
    codec = _broadcast_codec(encoded_df, model_path)
    return map_column(
        encoded_df, "ids", lambda ids: [codec.get().decode(ids)], "text string"
    )


def round_trip(
    docs: DataFrame, model_path: str | Path, check: bool = True
) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and the ``decoded`` text of those ids."""
    codec = _broadcast_codec(docs, model_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.get().encode(texts, check)
        return [ids, codec.get().decode(ids)]

    return map_column(docs, "text", encode_and_decode, "ids array<int>, decoded string")


def _broadcast_codec(df: DataFrame, model_path: str | Path) -> WorkerSingleton:
    return WorkerSingleton(
        df.sparkSession, SentencePieceCodec, Path(model_path).read_bytes()
    )

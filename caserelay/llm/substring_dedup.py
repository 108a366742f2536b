"""Substring deduplication: remove every long passage that occurs more than once in a corpus.

1. Recompress each block of documents (see :mod:`recompression`) to assign every window an
   anchor: a high-level symbol shared by all copies of the window and by many adjacent windows.
2. Count anchors across the corpus. A window whose anchor occurs once cannot be a duplicate.
3. Verify the remaining candidates by counting their 128-bit fingerprints across the corpus.
4. Remove the words covered by duplicate windows.

The texts are shuffled once. Both counts are pre-aggregated per block (see :mod:`blocks`), so a
passage that appears in every document does not cause skew.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from caserelay.llm.arrays import (
    binary_column,
    flat_bytes,
    list_column,
    lengths_to_offsets,
    row_sums,
    run_start_mask,
)
from caserelay.llm.batches import BATCH_BYTES, pack_other_columns
from caserelay.llm.blocks import (
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    Blocks,
    KeyCounter,
    group_round_robin,
    assign_blocks,
)
from caserelay.llm.recompression import NO_ANCHOR, window_anchors
from caserelay.llm.words import Words, split_words, window_hashes

RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 35,
    *,
    block_bytes: int = BATCH_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including repeats within a document. The words and their trailing
    whitespace are deleted from ``text``, which is otherwise unchanged. Adds ``n_words`` (before
    removal), ``n_removed``, and ``removed``, the ``[start, end)`` spans of word positions.

    Each row is a document and none is dropped, so all windows of a duplicate row are duplicates.
    Null texts and texts shorter than a window are unchanged. Long texts are never truncated.
    Other columns pass through, including nulls, unless a result column has the same name.
    ``block_bytes`` and ``max_fan_out`` bound a task's memory and do not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    packed = docs.select(
        "doc_id",
        "text",
        pack_other_columns(docs, *result_schema.names).alias("carried"),
    )
    blocks = assign_blocks(packed, block_bytes)
    counter = KeyCounter(blocks.count, key_bytes=16, max_fan_out=max_fan_out)

    def build_requests(block: pa.Table, metadata: pa.Table) -> pa.Table:
        words = split_words(_sort_block(block)["text"])
        return counter.ask(
            block,
            *_fingerprint_windows(
                words, _candidate_starts(words, metadata, window), window
            ),
        )

    def deduplicate_block(block: pa.Table, metadata: pa.Table) -> pa.Table:
        block = _sort_block(block)
        words = split_words(block["text"])
        starts = _candidate_starts(words, metadata, window)
        duplicate_starts = starts[
            counter.levels(metadata, *_fingerprint_windows(words, starts, window)) > 0
        ]
        columns = _remove_words(
            block["text"], words, _covered_word_mask(words, duplicate_starts, window)
        )
        return pa.table({"carried": block["carried"], **columns})

    candidates = _flag_candidate_windows(blocks, window, max_fan_out)
    requests = blocks.grouped.cogroup(group_round_robin(candidates)).applyInArrow(
        build_requests, REQUEST_SCHEMA
    )
    metadata = candidates.unionByName(
        counter.answer(requests), allowMissingColumns=True
    )
    schema = StructType([packed.schema["carried"], *result_schema])
    result = blocks.grouped.cogroup(group_round_robin(metadata)).applyInArrow(
        deduplicate_block, schema
    )
    return result.select("carried.*", *result_schema.names)


def _flag_candidate_windows(blocks: Blocks, window: int, max_fan_out: int) -> DataFrame:
    """Return a ``suspects`` bitmap per block, with a bit set for each possibly duplicate window."""
    counter = KeyCounter(blocks.count, key_bytes=4, max_fan_out=max_fan_out)

    def find_anchors(block: pa.Table) -> pa.Table:
        """Return the anchor hashes and a run-length encoded mapping from windows to anchors."""
        words = split_words(_sort_block(block)["text"])
        anchor_ids, anchor_hashes = window_anchors(words.hashes(), window)
        anchor_ids = anchor_ids[words.window_starts(window)]
        run_starts = np.flatnonzero(run_start_mask(anchor_ids))
        unique_ids, anchor_codes = np.unique(
            np.append(NO_ANCHOR, anchor_ids[run_starts]), return_inverse=True
        )
        return pa.table(
            {
                "block": block["block"][:1],
                "names": [anchor_hashes[unique_ids[1:]].tobytes()],
                "steps": [np.diff(anchor_codes).astype(np.int32).tobytes()],
                "windows": [
                    np.diff(run_starts, append=len(anchor_ids))
                    .astype(np.int32)
                    .tobytes()
                ],
            }
        )

    def build_requests(anchors: pa.Table) -> pa.Table:
        return counter.ask(anchors, _column_to_numpy(anchors, "names", np.uint64))

    def flag_windows(anchors: pa.Table, responses: pa.Table) -> pa.Table:
        is_repeated = (
            counter.levels(responses, _column_to_numpy(anchors, "names", np.uint64)) > 0
        )
        is_candidate = np.insert(is_repeated, NO_ANCHOR, True)[
            _column_to_numpy(anchors, "steps", np.int32).cumsum()
        ]
        bitmap = np.packbits(
            np.repeat(is_candidate, _column_to_numpy(anchors, "windows", np.int32))
        )
        return pa.table({"block": anchors["block"], "suspects": [bitmap.tobytes()]})

    block_anchors = blocks.grouped.applyInArrow(
        find_anchors, "block int, names binary, steps binary, windows binary"
    )
    anchors = group_round_robin(block_anchors)
    responses = group_round_robin(
        counter.answer(anchors.applyInArrow(build_requests, REQUEST_SCHEMA))
    )
    return anchors.cogroup(responses).applyInArrow(
        flag_windows, "block int, suspects binary"
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that window indices match across passes, regardless of input row order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _column_to_numpy(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    return flat_bytes(table[name])[0].view(dtype)


def _candidate_starts(words: Words, metadata: pa.Table, window: int) -> np.ndarray:
    starts = words.window_starts(window)
    return starts[
        np.unpackbits(_column_to_numpy(metadata, "suspects", np.uint8))[
            : len(starts)
        ].view(bool)
    ]


def _covered_word_mask(words: Words, starts: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the words covered by the windows beginning at ``starts``."""
    deltas = np.zeros(len(words.codes) + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + window] -= 1
    return deltas.cumsum()[:-1] > 0


def _fingerprint_windows(
    words: Words, starts: np.ndarray, window: int
) -> list[np.ndarray]:
    """Compute two independent 64-bit hashes for each window beginning at ``starts``."""
    covered_indices = np.flatnonzero(_covered_word_mask(words, starts, window))
    positions = covered_indices.searchsorted(starts)
    return [
        window_hashes(words.hashes(seed)[covered_indices], window)[positions]
        for seed in (1, 2)
    ]


def _remove_words(
    texts: pa.ChunkedArray, words: Words, remove_mask: np.ndarray
) -> dict:
    data, text_offsets = flat_bytes(texts)
    is_boundary = np.append(run_start_mask(remove_mask), True)
    is_boundary[words.offsets] = True
    starts = np.flatnonzero(remove_mask & is_boundary[:-1])
    ends = np.flatnonzero(remove_mask & is_boundary[1:]) + 1
    span_offsets = starts.searchsorted(words.offsets)
    row_indices = words.offsets.searchsorted(starts, side="right") - 1

    start_bytes = words.starts[starts]
    end_bytes = np.minimum(
        np.append(words.starts, len(data))[ends], text_offsets[row_indices + 1]
    )
    segment_lengths = np.diff(
        np.column_stack([start_bytes, end_bytes]).ravel(), 1, 0, 0, len(data)
    )
    output_data = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    output_offsets = (
        text_offsets - lengths_to_offsets(end_bytes - start_bytes)[span_offsets]
    )
    text = binary_column(output_data, output_offsets).view(pa.string())

    spans = [starts - words.offsets[row_indices], ends - words.offsets[row_indices]]
    return {
        "text": pc.if_else(texts.is_valid(), text, None),
        "n_words": np.diff(words.offsets),
        "n_removed": row_sums(remove_mask, words.offsets),
        "removed": list_column(
            pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
        ),
    }

"""Test substring deduplication against a brute-force count of every word window."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caserelay.llm.recompression import NO_ANCHOR, window_anchors
from caserelay.llm.substring_dedup import remove_duplicate_substrings
from caserelay.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    mutate_text,
    generate_text,
    table,
)


def brute_force(texts, window):
    parsed_docs = [re.findall("([^ \t-\r]+)([ \t-\r]*)", text or "") for text in texts]
    words = [[word for word, _ in doc] for doc in parsed_docs]
    windows = [list(zip(*(doc[offset:] for offset in range(window)))) for doc in words]
    counts = Counter(passage for doc in windows for passage in doc)
    for text, doc, doc_windows in zip(texts, parsed_docs, windows):
        starts = (
            start for start, passage in enumerate(doc_windows) if counts[passage] > 1
        )
        removed = {start + offset for start in starts for offset in range(window)}
        deduped_text = "".join(
            word + sep for pos, (word, sep) in enumerate(doc) if pos not in removed
        )
        yield text and re.match("[ \t-\r]*", text)[0] + deduped_text, len(doc), sorted(
            removed
        )


def compute_anchors(text, window):
    words = split_words(pa.array([text]))
    anchor_indices, fingerprints = window_anchors(words.hashes(), window)
    return anchor_indices[words.window_starts(window)], fingerprints


phrases = st.lists(st.sampled_from("abcdefgh"), max_size=12).flatmap(
    lambda words: st.integers(1, 6).map(lambda repeats: words * repeats)
)


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(phrases, max_size=5), st.lists(phrases, max_size=5), st.integers(1, 40))
def test_equal_windows_have_equal_anchors_in_any_context(passage, contexts, window):
    passage = sum(passage, [])
    words = sum((context + passage for context in contexts), passage)
    anchor_indices, fingerprints = compute_anchors(" ".join(words), window)
    anchors_by_window = defaultdict(list)
    for start, anchor_index in enumerate(anchor_indices):
        anchors_by_window[tuple(words[start : start + window])].append(anchor_index)
    for anchors in anchors_by_window.values():
        assert len(set(fingerprints[anchors])) == 1
        assert set(anchors) == {NO_ANCHOR} or len(set(anchors)) == len(anchors)


def test_anchors_are_sparse_and_prune_most_windows_in_typical_text():
    anchor_indices, fingerprints = compute_anchors(generate_text(1, 100_000), 35)
    distinct_anchors = np.unique(anchor_indices)
    counts = Counter(fingerprints[distinct_anchors].tolist())
    is_pruned = [
        i != NO_ANCHOR and counts[fingerprints[i]] == 1 for i in anchor_indices
    ]
    assert len(distinct_anchors) < len(anchor_indices) / 8
    assert np.mean(is_pruned) > 0.95


@pytest.mark.parametrize(
    ("window", "limits"),
    [
        (35, {"block_bytes": 1 << 20}),
        (35, {"block_bytes": 20_000}),
        (4, {"block_bytes": 50_000}),
        (35, {"block_bytes": 20_000, "max_fan_out": 4}),
    ],
)
def test_removes_exactly_the_words_in_duplicate_windows(spark, window, limits):
    long_text = generate_text(1, 40_000)
    texts = [
        *(
            f"{generate_text(n, n)}\n{generate_text(n // 2 + 500, n // 2)}\t {generate_text(-n, 9)}"
            for n in range(100)
        ),
        *(
            f"{generate_text(seed, 20)} {generate_text(7, 50)}"
            for seed in range(1000, 1040)
        ),
        *(mutate_text(generate_text(8, 400), seed, 8) for seed in range(5)),
        *[
            "go " * 35,
            "ha " * 36,
            "x y " * 18,
            "p q r " * 30,
            f"{generate_text(9, 40)} and {generate_text(9, 40)}",
        ],
        *[
            long_text,
            " ".join(long_text.split()[-60:]),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    ]
    result = by_id(
        remove_duplicate_substrings(documents(spark, texts), window, **limits)
    )
    for row, (text, n_words, removed) in zip(
        result, brute_force(texts, window), strict=True
    ):
        assert (row.text, row.n_words, row.n_removed) == (text, n_words, len(removed))
        assert [pos for span in row.removed for pos in range(*span)] == removed


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = table(spark, [(1, "a b c"), (1, "a b c"), (None, "c a b"), (2, "c d")])
    docs_df = docs_df.withColumns(
        {"block": F.lit(5), "carried": F.lit(None), "n_words": F.lit("old")}
    )
    result_df = remove_duplicate_substrings(docs_df, window=2).select(
        "doc_id", "block", "carried", "text", "n_words"
    )
    assert by_id(result_df) == [
        (None, 5, None, "c ", 3),
        (1, 5, None, "", 3),
        (1, 5, None, "", 3),
        (2, 5, None, "c d", 2),
    ]


def test_preserves_duplicate_rows_and_their_columns_across_blocks(spark):
    rows = [(None, "a b c", n % 3) for n in range(300)] + [
        (1, "b c d", 0),
        (2, "c a", 0),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, first int")
    result_df = remove_duplicate_substrings(docs_df, window=2, block_bytes=5000).select(
        docs_df.columns
    )
    expected_texts = {"a b c": "", "b c d": "d", "c a": "c a"}
    assert Counter(result_df.collect()) == Counter(
        (i, expected_texts[text], n) for i, text, n in rows
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_is_unchanged(spark, texts):
    assert [
        row.text for row in by_id(remove_duplicate_substrings(documents(spark, texts)))
    ] == texts

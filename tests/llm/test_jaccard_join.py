"""Tests for the grouped prefix join, validated against brute-force pairwise comparison."""

import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from caserelay.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    mutate_text,
    generate_text,
    table,
)


def brute_force(texts, width, threshold):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    components, degrees = list(range(len(texts))), [0] * len(texts)
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        if x and len(x & y) >= Fraction(str(threshold)) * len(x | y):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (i, len(shingle_sets[i]), components[i], degrees[i]) for i in range(len(texts))
    ]


def generate_edge_case_corpus():
    base = generate_text(1, 150)
    passage = generate_text(2, 120)
    chain = [generate_text(3, 200)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], step, 2))
    unique_words = [f"n{i}" for i in range(60)]
    return [
        *(mutate_text(base, seed, seed % 7) for seed in range(90)),
        *chain[::-1],
        *(f"{passage} {generate_text(seed, seed % 30)}" for seed in range(100, 130)),
        *(" ".join(unique_words[:size]) for size in range(1, 60)),
        *(generate_text(seed, 1 + seed % 12, vocabulary=3) for seed in range(80)),
        *[base.upper(), "ÉTÉ a b", "été A B"],
        *[generate_text(4, 30_000), mutate_text(generate_text(4, 30_000), 0, 99)],
        *EDGE_CASE_TEXTS * 2,
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "limits"),
    [
        (3, 0.9, {}),
        (5, 0.8, {"block_bytes": 30_000, "cell_members": 8}),
        (1, 0.5, {"cell_members": 40}),
        (3, 0.9, {"block_bytes": 30_000, "max_fan_out": 5}),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, width, threshold, limits):
    texts = generate_edge_case_corpus()
    result_df = jaccard_join(documents(spark, texts), width, threshold, **limits)
    assert by_id(result_df) == brute_force(texts, width, threshold)


def test_handles_skew_from_exact_and_near_duplicates(spark, as_if_huge):
    base = generate_text(1, 100)
    texts = [base] * 100 + [mutate_text(base, seed, 2) for seed in range(100)]
    texts += [generate_text(seed, 100) for seed in range(2, 102)]
    result_df = jaccard_join(documents(spark, texts), 3, 0.9, cell_members=16)
    assert by_id(result_df) == brute_force(texts, 3, 0.9)


def test_templated_documents_match_directly_transitively_or_not_at_all(spark):
    def fill_template(seed, num_unique_words):
        suffixes = (
            " ".join(f"{seed}-{n}-{i}" for i in range(num_unique_words))
            for n in range(40)
        )
        return [f"{generate_text(seed, 102)} {suffix}" for suffix in suffixes]

    texts = [
        *fill_template(1, 5),
        *fill_template(2, 6),
        *fill_template(3, 6),
        generate_text(3, 102),
    ]
    result = by_id(jaccard_join(documents(spark, texts), 3, 0.9))
    assert [row.n_links for row in result[::40]] == [39, 0, 1, 40]
    assert result == brute_force(texts, 3, 0.9)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs_df = table(spark, [(7, "a b"), (7, "a b"), (None, "a b"), (8, None), (9, "c")])
    docs_df = docs_df.withColumns(
        dict.fromkeys(("block", "size", "component_id"), F.lit("extra"))
    )
    assert by_id(jaccard_join(docs_df, threshold=1)) == [
        (None, 1, 7, 2),
        (7, 1, 7, 2),
        (7, 1, 7, 2),
        (8, 0, 8, 0),
        (9, 1, 9, 0),
    ]


def test_links_all_duplicate_rows_across_blocks(spark):
    docs_df = table(spark, [(None, "a b")] * 300 + [(4, "A b"), (5, "c")])
    result = by_id(jaccard_join(docs_df, block_bytes=5000))
    assert result == [(None, 1, 4, 300)] * 300 + [(4, 1, 4, 300), (5, 1, 5, 0)]


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "c"),
        (4, None),
        (5, None),
        (6, "d"),
    ]
    docs_df = table(spark, rows).withColumns(
        {"row": F.lit(1), "component_id": F.lit(None)}
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[:2] for row in by_id(deduped_df)] == [
        (2, "A  b"),
        (4, None),
        (5, None),
        (6, "d"),
    ]


def test_empty_input_returns_empty_result(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_join(documents(spark, []), threshold=0)

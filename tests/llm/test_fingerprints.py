"""Tests for scaled sketches, validated against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from caserelay.llm import fingerprints
from caserelay.llm.fingerprints import containment, estimate_jaccard, sketch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    mutate_text,
    generate_text,
    table,
)


def shingles(text, width=5):
    words = (text or "").encode().split()
    padded = [None] * (width - 1) + words + [None] * (width - 1)
    return set(zip(*(padded[offset:] for offset in range(width)))) if words else set()


def sketch_pairs(spark, pairs, scale):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    return pairs_df.select(sketch("a", scale).alias("a"), sketch("b", scale).alias("b"))


def test_containment_and_jaccard_are_exact_at_scale_one(spark):
    texts = [*EDGE_CASE_TEXTS[3:], generate_text(1, 300, vocabulary=4), "a a a a a a a"]
    pairs = [(text, mutate_text(text, 1, 1) + " more") for text in texts]
    metrics_df = sketch_pairs(spark, pairs, 1).select(
        containment("a", "b"), estimate_jaccard("a", "b")
    )
    shingle_sets = [(shingles(a), shingles(b)) for a, b in pairs]
    assert metrics_df.collect() == [
        (len(a & b) / len(a), len(a & b) / len(a | b)) for a, b in shingle_sets
    ]


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    book = generate_text(1, 200_000)
    unrelated = generate_text(2, 1000)
    excerpt = " ".join(book.split()[-1000:])
    pairs = [(excerpt, book), (f"{unrelated} {excerpt}", book), (unrelated, book)]
    rows = (
        sketch_pairs(spark, pairs, 8)
        .select(containment("a", "b"), F.size("b"))
        .collect()
    )
    assert [row[0] for row in rows] == pytest.approx([1, 0.5, 0], abs=0.08)
    assert rows[0][1] == pytest.approx(200_000 / 8, rel=0.03)


def test_sketch_merge_downsample_and_hex_round_trip(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, generate_text(1, 500)])
    fine = sketch("text", 2)
    coarse = sketch("text", 8)
    other = sketch(F.lit(generate_text(2, 99)), 2)
    merged = fingerprints.merge_sketches(fine, other)
    checks_df = docs_df.select(
        fingerprints.downsample_sketch(fine, 8) == coarse,
        fingerprints.sketch_from_hex(fingerprints.sketch_to_hex(fine)) == fine,
        (F.size(merged) == F.size(fine) + F.size(other))
        & (containment(other, merged) == 1),
        estimate_jaccard(fine, fine) == 1,
    )
    assert set(checks_df.collect()) == {(True,) * 4}
    assert "Python" not in checks_df._jdf.queryExecution().executedPlan().toString()


def test_estimates_containment_against_collection_sketch(spark, as_if_huge):
    seen = generate_text(1, 800)
    unseen = generate_text(2, 800)
    reference_df = documents(spark, [seen] * 3 + [None]).withColumn(
        "sketch", sketch("text")
    )
    docs_df = table(
        spark,
        [(1, seen), (1, seen), (2, f"{seen} {unseen}"), (3, None), (None, unseen)],
    )
    docs_df = docs_df.withColumns(
        {"sketch": sketch("text"), "hash": F.lit(0), "found": F.lit(0)}
    )
    collection = fingerprints.build_collection_sketch(reference_df)
    scores = [
        row.containment
        for row in by_id(fingerprints.estimate_containment(docs_df, collection))
    ]
    assert scores == [0, 1, pytest.approx(0.5, abs=0.1), None]
    assert (
        fingerprints.estimate_containment(docs_df.limit(0), collection).collect() == []
    )

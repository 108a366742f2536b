"""Test exact block-max search and k-NN scoring of unseen texts. The insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caserelay.llm.arrays import lengths_to_offsets
from caserelay.llm.block_max import NO_EXAMPLE, BlockMaxIndex, normalize_vectors
from caserelay.llm.toxicity import drop_toxic, score_texts, train
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, generate_text, table

INSULTS = ["Blockhead!", "numbskull", "dolt,", "“nitwit”"]


def remark(seed):
    """Generate a text, injecting a few insults when the seed is a multiple of five."""
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(30, 300)).split()
    for _ in range(0 if seed % 5 else 2 + len(words) // 60):
        words[rng.randrange(len(words))] = rng.choice(INSULTS)
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    clean_labels = [(seed, int(seed % 5 == 0)) for seed in range(600)]
    edge_case_labels = [(0, 1), (0, 0), (1, None), (None, 1), (99_999, 1)]
    docs_df = documents(spark, map(remark, range(800))).withColumn(
        "toxic", F.lit("extra")
    )
    return train(
        docs_df.union(docs_df.limit(50)),
        labels(spark, clean_labels + edge_case_labels),
        examples_per_label=300,
    )


def test_block_max_search_matches_brute_force():
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 4, (2600, 80)) * (
        rng.random((2600, 80)) < 0.6 / np.arange(1, 81)
    )

    def to_sparse_vectors(matrix):
        rows, terms = np.nonzero(matrix)
        return normalize_vectors(
            terms, matrix[rows, terms], lengths_to_offsets((matrix > 0).sum(axis=1))
        )

    examples = to_sparse_vectors(weights[:1500])
    queries = to_sparse_vectors(weights[1500:])
    neighbors, cosines = BlockMaxIndex(examples, 80).search(queries, k=10)
    scores = queries.dense(np.arange(1100), 80) @ examples.dense(np.arange(1500), 80).T
    top_k = np.argsort(-scores, kind="stable")[:, :10]
    assert (
        neighbors
        == np.where(np.take_along_axis(scores, top_k, 1) > 0, top_k, NO_EXAMPLE)
    ).all()
    normalized = weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1)
    assert np.allclose(
        cosines,
        np.take_along_axis(normalized[1500:] @ normalized[:1500].T, top_k, 1),
        atol=1e-5,
    )


def test_classifies_unseen_texts_with_calibrated_scores_and_evidence(spark, model):
    rows = by_id(
        score_texts(table(spark, ((i, remark(i)) for i in range(600, 1100))), model)
    )
    assert np.mean([row.predicted == (row.doc_id % 5 == 0) for row in rows]) >= 0.99
    assert np.mean([row.score for row in rows]) == pytest.approx(0.2, abs=0.02)
    assert (~model.toxic).sum() <= 300
    for row in rows:
        cosines = [neighbor.cosine for neighbor in row.evidence]
        assert cosines == sorted(cosines, reverse=True) and len(cosines) == 15
        assert all(neighbor.doc_id < 600 for neighbor in row.evidence)
        assert all(
            neighbor.toxic == (neighbor.doc_id % 5 == 0) for neighbor in row.evidence
        )


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    long_text = "unknown " * 200_000 + " ".join(INSULTS)
    rows = by_id(score_texts(documents(spark, [*EDGE_CASE_TEXTS, long_text]), model))
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1]
    assert rows[0].evidence == [] and 0 < rows[0].score < 0.1


def test_flags_unseen_insult_variants_but_not_their_benign_prefix(spark):
    def make_text(seed):
        word = f"wind{seed}" if seed % 5 == 0 else "wind" if seed % 5 < 3 else ""
        return f"{generate_text(seed, 60)} {word}"

    docs_df = documents(spark, map(make_text, range(400)))
    labels_df = labels(spark, [(seed, int(seed % 5 == 0)) for seed in range(300)])
    model = train(docs_df, labels_df, common_terms=4)
    rows = score_texts(docs_df.filter("doc_id >= 300"), model).collect()
    assert all(row.predicted == (row.doc_id % 5 == 0) for row in rows)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, model):
    docs_df = table(
        spark, [(1, remark(1)), (1, remark(1)), (None, None), (2, remark(5))]
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(("score", "predicted", "row"), F.lit(1))
    )
    assert by_id(drop_toxic(docs_df, model)) == by_id(docs_df)[:3]
    assert drop_toxic(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize("texts", [[], [None, "some words"]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, texts):
    model = train(documents(spark, texts), labels(spark, [(0, 0), (1, 0)]))
    assert score_texts(documents(spark, ["some words"]), model).first().predicted == 0

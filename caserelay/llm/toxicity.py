"""Toxicity scoring with a distance-weighted k-nearest-neighbours classifier.

Texts are represented as TF-IDF vectors, and neighbours are found by exact cosine search (see
:mod:`block_max`). Vote weights decrease with distance. Platt scaling, fitted on leave-one-out
votes over the training examples, converts the toxic vote share into a probability.

Abuse is often a few words in a long text, so with a full vocabulary neighbours would match on
topic. Feature selection (Yang and Pedersen, 1997) therefore keeps only the discriminative terms,
plus the most frequent ones so that non-toxic texts still find non-toxic neighbours.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caserelay.llm.arrays import (
    flat_values,
    list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
)
from caserelay.llm.batches import WorkerSingleton, map_column, slices
from caserelay.llm.block_max import (
    NO_EXAMPLE,
    BlockMaxIndex,
    SparseVectors,
    normalize_vectors,
)
from caserelay.llm.sampling import bounded_sample
from caserelay.llm.words import WHITE_SPACE, Words, split_words, window_hashes
from caserelay.sources.scratch import materialize

SEPARATORS = WHITE_SPACE + string.punctuation
TYPOGRAPHIC_MARKS = "“”„‘’‚«»‹›…–—¡¿"

# Longer words also emit prefixes of these lengths as stems, so that inflected forms match.
STEM_LENGTHS = (4, 5, 6, 7)

# Suffix that distinguishes stems from words, so a harmless word never matches an insult's stem.
STEM_MARKER = "-"

# Examples with the same MinHash over shingles of this many words are treated as duplicates.
DEDUP_SHINGLE_WORDS = 5

# Added to every distance, so that the weight of an identical example is large but finite.
DISTANCE_FLOOR = 0.05

SCORE_SCHEMA = (
    "score double, predicted int, "
    "evidence array<struct<doc_id: long, cosine: double, toxic: boolean>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Vocabulary, IDF weights, examples sorted by ``doc_id``, and calibration parameters."""

    vocabulary: pa.Array
    idf: np.ndarray
    examples: SparseVectors
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    examples_per_label: int = 4096,
    discriminative_terms: int = 2048,
    common_terms: int = 128,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model to the ``text`` of documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    At most ``examples_per_label`` examples per label are sampled, then deduplicated. This and the
    two term limits bound the model size. The IDF is computed over all ``docs``.
    Null labels and ids are ignored, and a document with both labels is treated as toxic.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    )
    examples = materialize(_sample_examples(docs, valid_labels, examples_per_label))
    vocabulary = _select_terms(examples, discriminative_terms, common_terms)
    idf = _inverse_document_frequencies(docs, vocabulary)

    def compute_term_counts(texts: pa.Array) -> list[pa.Array]:
        terms, counts, offsets = count_terms(texts, vocabulary)
        return [list_column(terms, offsets), list_column(counts, offsets)]

    features = map_column(
        examples, "text", compute_term_counts, "terms array<long>, counts array<long>"
    )
    features = features.toArrow().sort_by(
        [("doc_id", "ascending"), ("family", "ascending")]
    )
    terms, offsets = flat_values(features["terms"])
    vectors = _tfidf_vectors(terms, flat_values(features["counts"])[0], offsets, idf)
    doc_ids = features["doc_id"].to_numpy()
    is_toxic = features["toxic"].to_numpy()
    model = ToxicityModel(vocabulary, idf, vectors, doc_ids, is_toxic, neighbours)
    return _calibrate(model, dict(valid_labels.groupBy("toxic").count().collect()))


def score_texts(
    docs: DataFrame, model: ToxicityModel, keep_text: bool = False
) -> DataFrame:
    """Replace ``text`` with ``score``, ``predicted`` (1 if >= 0.5) and ``evidence`` (neighbours).

    Scores depend only on the full text, so duplicate rows get the same score. Distance ties are
    broken by ``doc_id``. A null, empty or out-of-vocabulary text has no evidence and is scored as
    if all votes were non-toxic, as is every text when the model has no examples.
    Other columns pass through, including nulls, unless a result column has the same name.
    """
    index = WorkerSingleton(
        docs.sparkSession, _build_index, len(model.idf), *model.examples
    )
    model = replace(model, examples=None)

    def score_batch(texts: pa.Array) -> list:
        vectors = _tfidf_vectors(*count_terms(texts, model.vocabulary), model.idf)
        examples, cosines = index.get().search(vectors, model.neighbours)
        scores = _sigmoid(
            model.slope * _weighted_vote_share(model, examples, cosines)
            + model.intercept
        )
        found = examples != NO_EXAMPLE
        neighbour_fields = [
            model.doc_ids[examples[found]],
            cosines[found],
            model.toxic[examples[found]],
        ]
        evidence = pa.StructArray.from_arrays(
            neighbour_fields, ["doc_id", "cosine", "toxic"]
        )
        predicted = (scores >= 0.5).astype(np.int32)
        return [
            scores,
            predicted,
            list_column(evidence, lengths_to_offsets(found.sum(axis=1))),
        ]

    return map_column(docs, "text", score_batch, SCORE_SCHEMA, keep_text)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop rows that :func:`score_texts` predicts to be toxic, preserving all columns."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    return score_texts(packed, model).filter(F.col("predicted") == 0).select("row.*")


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    """Return per-text term frequencies in CSR form: vocabulary indices, counts and row offsets."""
    words = split_words(texts, SEPARATORS)
    return _count_terms(words, _extract_terms(words), vocabulary)


def _extract_terms(words: Words) -> list[pa.Array]:
    """Return each distinct word in lowercase and its stems (null where the word is too short)."""
    lowercase = pc.utf8_lower(
        pc.utf8_trim(words.distinct.view(pa.string()), TYPOGRAPHIC_MARKS)
    )
    terms = [lowercase]
    lengths = pc.utf8_length(lowercase)
    for stem_length in STEM_LENGTHS:
        longer_words = pc.if_else(pc.greater(lengths, stem_length), lowercase, None)
        stems = pc.utf8_slice_codeunits(longer_words, 0, stem_length)
        terms.append(pc.binary_join_element_wise(stems, STEM_MARKER, ""))
    return terms


def _count_terms(words: Words, terms: list[pa.Array], vocabulary: pa.Array) -> tuple:
    row_bits = offsets_to_row_indices(words.offsets) << 32
    keys = []
    for variants in terms:
        term_ids = (
            pc.index_in(variants, value_set=vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        keys.append((row_bits | term_ids)[term_ids >= 0])
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    offsets = (keys[run_starts] >> 32).searchsorted(np.arange(len(words.offsets)))
    return keys[run_starts] & 0xFFFFFFFF, np.diff(run_starts, append=len(keys)), offsets


def _tfidf_vectors(
    terms: np.ndarray, counts: np.ndarray, offsets: np.ndarray, idf: np.ndarray
) -> SparseVectors:
    return normalize_vectors(terms, (1 + np.log(counts)) * idf[terms], offsets)


def _build_index(n_terms: int, *examples: np.ndarray) -> BlockMaxIndex:
    return BlockMaxIndex(SparseVectors(*examples), n_terms)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, examples_per_label: int
) -> DataFrame:
    """Sample examples for each label, keeping one per near-duplicate group (``family``)."""

    def compute_minhash(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, SEPARATORS)
        hashes_per_text = np.split(words.hashes(), words.offsets[1:-1])
        shingles = (
            window_hashes(hashes, min(DEDUP_SHINGLE_WORDS, len(hashes)))
            for hashes in hashes_per_text
        )
        return [
            np.array(
                [hashes.view(np.int64).min(initial=2**63 - 1) for hashes in shingles]
            )
        ]

    toxic_sample, non_toxic_sample = (
        bounded_sample(
            labels.filter(F.col("toxic") == label), "doc_id", examples_per_label
        )
        for label in (True, False)
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sampled_docs = texts.join(
        F.broadcast(toxic_sample.union(non_toxic_sample)), "doc_id"
    )
    sampled_docs = sampled_docs.groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text")
    )
    first_doc = F.min(F.struct("doc_id", "text")).alias("first")
    hashed_docs = map_column(
        sampled_docs, "text", compute_minhash, "family long", keep_source=True
    )
    return (
        hashed_docs.groupBy("family", "toxic")
        .agg(first_doc)
        .select("first.*", "family", "toxic")
    )


def _select_terms(
    examples: DataFrame, discriminative_terms: int, common_terms: int
) -> pa.Array:
    """Select the top terms with significant information gain, plus the most frequent terms."""

    def extract_distinct_terms(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, SEPARATORS)
        terms = _extract_terms(words)
        vocabulary = pa.concat_arrays(terms).drop_null().unique()
        term_ids, _, offsets = _count_terms(words, terms, vocabulary)
        return [list_column(vocabulary.take(term_ids), offsets)]

    count_exprs = F.count_if("toxic").alias("toxic"), F.count("*").alias("all")
    doc_terms = map_column(
        examples, "text", extract_distinct_terms, "terms array<string>"
    )
    term_counts = (
        doc_terms.select(F.explode("terms").alias("term"), "toxic")
        .groupBy("term")
        .agg(*count_exprs)
    )
    term_counts = materialize(term_counts)
    n_toxic, n_total = map(F.lit, examples.agg(*count_exprs).first())
    with_term = _log_likelihood(F.col("toxic"), F.col("all"))
    without_term = _log_likelihood(n_toxic - F.col("toxic"), n_total - F.col("all"))
    gain = with_term + without_term - _log_likelihood(n_toxic, n_total)
    # Among n terms independent of the label, hardly any reach a gain of log(n) by chance.
    significant_terms = term_counts.filter(gain > math.log(term_counts.count() + 1))
    selected_terms = significant_terms.orderBy(gain.desc(), "term").limit(
        discriminative_terms
    )
    selected_terms = selected_terms.union(
        term_counts.orderBy(F.desc("all"), "term").limit(common_terms)
    )
    return pa.array(sorted({row.term for row in selected_terms.collect()}), pa.string())


def _log_likelihood(n_toxic: Column, n_total: Column) -> Column:
    """Compute the Bernoulli log-likelihood of the labels at their observed toxic rate."""
    parts = (
        F.when(n > 0, n * F.log(n / n_total)).otherwise(0)
        for n in (n_toxic, n_total - n_toxic)
    )
    return next(parts) + next(parts)


def _inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    # Track the total document count as an extra term present in every document.
    total_index = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(total_index + 1, np.int64)
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in slices(batch["text"])
        ):
            doc_freqs += np.bincount(
                count_terms(texts, vocabulary)[0], minlength=len(doc_freqs)
            )
            doc_freqs[total_index] += len(texts)
        yield pa.record_batch({"term": np.arange(len(doc_freqs)), "holders": doc_freqs})

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    doc_freqs = np.zeros(total_index + 1)
    for term, count in partial_counts.groupBy("term").sum("holders").collect():
        doc_freqs[term] = count
    return np.log((doc_freqs[total_index] + 2) / (doc_freqs[:total_index] + 1))


def _weighted_vote_share(
    model: ToxicityModel, examples: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Compute each row's toxic vote share, giving closer neighbours more weight."""
    weights = np.square(cosines / (1 - cosines + DISTANCE_FLOOR))
    is_toxic = np.append(model.toxic, False)[examples]
    return (weights * is_toxic).sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-30)


def _calibrate(model: ToxicityModel, label_counts: dict[bool, int]) -> ToxicityModel:
    """Fit Platt scaling on leave-one-out votes, reweighted to the true class distribution."""
    examples, cosines = _build_index(len(model.idf), *model.examples).search(
        model.examples, model.neighbours + 1
    )
    neighbour_mask = examples != np.arange(len(examples))[:, None]
    neighbour_mask[neighbour_mask.all(axis=1), -1] = False
    # Add a synthetic non-toxic example with no votes, so a model without examples scores below 0.5.
    votes = np.append(
        _weighted_vote_share(model, examples, cosines * neighbour_mask), 0
    )
    is_toxic = np.append(model.toxic, False)
    n_toxic = is_toxic.sum()
    n_non_toxic = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    sample_weights = np.where(
        is_toxic,
        label_counts.get(True, 1) / max(n_toxic, 1),
        label_counts.get(False, 1) / n_non_toxic,
    )

    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(features @ coefficients)
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, features.T @ (sample_weights * (targets - probs))
        )
    return replace(
        model, slope=float(coefficients[0]), intercept=float(coefficients[1])
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))

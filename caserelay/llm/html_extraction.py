"""Main-text extraction from HTML by finding the maximum-scoring token span.

Based on "Extracting Article Text from the Web with Maximum Subsequence Segmentation" (Pasternack
and Roth, 2009). Labelled pages give the probability that each token kind is part of the main text.
A word scores that probability (positive) and a tag scores its logarithm (negative). A single
linear scan then finds the contiguous span with the highest total.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caserelay.llm.batches import map_column
from caserelay.llm.html_tokens import (
    FURNITURE_TAG,
    INLINE_TAGS,
    LINK_WORD,
    OUTER_WORD,
    TABLE_TAGS,
    TEXT_BLOCK_TAGS,
    WORD,
    Token,
    tokenize,
)
from caserelay.llm.sampling import bounded_sample

# Prior probability that each token kind is part of the main text, weighted as PRIOR_PSEUDOCOUNT
# observed tokens. Unlisted tags are treated as containers and use the prior for div.
PRIORS = {
    **dict.fromkeys(INLINE_TAGS, 0.9),
    **dict.fromkeys(TEXT_BLOCK_TAGS, 0.8),
    **dict.fromkeys([*TABLE_TAGS, "a", FURNITURE_TAG], 0.3),
    WORD: 0.9,
    LINK_WORD: 0.1,
    OUTER_WORD: 0.08,  # about sixty of these offset the penalty of one container tag
    "div": 0.01,
}
PRIOR_IN_ARTICLE = {True: 0.95, False: 0.02}
PRIOR_PSEUDOCOUNT = 10

# Probability floor for body-text tags, as a fraction of their prior. Prevents a tag that happens
# to be absent from the labelled articles from splitting other articles.
MIN_PRIOR_FRACTION = 0.25

Feature = tuple[str, bool | None]


@dataclass(frozen=True)
class TokenWeights:
    """The probability that each token kind is part of the main text.

    Probabilities are learned separately for tokens inside article markup, outside it, and overall.
    Pages without article markup use the overall probability.
    """

    chances: dict[Feature, float] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        """Return the token's contribution to a span's score."""
        feature = _token_feature(token)
        probability = self.chances.get(feature) or _feature_prior(feature)
        return (
            math.log(probability) if token.text is None else probability * token.count
        )


def label_pages_from_markup(pages: DataFrame, max_pages: int = 2000) -> DataFrame:
    """Label each page's ``html`` with the ``text`` of its article or main element.

    Samples at most ``max_pages`` pages and drops those without article markup.
    """

    def extract_article_text(html: pa.Array) -> list[pa.Array]:
        articles = (
            [t for t in tokenize(page) if t.in_article] for page in html.to_pylist()
        )
        texts = [
            "\n".join(text for _, _, text in _blocks(tokens)) for tokens in articles
        ]
        return [pa.array(texts, pa.string())]

    sample = bounded_sample(pages.select("page_id", "html"), "page_id", max_pages)
    repartitioned = sample.repartition(
        pages.sparkSession.sparkContext.defaultParallelism
    )
    return map_column(
        repartitioned, "html", extract_article_text, "text string", True
    ).filter("text != ''")


def learn_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Learn token weights from ``html`` and its main ``text`` (one block per line).

    Empty input falls back to the priors.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_counts = Counter()
        content_counts = Counter()
        for page in (page for batch in batches for page in batch.to_pylist()):
            tokens, lines = tokenize(page["html"]), set(
                (page["text"] or "").split("\n")
            )
            matches = [
                (start, end) for start, end, text in _blocks(tokens) if text in lines
            ]
            content_span = range(matches[0][0], matches[-1][1]) if matches else range(0)
            for index, token in enumerate(tokens):
                for feature in {
                    _token_feature(token),
                    (_token_feature(token)[0], None),
                }:
                    total_counts[feature] += token.count
                    content_counts[feature] += token.count * (index in content_span)
        yield pa.record_batch(
            {
                "kind": pa.array([kind for kind, _ in total_counts], pa.string()),
                "in_article": pa.array(
                    [in_article for _, in_article in total_counts], pa.bool_()
                ),
                "seen": pa.array(list(total_counts.values()), pa.int64()),
                "inside": pa.array(
                    [content_counts[feature] for feature in total_counts], pa.int64()
                ),
            }
        )

    counts = labelled_pages.select("html", "text").mapInArrow(
        count_tokens, "kind string, in_article boolean, seen long, inside long"
    )
    probabilities = {}
    for *feature, total_count, content_count in (
        counts.groupBy("kind", "in_article").sum().collect()
    ):
        prior = _feature_prior(tuple(feature))
        probability = (content_count + PRIOR_PSEUDOCOUNT * prior) / (
            total_count + PRIOR_PSEUDOCOUNT
        )
        min_fraction = (
            0 if feature[0] == "div" or feature[1] is not None else MIN_PRIOR_FRACTION
        )
        probabilities[tuple(feature)] = max(probability, min_fraction * prior)
    return TokenWeights(probabilities)


def extract_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Replace ``html`` with its main ``text`` and that text's length, ``n_chars``.

    Returns one row per input row, including duplicates. Null, empty and boilerplate-only pages
    produce empty text, and pages are never truncated. Ties between spans go to the earliest.
    Other columns pass through, nulls included, unless an output column has the same name.
    """

    def extract_batch(html: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [extract_main_text(page, weights) for page in html.to_pylist()],
                pa.string(),
            )
        ]

    texts = map_column(pages.drop("n_chars"), "html", extract_batch, "text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text(html: str | None, weights: TokenWeights) -> str:
    """Return the blocks overlapping the best span, one per line, with whitespace normalized."""
    tokens = tokenize(html)
    best_span = find_max_subarray([weights.score(token) for token in tokens])
    blocks = _blocks(tokens)
    return "\n".join(
        text
        for start, end, text in blocks
        if start < best_span.stop and best_span.start < end
    )


def find_max_subarray(scores: Sequence[float]) -> range:
    """Return the index range with the largest positive sum, using Kadane's algorithm."""
    best_span = range(0)
    best_total = 0.0
    start = 0
    total = 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best_total:
            best_span = range(start, index + 1)
            best_total = total
    return best_span


def _blocks(tokens: list[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield the start token index, exclusive end index and text of each non-empty block."""
    text_indices: list[int] = []
    for index, token in enumerate([*tokens, Token("p")]):
        if token.text is not None:
            text_indices.append(index)
        elif text_indices and token.ends_block():
            if words := "".join(tokens[i].text for i in text_indices).split():
                yield text_indices[0], text_indices[-1] + 1, " ".join(words)
            text_indices = []


def _token_feature(token: Token) -> Feature:
    return token.kind if token.kind in PRIORS else "div", token.in_article


def _feature_prior(feature: Feature) -> float:
    kind, in_article = feature
    return PRIORS[kind] if in_article is None else PRIOR_IN_ARTICLE[in_article]

"""Threshold-scaled document sketches (FracMinHash), in built-in functions alone.

A sketch holds every shingle hash in the lowest ``1 / scale`` of the hash range. Unlike a sketch
of fixed size it grows with its text, so a shingle is in the sketch of either every text that has
it or none. Sketches therefore merge by union, and the share of one that lies in another estimates
containment however unequal the two texts are (Irber et al., 2022).

Shingles run over the edges of a text, so that a short text has several too. A null or empty text
has an empty sketch, and by chance so may a text of a few words. Texts of any length are read
whole. A sketch depends on nothing but its text, so other columns and repeated rows do not matter.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caserelay.operators.skew import lookup_join

MAX_HASH = (1 << 63) - 1
HEX_DIGITS = 16


def sketch(text: Column | str, scale: int = 8, shingle_words: int = 5) -> Column:
    """The sorted, distinct hashes of about one in ``scale`` of a text's word shingles."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")

    def shingle_hashes(hashes: Column) -> Column:
        def from_word(first: Column) -> Column:
            parts = (F.get(hashes, first + step) for step in range(shingle_words))
            return F.shiftrightunsigned(F.xxhash64(F.least(first, F.lit(0)), *parts), 1)

        firsts = F.sequence(F.lit(1 - shingle_words), F.size(hashes) - 1)
        return F.when(F.size(hashes) > 0, F.transform(firsts, from_word)).otherwise(
            hashes
        )

    hashes = _evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), shingle_hashes
    )
    return F.sort_array(F.array_distinct(downsample_sketch(hashes, scale)))


def downsample_sketch(hashes: Column | str, scale: int) -> Column:
    """A sketch thinned to a larger ``scale``, exactly as if it had been made with that one."""
    if scale < 1:
        raise ValueError("the scale must be at least 1")
    return F.filter(hashes, lambda value: value <= MAX_HASH // scale)


def merge_sketches(first: Column | str, second: Column | str) -> Column:
    """The sketch of the shingles of both."""
    return F.sort_array(F.array_union(first, second))


def containment(part: Column | str, whole: Column | str) -> Column:
    """The estimated share of one text's shingles that the other has. Null for an empty ``part``."""
    return F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))


def estimate_jaccard(first: Column | str, second: Column | str) -> Column:
    """The estimated Jaccard similarity. Equal sketches give 1, even empty ones."""
    shared = F.array_intersect(first, second)
    either = F.array_union(first, second)
    return F.coalesce(F.try_divide(F.size(shared), F.size(either)), F.lit(1.0))


def sketch_to_hex(hashes: Column | str) -> Column:
    """A sketch as one string, with sixteen hexadecimal digits for each hash."""
    return F.array_join(
        F.transform(hashes, lambda h: F.lpad(F.hex(h), HEX_DIGITS, "0")), ""
    )


def sketch_from_hex(fingerprint: Column | str) -> Column:
    """The sketch that :func:`to_text` wrote."""
    digits = F.regexp_extract_all(fingerprint, F.lit(f".{{{HEX_DIGITS}}}"), 0)
    return F.transform(digits, lambda value: F.conv(value, 16, 10).cast("long"))


def build_collection_sketch(sketches: DataFrame) -> DataFrame:
    """All the rows' ``sketch`` merged into one, which has a row per ``hash`` and any size."""
    return sketches.select(F.explode("sketch").alias("hash")).distinct()


def estimate_containment(sketches: DataFrame, collection: DataFrame) -> DataFrame:
    """Per ``doc_id``, the ``containment`` of its ``sketch`` in a :func:`collection_sketch`.

    It is null for an empty sketch. Rows that share a ``doc_id``, even a null one, are pooled.
    """
    hashes = sketches.select("doc_id", F.explode_outer("sketch").alias("hash"))
    matched = lookup_join(
        hashes, collection.select("hash", F.lit(True).alias("found")), ["hash"]
    )
    share = F.try_divide(F.count("found"), F.count("hash"))
    return matched.groupBy("doc_id").agg(share.alias("containment"))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Bind a value to a lambda variable; named inside a lambda, it is computed for each element."""
    return F.transform(F.array(value), use)[0]

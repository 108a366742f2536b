"""Queries that run each operator on the tables in a data directory, with production settings.

Large outputs, such as token ids or text, are reported as digests. These are sufficient to compare
results between runs or against another tool.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.llm.html_extraction import (
    extract_text,
    learn_weights,
    label_pages_from_markup,
)
from caserelay.llm.jaccard_join import jaccard_join
from caserelay.llm.nearest_neighbours import build_index, search_index
from caserelay.llm.packing import pack_documents
from caserelay.llm.sentence_pieces import round_trip
from caserelay.llm.substring_dedup import remove_duplicate_substrings
from caserelay.llm.token_store import read_tokens, write_tokens
from caserelay.llm.tokenizing import tokenizer_file
from caserelay.llm.toxicity import ToxicityModel, score_texts, train
from caserelay.llm.web_archive import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    archive_pages,
    header_field,
    restore_records,
)
from caserelay.plans import SNAPSHOT_TIME
from caserelay.sources.scratch import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard threshold 0.9 on 3-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    model_path = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(docs, model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def stored_token_digests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to ``work_dir``, read them back and return their digests."""
    output_dir = work_dir or new_work_dir(spark)
    tokenizer_path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    write_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_path, end_id=0
    )
    return read_tokens(spark, output_dir).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 35-word passages; return word counts and a digest of each remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return remove_duplicate_substrings(docs, window=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights learned from pages with article markup."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, learn_weights(label_pages_from_markup(pages)))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens, returning one row per piece."""
    return pack_documents(
        docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in the training sequences."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "tier", "step_id", "device"),
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Archive all pages as WARC records in ``work_dir`` and summarize the restored records."""
    output_dir = work_dir or new_work_dir(spark)
    archive_pages(read_table(spark, data_dir, "pages"), output_dir, now)
    record = F.col("record")
    return restore_records(spark, output_dir).select(
        header_field(record, PAGE_ID).cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        header_field(record, "WARC-Type").alias("record_type"),
        header_field(record, REFERS_TO_PAGE_ID).cast("long").alias("refers_to"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the labelled examples that contributed to it."""
    docs = read_table(spark, data_dir, "documents")
    texts = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return score_texts(texts, toxicity_model(spark, data_dir))

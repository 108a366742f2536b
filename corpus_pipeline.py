"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns. ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.llm.jaccard_join import drop_near_duplicates
from caserelay.llm.queries import pack_for_training, read_table, toxicity_model
from caserelay.llm.substring_dedup import remove_duplicate_substrings
from caserelay.llm.toxicity import drop_toxic
from caserelay.sources.scratch import materialize


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic based on the labelled examples in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    Null and empty texts are kept. Rows are deduplicated by id, and null ids are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 35 or more words and update ``n_chars``.

    Every row is kept, even if all of its text is removed. Rows with no removals are unchanged.
    """
    metadata = F.struct("*").dropFields("text").alias("row")
    deduped_df = remove_duplicate_substrings(
        docs.select(metadata, "doc_id", "text"), window=35
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return deduped_df.select(*(row[name].alias(name) for name in docs.columns))


def packed_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk, with token ids and sequence position.

    A null or empty text produces only the EOS token.
    """
    return pack_for_training(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("jaccard_join", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("packing", packed_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediates as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "  Two\twords \n",
    "It's 3.14, isn't it?  We'll see,,. 'tis so.'s",
    "line\n\n\nfeeds \n and   spaces\r\nend ",
    "no\u00a0break \u00a0 em\u2003 space\u3000 next\u0085 line\u2028 \x1c \x00 \x7f x",
    "été à ß, İSTANBUL ΟΔΟΣ ΟΔΟΣ. e\u0301 \u0301a a\u0301. \ufb01n \ufffd \ufeff",
    "ไฟฟ้าดับ 停电了 🙂🙃 𝔘𝔫𝔦 \U0010ffff",
    "\u2581marks \u2581\u2581 in\u2581 text",
    "<|endoftext|> a<|endoftext|>, <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "a" * 300 + " " * 100 + "ab" * 200,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, delete or insert words in ``text``."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"x{rng.randrange(30)}"
        ] * rng.randrange(2)
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts))


def by_id(result: DataFrame, key: str = "doc_id") -> list:
    """Collect all rows, sorted by ``key`` with nulls first."""
    return sorted(result.collect(), key=lambda row: (row[key] is not None, row[key]))

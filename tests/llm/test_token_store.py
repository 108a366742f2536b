"""Test writing token ids to dictionary-compressed shards and reading them back."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caserelay.llm.token_store import DICTIONARY_FILE, read_tokens, write_tokens
from caserelay.llm.tokenizing import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.settings import applied


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("byte_bpe_50k.json")


def stored(spark, store_dir, predicate=None):
    rows = read_tokens(spark, store_dir, predicate).collect()
    return sorted(
        (row.start, row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )


def test_tokens_round_trip_in_doc_id_order_across_shards(spark, tokenizer, work_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *(generate_text(seed, 60) for seed in range(1, 900)),
    ]
    with applied(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_tokens(
            documents(spark, texts).repartition(5), work_dir, tokenizer, end_id=0
        )
    reference = Tokenizer.from_file(str(tokenizer))
    ids = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    expected = list(zip(accumulate(map(len, ids), initial=0), range(len(ids)), ids))
    assert len(list(Path(work_dir, "shards").iterdir())) == 8
    assert stored(spark, work_dir) == expected
    assert stored(spark, work_dir, F.col("doc_id") % 100 < 2) == [
        row for row in expected if row[1] % 100 < 2
    ]

    short_docs_df = spark.read.parquet(f"{work_dir}/index").filter("doc_id >= 100")
    without_dictionary = (
        zstandard.compress(np.array(row, "<u2").tobytes()) for row in ids[100:]
    )
    assert short_docs_df.agg(F.sum("size")).first()[0] < 0.95 * sum(
        map(len, without_dictionary)
    )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_32_bit_ids(
    spark, tokenizer, work_dir
):
    docs_df = table(spark, [(5, "b"), (5, "a"), (5, "a"), (None, "c"), (-1, None)])
    docs_df = docs_df.withColumns({"start": F.lit(9), "ids": F.lit(9)})
    write_tokens(docs_df, work_dir, tokenizer, end_id=70_000)
    assert stored(spark, work_dir) == [
        (0, None, [66, 70_000]),
        (2, -1, [70_000]),
        (3, 5, [64, 70_000]),
        (5, 5, [64, 70_000]),
        (7, 5, [65, 70_000]),
    ]


def test_empty_input_creates_empty_store_that_rejects_overwrite(
    spark, tokenizer, work_dir
):
    write_tokens(documents(spark, []), work_dir, tokenizer, end_id=0)
    assert stored(spark, work_dir) == []
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, ["a"]), work_dir, tokenizer, end_id=0)


@pytest.mark.parametrize("victim", [DICTIONARY_FILE, "shards/0000000.bin"])
def test_detects_corrupted_file(spark, tokenizer, work_dir, victim):
    write_tokens(
        documents(spark, [generate_text(1, 50)]), work_dir, tokenizer, end_id=0
    )
    # Simulate corruption by flipping one bit of the last byte.
    content = bytearray(Path(work_dir, victim).read_bytes())
    content[-1] ^= 1
    Path(work_dir, victim).write_bytes(content)
    with pytest.raises(PythonException, match="dictionary|checksum"):
        stored(spark, work_dir)

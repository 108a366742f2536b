"""Test word splitting, hashing, batching and key counting across blocks."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caserelay.llm.batches import BATCH_BYTES, map_column, slices
from caserelay.llm.blocks import (
    LEVELS_PER_DOUBLING,
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    KeyCounter,
    group_round_robin,
    assign_blocks,
)
from caserelay.llm.sampling import bounded_sample
from caserelay.llm.words import split_words, window_hashes
from tests.llm.corpus import documents, generate_text, table


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab é\n\t\x0b\u00a0\x00")))
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    decoded_words = [
        word.decode() for word in words.distinct.take(words.codes).to_pylist()
    ]
    actual = [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [re.findall("[^ \t-\r]+", text or "") for text in texts]


def test_window_hashes_match_only_for_identical_windows():
    text = generate_text(1, 3000, vocabulary=3)
    for width in (1, 2, 3, 7, 12):
        hashes = window_hashes(split_words(pa.array([text])).hashes(), width).tolist()
        windows = list(zip(*(text.split()[offset:] for offset in range(width))))
        assert (
            len(set(hashes))
            == len(set(windows))
            == len(set(zip(hashes, windows, strict=True)))
        )


def test_splits_batch_by_byte_size():
    texts = pa.array(["x" * (BATCH_BYTES // 2)] * 5 + [None])
    assert list(slices(texts)) == [slice(0, 2), slice(2, 4), slice(4, 6)]
    assert list(slices(texts[:0])) == []


def test_map_column_preserves_other_columns_regardless_of_name(spark):
    df = spark.sql(
        "SELECT 'a' AS text, 1 AS `a.b`, 2 AS `x``y`, 3 AS source, 4 AS Size"
    )
    result_df = map_column(df, "text", lambda texts: [texts], "size string")
    assert result_df.first().asDict() == {"a.b": 1, "x`y": 2, "source": 3, "size": "a"}
    single_column_df = map_column(
        df.select("text"), "text", lambda texts: [texts], "size string"
    )
    assert single_column_df.first().asDict() == {"size": "a"}


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, n), "id", 40).collect() for n in (1, 7)
    ]
    assert len(samples[0]) == 40
    assert samples[0] == samples[1]
    assert bounded_sample(spark.range(30), "id", 40).count() == 30


def test_duplicate_rows_do_not_skew_block_sizes(spark):
    rows = [(seed, generate_text(seed, 20)) for seed in range(1000)]
    rows += [(7, generate_text(7, 20))] * 1000 + [(None, None)] * 1000
    docs_df = table(spark, rows).withColumn(
        "tags", F.create_map(F.lit("kind"), F.lit("extra"))
    )

    def collect_assignments(df):
        blocks = assign_blocks(df, block_bytes=40_000).grouped
        columns = ["block", "doc_id", "text"]
        schema = "block int, doc_id long, text string"
        return blocks.applyInArrow(
            lambda block: block.select(columns), schema
        ).collect()

    assignments = collect_assignments(docs_df)
    assert Counter(row[1:] for row in assignments) == Counter(rows)
    block_sizes = Counter(row.block for row in assignments)
    assert max(block_sizes.values()) < 1.5 * len(rows) / len(block_sizes)
    assert Counter(collect_assignments(docs_df.repartition(7))) == Counter(assignments)


@pytest.mark.parametrize("max_fan_out", [MAX_FAN_OUT, 3, 2])
def test_key_counter_returns_global_frequencies_to_each_block(spark, max_fan_out):
    texts = [generate_text(seed, 200) for seed in range(40)]
    blocks = assign_blocks(documents(spark, texts), block_bytes=5000)
    counter = KeyCounter(blocks.count, key_bytes=8, max_fan_out=max_fan_out)

    def build_requests(block):
        return counter.ask(block, split_words(block["text"]).hashes())

    def get_word_levels(block, responses):
        words = split_words(block["text"])
        levels = counter.levels(responses, words.hashes()).astype(np.int32)
        return pa.table({"word": words.distinct.take(words.codes), "level": levels})

    responses = group_round_robin(
        counter.answer(blocks.grouped.applyInArrow(build_requests, REQUEST_SCHEMA))
    )
    levels_df = blocks.grouped.cogroup(responses).applyInArrow(
        get_word_levels, "word binary, level int"
    )
    counts = Counter(" ".join(texts).split())
    assert blocks.count > 5
    assert set(levels_df.select(F.col("word").cast("string"), "level").collect()) == {
        (word, np.ceil(LEVELS_PER_DOUBLING * np.log2(count)))
        for word, count in counts.items()
    }


@pytest.mark.parametrize("blocks", [1, MAX_FAN_OUT, MAX_FAN_OUT + 1, 25_000_000, 10**9])
def test_request_fan_out_is_bounded_for_any_block_count(blocks):
    keys = np.random.default_rng(1).integers(2**64, size=200_000, dtype=np.uint64)
    requests = KeyCounter(blocks, key_bytes=4).ask(
        pa.table({"block": [blocks - 1]}), keys
    )
    assert len(requests) == len(requests["bucket"].unique()) <= MAX_FAN_OUT
    assert sum(map(len, requests["counts"].to_pylist())) == 2 * len(keys)

"""Tests for tiered packing: each token is placed once, sequences are full, steps are balanced."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caserelay.llm.packing import assemble_sequences, pack_documents, place
from caserelay.llm.tokenizing import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, generate_text, table


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("word_bpe_49k.json")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 200), max_size=80),
    st.sampled_from([[64], [8, 64], [16, 32, 64]]),
)
def test_at_most_one_sequence_is_partially_filled(lengths, tiers):
    placements = list(place(lengths, tiers, devices=2))
    doc_tokens = Counter()
    sequence_tokens = Counter()
    for chunk in sorted(placements, key=lambda chunk: chunk.start):
        assert chunk.start == doc_tokens[chunk.doc]
        doc_tokens[chunk.doc] += chunk.length
    for chunk in placements:
        assert chunk.offset == sequence_tokens[chunk.sequence, chunk.tier]
        sequence_tokens[chunk.sequence, chunk.tier] += chunk.length
    assert [doc_tokens[doc] for doc in range(len(lengths))] == lengths
    assert all(size <= tier for (_, tier), size in sequence_tokens.items())
    assert [tier for (_, tier), size in sequence_tokens.items() if size < tier] in (
        [],
        [64],
    )


def test_splits_few_documents_and_balances_load_across_devices():
    rng = random.Random(1)
    lengths = [min(4096, 1 + int(rng.lognormvariate(6.3, 1))) for _ in range(3000)]
    placements = list(place(lengths, [512, 1024, 2048, 4096], devices=4))
    tiers = defaultdict(set)
    tokens = Counter()
    cost = defaultdict(Counter)
    for chunk in placements:
        tiers[chunk.step].add(chunk.tier)
        tokens[chunk.step, chunk.device] += chunk.length
        cost[chunk.step][chunk.device] += chunk.length**2
    num_splits = len(placements) - len(lengths)
    assert num_splits < len({chunk.sequence for chunk in placements}) / 3
    assert set(map(tuple, tiers.values())) == {(512,), (1024,), (2048,), (4096,)}
    assert len({step for (step, _), count in tokens.items() if count != 4096}) <= 2
    synchronized_cost = sum(4 * max(step.values()) for step in cost.values())
    assert synchronized_cost < 1.05 * sum(step.total() for step in cost.values())


def test_documents_round_trip_through_chunks_and_sequences(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, seed * 7 % 500) for seed in range(1, 150)),
    ]
    docs_df = documents(spark, texts)
    packed_df = pack_documents(docs_df, tokenizer, end_id=2, pool_bytes=100_000)
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=9).collect()
    }

    reconstructed = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        sequence = sequences[chunk.sequence_id]
        assert chunk.offset in sequence.starts
        assert sequence.ids[4 * chunk.offset :][: 4 * chunk.length] == chunk.ids
        reconstructed[chunk.doc_id, chunk.doc_tokens] += np.frombuffer(
            chunk.ids, "<u4"
        ).tolist()
    hf_tokenizer = Tokenizer.from_file(str(tokenizer))
    expected = (
        [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    )
    assert reconstructed == {
        (doc_id, len(ids)): ids for doc_id, ids in enumerate(expected)
    }
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :]
        assert padding.tolist() == [9] * (row.tier - row.n_tokens)

    repacked_df = pack_documents(
        docs_df.repartition(7), tokenizer, end_id=2, pool_bytes=100_000
    )
    assert sorted(repacked_df.collect()) == sorted(chunks)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, tokenizer):
    docs_df = table(spark, [(1, "a"), (1, "a"), (None, None)])
    docs_df = docs_df.withColumns({"block": F.lit("extra"), "offset": F.lit("extra")})
    chunks = by_id(pack_documents(docs_df, tokenizer, end_id=2))
    assert [(chunk.doc_id, chunk.length) for chunk in chunks] == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    assert sorted(chunk.offset for chunk in chunks) == [0, 2, 4]
    assert pack_documents(documents(spark, []), tokenizer, end_id=2).collect() == []


def test_rejects_tiers_that_do_not_divide_largest_tier(spark, tokenizer):
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), tokenizer, end_id=2, tiers=(300, 1024))

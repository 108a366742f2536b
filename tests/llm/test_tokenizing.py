"""Test per-word encoding against reference tokenizers run on full texts."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from caserelay.llm import merging
from caserelay.llm.sentence_pieces import SentencePieceCodec, decode, encode, round_trip
from caserelay.llm.tokenizing import (
    ID_LIST_TYPE,
    TextEncoder,
    WordCache,
    tokenizer_file,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, generate_text, table

fragments = st.sampled_from(
    [*"".join(EDGE_CASE_TEXTS[1:-1]), "the", "ing", "  ", "<|endoftext|>", "'s"]
)
texts = st.lists(
    st.none() | st.text() | st.lists(fragments, max_size=60).map("".join), max_size=8
)
LONG_TEXTS = [
    generate_text(1, 50_000),
    "na" * 50_000,
    " " * 5000,
    "".join(generate_text(2, 9000).split()),
]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.mark.parametrize(
    ("name", "prefix_space"),
    [
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
def test_cached_word_encoding_matches_full_text_encoding(name, prefix_space):
    config = json.loads(tokenizer_file(name).read_text())
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = TextEncoder(json.dumps(config))
    reference = Tokenizer.from_str(json.dumps(config))

    def assert_matches_reference(batch):
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        actual = encoder.encode(pa.array(batch, pa.string()), end_id=7)
        assert actual.to_pylist() == [[*ids, 7] for ids in expected]

    assert_matches_reference([*EDGE_CASE_TEXTS, *LONG_TEXTS])
    settings(deadline=None, database=None)(given(texts)(assert_matches_reference))()


def test_full_cache_evicts_unused_words():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.append(sorted(words.to_pylist()))
        return pa.array([[len(word)] for word in words.to_pylist()], ID_LIST_TYPE)

    cache = WordCache(encode_as_lengths, max_bytes=10)
    for text, expected in [("a bb ", [2, 3]), ("bb ccc ", [3, 4]), ("a ccc ", [2, 4])]:
        assert (
            cache.encode(pa.array([text]), lambda data: data[:-1] == 32)[0].as_py()
            == expected
        )
    assert cache_misses == [["a ", "bb "], ["ccc "], ["a "]]


def test_bpe_merging_matches_reference_tokenizer(model):
    codec = SentencePieceCodec(model.read_bytes())
    reference = SentencePieceProcessor(str(model))

    def assert_matches_reference(batch):
        expected = [reference.encode(text or "", add_eos=True) for text in batch]
        ids = codec.encode(pa.array(batch, pa.string()), check=False)
        assert ids.to_pylist() == expected
        assert codec.decode(ids).to_pylist() == [
            reference.decode(row) for row in expected
        ]

    assert_matches_reference(
        [*EDGE_CASE_TEXTS, *LONG_TEXTS, *(" " * n + "x" * n for n in range(80))]
    )
    settings(deadline=None, database=None)(given(texts)(assert_matches_reference))()


def test_encode_raises_when_batch_differs_from_reference(model, monkeypatch):
    monkeypatch.setattr(
        merging.BpeMerger, "_merge_together", lambda self, symbols: symbols
    )
    with pytest.raises(ValueError, match="BPE"):
        SentencePieceCodec(model.read_bytes()).encode(pa.array(["nothing is merged"]))


def test_encodes_and_decodes_dataframes(spark, model):
    reference = SentencePieceProcessor(str(model))
    encoded_df = encode(documents(spark, EDGE_CASE_TEXTS), model)
    expected = [reference.encode(text or "", add_eos=True) for text in EDGE_CASE_TEXTS]
    assert [row.ids for row in by_id(encoded_df)] == expected
    assert [row.text for row in by_id(decode(encoded_df, model))] == reference.decode(
        expected
    )
    assert (
        decode(spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS ids"), model).first().text
        == ""
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, model):
    docs_df = table(spark, [(1, "a"), (1, "a"), (None, None)])
    result_df = round_trip(
        docs_df.withColumns({"ids": F.lit("old"), "source": F.lit(5)}), model
    )
    assert result_df.columns == ["doc_id", "source", "ids", "decoded"]
    assert by_id(result_df) == [
        (None, 5, [2], ""),
        (1, 5, [264, 2], "a"),
        (1, 5, [264, 2], "a"),
    ]
    assert round_trip(documents(spark, []), model).collect() == []

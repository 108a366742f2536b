"""Test the LLM queries on the sample tables."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from caserelay.definitions import read_definition
from caserelay.llm import queries
from caserelay.llm.tokenizing import tokenizer_file
from tests.llm.corpus import by_id


@pytest.fixture(scope="module")
def data(data_root):
    return str(data_root / "sf0.001")


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column_name].to_pylist()


def token_ids(data_dir, tokenizer_name, end_id):
    reference = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    texts = column(data_dir, "documents", "text")
    return [
        [*reference.encode(text, add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    "query",
    [queries.similar_documents, queries.repeated_passages, queries.archived_pages],
)
def test_query_matches_sql_definition(spark, data, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{data}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(read_definition(query)).to_arrow_table()
    actual = query(spark, data).toArrow()
    sort_key = expected.column_names[0]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )


def test_sentence_piece_digests_match_reference_tokenizer(spark, data):
    reference = SentencePieceProcessor(str(tokenizer_file("piece_bpe_32k.model")))
    assert [row[1:] for row in by_id(queries.sentence_piece_digests(spark, data))] == [
        (len(ids), sha256(" ".join(map(str, ids))), sha256(reference.decode(ids)))
        for ids in reference.encode(column(data, "documents", "text"), add_eos=True)
    ]


def test_stored_token_digests_match_reference_tokenizer(spark, data):
    doc_tokens = token_ids(data, "byte_bpe_50k.json", 0)
    expected = zip(
        accumulate(map(len, doc_tokens), initial=0),
        map(len, doc_tokens),
        map(crc32, doc_tokens),
    )
    assert [
        row[1:] for row in by_id(queries.stored_token_digests(spark, data))
    ] == list(expected)


def test_packed_pieces_contain_all_tokens_with_bounded_padding(spark, data):
    tokens_by_doc = dict(
        zip(
            column(data, "documents", "doc_id"), token_ids(data, "word_bpe_49k.json", 2)
        )
    )
    pieces = queries.packed_pieces(spark, data).collect()
    assert all(
        p.ids_crc32 == crc32(tokens_by_doc[p.doc_id][p.start :][: p.length])
        for p in pieces
    )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert (
        sum({piece.sequence_id: piece.tier for piece in pieces}.values())
        < total_tokens + 4096
    )


def test_main_texts_extracts_article_blocks(spark, data):
    expected = []
    for page in column(data, "pages", "html"):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        expected.append("\n".join(filter(None, lines)))
    assert [
        row.text for row in by_id(queries.main_texts(spark, data), "page_id")
    ] == expected


def test_nearest_embeddings_meet_recall_threshold(spark, data):
    ids = np.array(column(data, "embeddings", "vec_id"))
    vectors = np.array(column(data, "embeddings", "embedding"))
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[i], ids[j]) for i in query_indices for j in np.argsort(-scores[i])[:20]
    }
    actual = (
        queries.nearest_embeddings(spark, data).select("query_id", "vec_id").collect()
    )
    assert len(actual) == len(expected)
    assert len(expected & set(actual)) >= 0.98 * len(expected)


def test_toxicity_recall_and_precision_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)

"""Test the pipeline on a corpus with injected edge cases. The insults are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.corpus import by_id, mutate_text, generate_text, table

PASSAGE = generate_text(1000, 60)
INJECTED_DOCS = {
    300: f"{generate_text(1001, 40)} you blockhead and nitwit",
    301: generate_text(1, 100),
    302: mutate_text(generate_text(2, 100), 1, 1),
    303: f"{generate_text(1002, 30)}\n{PASSAGE} left",
    304: f"{PASSAGE} right",
    305: None,
    306: "",
    307: generate_text(1003, 30_000),
}


def with_extra_columns(docs_df):
    conflicting_cols = (
        "row",
        "block",
        "score",
        "predicted",
        "component_id",
        "n_removed",
        "start",
    )
    n_chars = F.length("text").cast("long")
    return docs_df.withColumns(
        {"n_chars": n_chars, **dict.fromkeys(conflicting_cols, F.lit("extra"))}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus whose first 200 documents are labelled; every fifth of those is toxic."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        i: generate_text(i, 100) + ("" if i % 5 else " blockhead nitwit")
        for i in range(200)
    }
    rows = [*texts.items(), *INJECTED_DOCS.items(), (3, texts[3]), (None, "no id")]
    with_extra_columns(table(spark, rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = spark.range(200).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_targeted_documents(spark, folder, work_dir):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in STAGES:
        stage(spark, stage_dfs[-1], folder).write.parquet(f"{work_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{work_dir}/{name}"))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    source, non_toxic, deduplicated, trimmed, pieces = map(by_id, stage_dfs)

    assert non_toxic == [
        row for row in source if row.doc_id not in (*range(0, 200, 5), 300)
    ]
    assert deduplicated == [
        r for r in dict.fromkeys(non_toxic) if r.doc_id not in (None, 301, 302)
    ]
    changed = [
        row for row, before in zip(trimmed, deduplicated, strict=True) if row != before
    ]
    assert [row.text for row in changed] == [
        f"{generate_text(1002, 30)}\nleft",
        "right",
    ]
    assert all(row.n_chars == len(row.text) for row in changed)
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in trimmed}
    assert sorted(run(spark, folder).collect()) == sorted(pieces)


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
def test_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, with_extra_columns(table(spark, [])), folder).collect() == []

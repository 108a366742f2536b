"""Test that prefiltering a table by batch keys keeps all matches and bounds the broadcast size."""

import pytest

from caserelay.definitions import read_definition
from caserelay.operators.narrowing import keep_all, narrowing_to
from caserelay.streaming.sending import sync_stream
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_sql
from tests.rows import values, write_tables
from tests.settings import applied


@pytest.fixture(autouse=True)
def small_broadcast_limit(spark):
    with applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        yield


def test_small_key_set_filters_exactly(spark):
    assert values(narrowing_to(spark.range(3))(spark.range(1000)), "id") == [0, 1, 2]


def test_large_batch_with_few_distinct_keys_filters_exactly(spark):
    prefilter = narrowing_to(
        spark.range(100_000).selectExpr("nullif(id % 80, 79) AS id")
    )
    assert values(prefilter(spark.range(50_000)), "id") == list(range(79))
    assert values(prefilter(spark.range(50_000).repartition(3)), "id") == list(
        range(79)
    )


def test_empty_key_set_returns_no_rows(spark):
    assert narrowing_to(spark.range(100_000).filter("id < 0"))(
        spark.range(10)
    ).isEmpty()


def test_prefilter_is_skipped_when_keys_exceed_broadcast_limit(spark):
    assert narrowing_to(spark.range(5000)) is keep_all


def test_sync_stream_matches_sql_with_low_broadcast_threshold(spark, tmp_path):
    data_dir = write_tables(tmp_path, files=2, **generate_edge_case_tables(seed=4))
    assert_matches_sql(
        sync_stream(spark, data_dir).toArrow(), read_definition(sync_stream), data_dir
    )

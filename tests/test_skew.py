"""Tests that skew-handling operators match unsalted results and spread hot keys across tasks."""

from random import Random

import pytest
from pyspark.sql import functions as F

from caserelay.operators.numbering import number_rows
from caserelay.operators.skew import (
    COPIES_PER_CHUNK,
    broadcast_limit,
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    repeat_rows,
)
from caserelay.operators.timeline import (
    SLICE_COLUMN,
    Timeline,
    count_before,
    first_after,
    last_before,
)
from tests.rows import values
from tests.settings import applied

ROW_COUNT = 3000


@pytest.fixture
def uncoalesced(spark):
    with applied(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key and a quarter have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 4 == 1, row_id)
    return spark.range(ROW_COUNT).withColumn("key", key)


def get_max_rows_per_task(df) -> int:
    with_task_df = df.withColumn("task", F.spark_partition_id())
    return max(values(with_task_df.groupBy("task").count(), "count"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_huge, skewed, how):
    # The join key type differs on purpose, and every lookup key appears twice.
    lookup_df = spark.range(200).select(
        (F.col("id") % 100).cast("int").alias("key"), F.col("id") * 2
    )
    expected_df = skewed.join(lookup_df, "key", how)
    assert values(lookup_join(skewed, lookup_df, ["key"], how)) == values(expected_df)


def test_lookup_join_distributes_hot_and_null_keys(
    spark, as_if_huge, uncoalesced, skewed
):
    lookup_df = spark.range(100).toDF("key")
    assert len(find_hot_keys(skewed, ["key"])) == 2
    assert get_max_rows_per_task(skewed.join(lookup_df, "key", "left")) >= ROW_COUNT / 2
    assert (
        get_max_rows_per_task(lookup_join(skewed, lookup_df, ["key"])) < ROW_COUNT / 4
    )


def test_lookup_join_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(spark.range(1000), max_bytes=100)


def test_rows_are_repeated_across_chunks_and_tasks(spark):
    copy_counts = [0, 1, COPIES_PER_CHUNK, 8 * COPIES_PER_CHUNK + 1]
    df = spark.createDataFrame([(n,) for n in copy_counts], "n bigint")
    repeated_df = repeat_rows(df, F.col("n"), spread=True)
    assert values(repeated_df.groupBy("n").count()) == [
        (n, max(n, 1)) for n in copy_counts
    ]
    assert get_max_rows_per_task(repeated_df) < 3 * COPIES_PER_CHUNK


def test_rows_with_few_copies_stay_in_original_partition(spark):
    df = spark.range(0, 100, 1, 2).withColumn("home", (F.col("id") / 50).cast("int"))
    copy_count = F.when(F.col("id") == 0, 3 * COPIES_PER_CHUNK).otherwise(2)
    repeated_df = repeat_rows(df, copy_count, spread=True).withColumn(
        "task", F.spark_partition_id()
    )
    assert values(repeated_df.filter("task <> home").select("id").distinct(), "id") == [
        0
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_sliced_timeline_matches_sequential_scan_per_key(spark, as_if_huge, seed):
    rng = Random(seed)
    events = [
        (
            rng.choice(["hot", "hot", "warm", f"cold{rng.randrange(50)}"]),
            rng.choice([None, 1, 2]),
            event_id,
            rng.randrange(100) if rng.random() < 0.03 else None,
        )
        for event_id in range(900)
    ]
    events_df = spark.createDataFrame(events, "key string, time int, id int, value int")
    timeline = Timeline(events_df, "key", ["time", "id"])
    value_col = F.col("value")
    scanned_df = timeline.scan(
        events_df,
        last=last_before(value_col),
        next=first_after(value_col),
        seen=count_before(value_col.isNotNull()),
    )

    expected = []
    for key in {event[0] for event in events}:
        key_events = sorted(
            (time or 0, id_, value) for k, time, id_, value in events if k == key
        )
        for index, (_, event_id, _) in enumerate(key_events):
            before = [value for _, _, value in key_events[:index] if value is not None]
            after = [
                value for _, _, value in key_events[index + 1 :] if value is not None
            ]
            prev_value = next(reversed(before), None)
            next_value = next(iter(after), None)
            expected.append((event_id, prev_value, next_value, len(before)))
    assert timeline.long_keys == ["hot", "warm"]
    assert values(scanned_df, "id", "last", "next", "seen") == sorted(expected)


def test_hot_key_is_sliced_when_all_timestamps_are_equal(spark, as_if_huge):
    df = spark.range(ROW_COUNT).withColumns({"key": F.lit("hot"), "time": F.lit(0)})
    scanned_df = Timeline(df, "key", ["time", "id"]).scan(
        df, seen=count_before(F.lit(True))
    )
    assert (
        max(values(scanned_df.groupBy(SLICE_COLUMN).count(), "count")) < ROW_COUNT / 10
    )
    assert scanned_df.filter(F.col("seen") != F.col("id")).isEmpty()


def test_row_numbers_are_consecutive_across_range_partitions(spark, uncoalesced):
    numbered = number_rows(spark.range(ROW_COUNT), [F.desc("id")], "n", start=7)
    assert numbered.total == ROW_COUNT
    assert len(numbered.rows.inputFiles()) > 1
    assert values(numbered.rows) == [
        (row_id, ROW_COUNT + 6 - row_id) for row_id in range(ROW_COUNT)
    ]


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("500", 500), ("64b", 64), ("2k", 2048), ("3MB", 3 << 20)],
)
def test_broadcast_limit_parses_size_units(spark, setting, limit):
    with applied(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_limit(spark) == limit

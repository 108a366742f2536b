"""Tests for the store: atomic commits, latest-row-per-key upserts and immutable files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from caserelay.operators.narrowing import narrowing_to
from caserelay.sources import store as store_module
from caserelay.sources.scratch import materialize, get_shared_root, temporary_copy
from caserelay.sources.store import Store, WriteConflict
from tests.doubles import stopped_at_commit
from tests.rows import values
from tests.settings import applied


@pytest.fixture
def store(spark, work_dir):
    return Store(spark, work_dir)


def create_id_value_df(spark, *rows):
    return spark.createDataFrame(rows, "id int, value string").coalesce(1)


def test_crash_before_commit_leaves_store_unchanged(spark, store):
    with store.transaction() as txn:
        txn.replace("a", spark.range(1))
    with stopped_at_commit(), store.transaction() as txn:
        txn.replace("a", spark.range(5))
        txn.append("b", spark.range(5))
        txn.mark("done", 1)

    reopened = Store(spark, store.root)
    assert values(reopened.read("a"), "id") == [0]
    assert "b" not in reopened
    assert reopened.mark("done") is None


def test_reads_are_snapshot_isolated(spark, store):
    with store.transaction() as txn:
        txn.replace("a", spark.range(2))
    snapshot_df = store.read("a")
    with store.transaction() as txn:
        txn.replace("a", snapshot_df.select((F.col("id") + 10).alias("id")))
    assert values(snapshot_df, "id") == [0, 1]
    assert values(store.read("a"), "id") == [10, 11]


def test_upsert_supports_null_overwrite_delete_and_reinsert(spark, store):
    is_deleted = F.col("value") == "gone"
    with store.transaction() as txn:
        txn.upsert(
            "a",
            create_id_value_df(spark, (1, "x"), (2, "x"), (3, "x"), (4, "x")),
            ["id"],
        )
        txn.upsert(
            "a",
            create_id_value_df(spark, (1, None), (2, "gone"), (3, "gone")),
            ["id"],
            is_deleted,
        )
        assert values(txn.read("a")) == [(1, None), (4, "x")]
    with store.transaction() as txn:
        txn.upsert("a", create_id_value_df(spark, (3, "back")), ["id"], is_deleted)
    assert values(store.read("a")) == [(1, None), (3, "back"), (4, "x")]
    assert (2, "gone") in values(store.read_with_removed("a"))


def test_small_upsert_does_not_shuffle_large_table(spark, store, capsys):
    large_df = spark.range(50_000).select(
        F.col("id").cast("int"), F.uuid().alias("value")
    )
    with store.transaction() as txn:
        txn.replace("a", large_df)
        updates_df = create_id_value_df(spark, (1, None), (2, "gone"), (-1, "new"))
        txn.upsert("a", updates_df, ["id"], remove_where=F.col("value") == "gone")
    with applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        merged_df = store.read("a")
        merged_df.explain()
        assert values(merged_df.filter("id < 4"), "id") == [-1, 0, 1, 3]
        assert values(merged_df.filter("abs(id) = 1")) == [(-1, "new"), (1, None)]
    plan = capsys.readouterr().out
    assert plan.index("LeftAnti") < plan.index("Exchange hashpartitioning")


def test_key_filter_is_applied_before_deduplication(spark, store, capsys):
    with store.transaction() as txn:
        txn.upsert("a", create_id_value_df(spark, (0, "old"), (1, "old")), ["id"])
        txn.upsert("a", create_id_value_df(spark, (0, "new")), ["id"])
    filtered_df = store.read("a", narrowing_to(spark.range(1)))
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
    assert values(filtered_df) == [(0, "new")]


def test_compaction_of_small_parts_preserves_rows(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    for i in range(7):
        batch_df = create_id_value_df(spark, (i, "new"), (i - 2, "gone"), (99, str(i)))
        with store.transaction() as txn:
            txn.upsert("keyed", batch_df, ["id"], remove_where=F.col("value") == "gone")
            txn.append("log", batch_df, partition_by=["value"])

    reopened = Store(spark, store.root)
    assert reopened.version == 7
    assert len(reopened.folders("keyed")) == len(reopened.folders("log")) == 3
    assert values(reopened.read("keyed")) == [(5, "new"), (6, "new"), (99, "6")]
    assert reopened.read("log").distinct().count() == reopened.read("log").count() == 21


def test_small_commits_do_not_rewrite_base_part(spark, store):
    with store.transaction() as txn:
        txn.upsert("a", spark.range(1000).withColumn("value", F.lit(0)), ["id"])
    (base_dir,) = store.folders("a")
    for row_id in range(20):
        with store.transaction() as txn:
            txn.upsert("a", spark.sql(f"SELECT {row_id}L AS id, 1 AS value"), ["id"])
    assert store.folders("a")[0] == base_dir and len(store.folders("a")) == 6
    assert values(store.read("a").groupBy("value").count()) == [(0, 980), (1, 20)]


def test_concurrent_upserts_are_merged_in_commit_order(spark, store):
    with store.transaction() as outer_txn:
        outer_txn.upsert("a", create_id_value_df(spark, (1, "slow")), ["id"])
        with Store(spark, store.root).transaction() as inner_txn:
            inner_txn.upsert(
                "a", create_id_value_df(spark, (1, "quick"), (2, "quick")), ["id"]
            )
            inner_txn.mark("quick", 1)
    assert values(store.read("a")) == [(1, "slow"), (2, "quick")]
    assert store.mark("quick") == 1


def test_replace_conflicts_with_concurrent_commit(spark, store):
    with pytest.raises(
        WriteConflict, match="changed a"
    ), store.transaction() as outer_txn:
        outer_txn.replace("a", spark.range(5))
        with Store(spark, store.root).transaction() as inner_txn:
            inner_txn.append("a", spark.range(1))
    assert values(store.read("a"), "id") == [0]


def test_concurrent_updates_to_same_progress_marker_conflict(spark, store):
    with pytest.raises(
        WriteConflict, match="last_seq"
    ), store.transaction() as outer_txn:
        outer_txn.append("a", spark.range(1))
        outer_txn.mark("last_seq", 1)
        with Store(spark, store.root).transaction() as inner_txn:
            inner_txn.append("a", spark.range(1))
            inner_txn.mark("last_seq", 1)
    assert values(store.read("a"), "id") == [0]


def test_replace_all_commits_nothing_if_one_write_fails(spark, store):
    failing_df = spark.range(1).select(
        F.raise_error("made to fail").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="made to fail"), store.transaction() as txn:
        txn.replace_all({"a": spark.range(1), "b": failing_df})
    assert "a" not in Store(spark, store.root)


def test_temporary_copy_is_deleted_on_context_exit(spark):
    with temporary_copy(spark.range(3)) as temp_df:
        files = [Path(path.removeprefix("file://")) for path in temp_df.inputFiles()]
        assert values(temp_df, "id") == [0, 1, 2]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_empty_transaction_writes_nothing(store):
    with store.transaction():
        pass
    assert not Path(store.root).exists()


def test_materialize_writes_under_shared_root(spark):
    root = get_shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_root(session) == "hdfs:///shared/caserelay"

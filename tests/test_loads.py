"""Test loads that are interrupted, rerun or given invalid input."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caserelay.plans.loads import case_updates
from caserelay.plans.loads.archive import ARCHIVE, tracking_incremental_load
from caserelay.plans.loads.snapshot import snapshot_load
from caserelay.sources.schemas import CASE_TABLES
from caserelay.sources.store import Store
from caserelay.sources.tables import SchemaMismatch
from caserelay.workspace import Workspace
from tests.awkward import generate_edge_case_tables
from tests.doubles import stopped_at_commit
from tests.rows import (
    CATEGORY_PATH,
    add_file,
    at,
    case,
    change,
    claimed,
    note,
    request,
    uid,
    values,
)

DAY = 86_400


def test_snapshot_matches_source_and_is_unchanged_by_interrupted_load(
    spark, tables, work_dir
):
    data_dir = tables(**generate_edge_case_tables(seed=3))
    snapshot_load(spark, data_dir, work_dir)
    expected = {
        name: values(Workspace(spark, data_dir).table(name)) for name in CASE_TABLES
    }

    add_file(data_dir, "voc_master", [case(999)])
    with stopped_at_commit():
        snapshot_load(spark, data_dir, work_dir)
    assert {
        name: values(Store(spark, work_dir).read(name)) for name in CASE_TABLES
    } == expected


def test_load_fails_on_missing_column_and_type_mismatch(spark, tables):
    data_dir = tables()
    pq.write_table(
        pa.table({"id": ["1"]}), Path(data_dir, "voc_status.parquet", "0000.parquet")
    )
    with pytest.raises(
        SchemaMismatch, match="id should be bigint but is string.*is missing"
    ):
        snapshot_load(spark, data_dir)


def test_merge_is_idempotent_and_does_not_restore_deleted_cases(
    spark, tables, work_dir
):
    changes = [
        change(1, 1, 5, status="CLOSED"),
        change(2, 2, 5, op="DELETE"),
        change(3, 3, op="INSERT", omitted=["is_deleted"]),
        change(4, 4, status=None),
    ]
    data_dir = tables(
        voc_master=[claimed(1, **CATEGORY_PATH), case(2)], case_changes=changes
    )
    case_updates.case_changes_merge(spark, data_dir, work_dir)
    merged_df = Workspace(spark, data_dir, work_dir).cases()
    assert values(
        merged_df, "voc_no", "status", "topic", "is_deleted", "run_status"
    ) == [
        ("C1", "CLOSED", None, None, "IN_PROGRESS"),
        ("C3", "OPEN", None, False, None),
    ]

    add_file(data_dir, "case_changes", [change(5, 2, 4)])
    case_updates.case_changes_merge(spark, data_dir, work_dir)
    rerun_workspace = Workspace(spark, data_dir, work_dir)
    assert values(rerun_workspace.cases()) == values(merged_df)
    assert values(rerun_workspace.store.read("unusable_changes"), "reason") == [
        "missing_value"
    ]


def test_interrupted_merge_leaves_cases_unchanged(spark, tables, work_dir):
    data_dir = tables(
        voc_master=[case(1)], case_changes=[change(1, 1, 5, status="CLOSED")]
    )
    with stopped_at_commit():
        case_updates.case_changes_merge(spark, data_dir, work_dir)
    assert values(Workspace(spark, data_dir, work_dir).cases(), "status") == ["OPEN"]


def test_type_change_updates_only_the_target_case(spark, tables, work_dir):
    data_dir = tables(
        voc_master=[claimed(1, **CATEGORY_PATH), case(2, **CATEGORY_PATH)],
        voc_type_change_request=[request(n, n, approved_at=at(9)) for n in (1, 7)],
    )
    case_updates.apply_type_changes(spark, data_dir, work_dir)
    stored_df = Store(spark, work_dir).read("voc_master")
    assert values(stored_df, "id", "issue", "updated_at", "run_status") == [
        (uid(1), None, at(9), "IN_PROGRESS"),
        (uid(2), "i", at(0), None),
    ]


def test_version_history_excludes_changes_without_id_or_timestamp(
    spark, tables, work_dir
):
    changes = [change(1, 1), change(2, 1, id=None), change(3, 1, updated_at=None)]
    case_updates.case_version_history(spark, tables(case_changes=changes), work_dir)
    store = Store(spark, work_dir)
    assert values(store.read(case_updates.CASE_VERSIONS), "change_id") == [1]
    assert values(store.read(case_updates.UNDATED_CHANGES), "change_id") == [2, 3]


def test_archive_resumes_and_partitions_backdated_entries_by_entry_day(
    spark, tables, work_dir
):
    data_dir = tables(
        voc_tracking=[note(n, 1, updated_at=at(30 * n * DAY)) for n in range(3)]
    )
    with stopped_at_commit(2):
        tracking_incremental_load(spark, data_dir, work_dir)
    assert Store(spark, work_dir).read(ARCHIVE).count() == 1
    assert values(tracking_incremental_load(spark, data_dir, work_dir), "entries") == [
        3
    ]

    add_file(data_dir, "voc_tracking", [note(3, 1, updated_at=at(60 * DAY + 0.5))])
    for _ in range(2):
        daily_counts_df = tracking_incremental_load(spark, data_dir, work_dir)
        assert values(daily_counts_df, "entries", "late_entries") == [(4, 3)]
    files = Store(spark, work_dir).read(ARCHIVE).inputFiles()
    assert all("entry_day=2024-01-10" in path for path in files)


def test_long_backfill_commits_one_month_at_a_time(spark, tables, work_dir):
    data_dir = tables(
        voc_tracking=[note(n, 1, updated_at=at(30 * n * DAY)) for n in range(5)]
    )
    with stopped_at_commit(3):
        tracking_incremental_load(spark, data_dir, work_dir)
    assert values(Store(spark, work_dir).read(ARCHIVE), "id") == [uid(0), uid(1)]
    assert values(tracking_incremental_load(spark, data_dir, work_dir), "entries") == [
        5
    ]
    assert Store(spark, work_dir).version == 5

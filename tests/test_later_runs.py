"""Test jobs whose tables change between runs, batches, dispatch cycles and worker runs."""

import os
from collections.abc import Callable
from contextlib import contextmanager
from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from caserelay.plans.cycles.dispatching import dispatch_cycle
from caserelay.plans.integrity.propagation import delete_cases_cascade
from caserelay.plans.loads import bulk_import
from caserelay.plans.loads.archive import tracking_incremental_load
from caserelay.plans.loads.case_updates import apply_type_changes, case_changes_merge
from caserelay.plans.summaries.cases import NOTE_SUMMARY, summary_incremental_refresh
from caserelay.sources.files import SharedFolder
from caserelay.sources.store import Store
from caserelay.streaming import sending
from caserelay.workspace import Workspace
from tests.rows import (
    add_file,
    at,
    case,
    change,
    message,
    note,
    request,
    uid,
    values,
    write_file,
)

COMPLETED_STATE = {"run_date": at(1), "run_status": "COMPLETE"}


@contextmanager
def after_first_commit(action: Callable[[], object]):
    """Call `action` right after the block's first commit to simulate a concurrent job."""
    commit_counter = count()
    original_publish = SharedFolder.publish_text

    def publish_with_hook(folder: SharedFolder, name: str, text: str) -> bool:
        published = original_publish(folder, name, text)
        if next(commit_counter) == 0:
            action()
        return published

    with patch.object(SharedFolder, "publish_text", publish_with_hook):
        yield


def make_unreadable(path: Path) -> None:
    """Zero-fill a file so that any scan of it fails, preserving its size and timestamps."""
    file_stat = path.stat()
    path.write_bytes(bytes(file_stat.st_size))
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def run_batch(processor: sending.ChangeSyncProcessor) -> None:
    with processor.space.store.transaction() as txn:
        processor.merge_and_claim(txn, processor.space.table("case_changes"))
    processor.send_claimed()


def test_stored_cases_reflect_later_source_changes(spark, tables, work_dir):
    data_dir = tables(
        voc_master=[case(n, **COMPLETED_STATE) for n in range(1, 6)],
        voc_type_change_request=[request(1, 1, approved_at=at(9))],
        case_changes=[change(1, 2, op="DELETE")],
    )
    apply_type_changes(spark, data_dir, work_dir)
    delete_cases_cascade(spark, data_dir, work_dir)
    edited_rows = [
        case(n, updated_at=at(5), status="EDITED", **COMPLETED_STATE) for n in (1, 3)
    ]
    rows = [
        *edited_rows,
        case(2, **COMPLETED_STATE),
        case(4, **COMPLETED_STATE),
        case(6),
    ]
    write_file(Path(data_dir, "voc_master.parquet", "0000.parquet"), "voc_master", rows)

    assert values(dispatch_cycle(spark, data_dir, work_dir), "voc_no") == [
        "C1",
        "C3",
        "C6",
    ]
    assert values(
        Workspace(spark, data_dir, work_dir).cases(), "voc_no", "status", "topic"
    ) == [
        ("C1", "OPEN", "t"),
        ("C3", "EDITED", None),
        ("C4", "OPEN", None),
        ("C6", "OPEN", None),
    ]


def test_archive_loads_late_arriving_entries(spark, tables, work_dir):
    data_dir = tables(voc_tracking=[note(1, 1)])
    tracking_incremental_load(spark, data_dir, work_dir)
    late_rows = [note(1, 1), note(2, 1), note(3, 1, updated_at=at(-40 * 86_400))]
    add_file(data_dir, "voc_tracking", late_rows)
    for _ in range(2):
        assert values(
            tracking_incremental_load(spark, data_dir, work_dir), "entries"
        ) == [3]


def test_refresh_with_new_cases_and_backdated_notes_matches_full_rebuild(
    spark, tables, work_dir
):
    data_dir = tables(
        voc_master=[case(1), case(5)], voc_tracking=[note(1, 1), note(2, 2)]
    )
    refresh = partial(summary_incremental_refresh, spark, data_dir, work_dir)
    refresh()
    add_file(data_dir, "voc_master", [case(2), case(3), case(4), case(9, voc_no="R9")])
    add_file(
        data_dir,
        "voc_tracking",
        [note(3, 3), note(4, 1, created_at=at(-1)), note(5, 9)],
    )
    assert values(refresh(), "old_tracking_id", "detail") == [
        (None, "note 2"),
        (None, "note 3"),
    ]
    add_file(
        data_dir,
        "voc_tracking",
        [note(6, 2, updated_at=at(-9)), note(7, 3, created_at=at(-1))],
    )
    write_file(
        Path(data_dir, "voc_master.parquet", "0000.parquet"), "voc_master", [case(1)]
    )
    assert values(refresh(), "old_tracking_id", "detail") == [(uid(2), "note 6")]
    assert values(Store(spark, work_dir).read(NOTE_SUMMARY), "voc_no", "detail") == [
        ("C1", "note 1"),
        ("C2", "note 6"),
        ("C3", "note 3"),
        ("C4", None),
    ]


def test_rejected_insert_reserves_no_key_and_reimport_adds_no_cases(
    spark, tables, work_dir
):
    keys = [
        (2, "C1"),
        (2, "A"),
        (3, "A"),
        (3, "B"),
        (3, "D"),
        (4, "D"),
        (5, None),
        (1, "C" * 16),
    ]
    changes = [
        change(n, key, op="INSERT", voc_no=voc_no)
        for n, (key, voc_no) in enumerate(keys)
    ]
    data_dir = tables(voc_master=[case(1, is_deleted=True)], case_changes=changes * 2)
    outcomes_df = bulk_import.case_bulk_import(spark, data_dir, work_dir)
    assert [
        row[1:] for row in values(outcomes_df, "change_id", "outcome", "blocking_id")
    ] == [
        ("number_taken", uid(1)),
        ("inserted", None),
        ("number_taken", uid(2)),
        ("inserted", None),
        ("id_taken", uid(3)),
        ("inserted", None),
        ("missing_value", None),
        ("too_long", None),
    ]
    bulk_import.case_bulk_import(spark, data_dir, work_dir)
    workspace = Workspace(spark, data_dir, work_dir)
    assert values(workspace.cases(), "voc_no") == ["A", "B", "C1", "D"]
    assert values(workspace.store.read(bulk_import.IMPORTS)) == [
        (8, 0, 8, 2),
        (8, 3, 5, 1),
    ]
    assert workspace.store.read(bulk_import.IMPORT_ERRORS).count() == 13

"""Streams across stops, late rows and repeats."""

import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from caserelay.catalog import all_jobs
from caserelay.definitions import read_definition
from caserelay.plans.loads.case_updates import apply_type_changes
from caserelay.session import run_concurrently
from caserelay.sources.schemas import SCHEMAS
from caserelay.sources.store import Store
from caserelay.streaming import change_feed, monitors, sending, tracking
from caserelay.streaming.runner import Cadence
from caserelay.workspace import Workspace
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_sql
from tests.doubles import stopped_at_commit
from tests.rows import (
    add_file,
    at,
    attempt,
    case,
    change,
    message,
    note,
    values,
    write_file,
    write_tables,
)

STREAMING_JOBS = [job for name, job in all_jobs().items() if name.endswith("_stream")]


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_a_stream_stopped_in_its_second_batch_resumes_exactly(
    spark, tmp_path, work_dir, job
):
    data = write_tables(
        tmp_path / "tables", files=2, **generate_edge_case_tables(seed=2)
    )
    with stopped_at_commit(2):
        job(spark, data, work_dir)
    assert_matches_sql(job(spark, data, work_dir).toArrow(), read_definition(job), data)


@pytest.mark.parametrize(
    ("job", "total"),
    [
        (monitors.queue_intake_stream, "messages"),
        (tracking.latest_tracking_stream, "entries"),
    ],
)
def test_a_stored_batch_that_spark_offers_again_counts_once(
    spark, tables, work_dir, job, total
):
    data = tables(queue_messages=[message(1, 1)], voc_tracking=[note(1, 1)])
    job(spark, data, work_dir)
    # Without this receipt, it is as if the job had stopped right after its commit to the store.
    (receipt,) = Path(work_dir).glob("_streams/*/commits/0")
    receipt.unlink()
    receipt.with_name(".0.crc").unlink()
    assert values(job(spark, data, work_dir), total) == [1]
    assert receipt.exists()


def test_a_single_file_is_streamed_in_several_batches(spark, data_root, work_dir):
    change_feed.missed_edit_stream(spark, str(data_root / "sf0.001"), work_dir)
    assert Store(spark, work_dir).mark("missed_edits.last_batch") == 2


def test_every_stream_takes_the_rows_that_a_single_file_gains(spark, tmp_path):
    rows = generate_edge_case_tables(seed=5)
    data = str(tmp_path)
    feeds = ("case_changes", "queue_messages", "delivery_attempts")
    fed = [job for job in STREAMING_JOBS if job is not sending.dispatcher_worker_stream]

    def run(job):
        work_dir = f"{data}/{job.__name__}"
        return job(spark, data, work_dir, cadence=Cadence(batches=1)).toArrow()

    for name in SCHEMAS:
        write_file(tmp_path / f"{name}.parquet", name, rows.get(name, []))
    write_file(
        tmp_path / "voc_tracking.parquet", "voc_tracking", rows["voc_tracking"][::2]
    )
    run(tracking.latest_tracking_stream)
    write_file(tmp_path / "voc_tracking.parquet", "voc_tracking", rows["voc_tracking"])
    for step in (2, 1):
        for name in feeds:
            write_file(tmp_path / f"{name}.parquet", name, rows[name][::step])
        results = run_concurrently(spark, *(partial(run, job) for job in fed))
    for job, result in zip(fed, results):
        assert_matches_sql(result, read_definition(job), data)


def test_latest_entries_are_kept_off_the_heap_without_changing_the_session(
    spark, tables, work_dir
):
    before = spark.conf.getAll
    data = tables(voc_tracking=[note(1, 1)])
    tracking.latest_tracking_stream(spark, data, work_dir, state_partitions=3)
    assert (
        len(list(Path(work_dir).glob("_streams/latest_tracking/state/0/[0-9]*"))) == 3
    )
    assert "RocksDB" in Path(work_dir, "_streams/latest_tracking/offsets/0").read_text()
    assert spark.conf.getAll == before


def test_a_long_backlog_is_worked_off_in_bounded_batches(spark, tmp_path, work_dir):
    data = write_tables(
        tmp_path / "tables", files=2, case_changes=[change(1, 1), change(2, 1)]
    )
    change_feed.missed_edit_stream(
        spark, data, work_dir, cadence=Cadence(batches=1, max_files=1)
    )
    assert Store(spark, work_dir).mark("missed_edits.last_batch") == 1


def test_changes_land_whole_and_once_in_the_folder_of_their_day(
    spark, tables, work_dir
):
    feed = [change(1, 1, omitted=["is_deleted"]), change(2, 1, op="MERGE")]
    data = tables(case_changes=feed)
    add_file(data, "case_changes", feed)
    register = change_feed.change_landing_stream(spark, data, work_dir)
    assert values(register, "change_id", "reason") == [(1, None), (2, "unknown_op")]

    landed = Store(spark, work_dir).read(change_feed.LANDED_CHANGES)
    assert feed[0].items() <= landed.first().asDict().items()
    assert all("received_day=2024-01-10" in path for path in landed.inputFiles())


def test_a_late_edit_joins_two_bursts(spark, tables, work_dir):
    data = tables(case_changes=[change(1, 1, 0), change(3, 1, 120, status=None)])
    run = partial(change_feed.edit_bursts_stream, spark, data, work_dir)
    assert values(run(), "edits") == [1, 1]
    add_file(data, "case_changes", [change(2, 1, 60), change(1, 1, 0)])
    assert values(run().drop("id")) == [(at(0), at(120), 3, 3, None)]


def test_a_late_edit_at_the_end_of_a_burst_leaves_one_burst(spark, tables, work_dir):
    data = tables(
        case_changes=[change(5, 1, 30, status="A"), change(6, 2, 30, status="B")]
    )
    run = partial(change_feed.edit_bursts_stream, spark, data, work_dir)
    run()
    add_file(
        data,
        "case_changes",
        [change(1, 1, 30, status="C"), change(9, 2, 30, status="D")],
    )
    assert values(run(), "edits", "last_change_id", "last_status") == [
        (2, 5, "A"),
        (2, 9, "D"),
    ]


def test_bursts_are_joined_across_midnight_without_a_window_over_a_whole_case(
    spark, tables, work_dir, capsys
):
    whole_day = [change(n, 1, 60 * n - 120) for n in range(1445)]
    data = tables(case_changes=[*whole_day, change(2000, 2, -30), change(2001, 2, 40)])
    run = partial(change_feed.edit_bursts_stream, spark, data, work_dir)
    assert values(run(), "edits") == [1, 1, 1445]
    add_file(data, "case_changes", [change(3000, 1, 43_210), change(3001, 2, 0)])
    bursts = run()
    assert values(bursts, "burst_start", "burst_end", "edits") == [
        (at(-120), at(86_520), 1446),
        (at(-30), at(40), 3),
    ]
    change_feed.merge_bursts(bursts, bursts, timedelta(minutes=1)).explain("formatted")
    windows = capsys.readouterr().out.split("windowspecdefinition(")[1:]
    assert windows and all(
        window.split(", ")[1].startswith("day#") for window in windows
    )


def test_a_flood_of_edits_reaches_the_window_as_one_row_a_minute(spark, tables):
    data = tables(
        case_changes=[change(number, 1, number / 10) for number in range(1200)]
    )
    edits = Workspace(spark, data).table("case_changes")
    assert values(
        change_feed.build_partial_bursts(edits, timedelta(minutes=1)), "edits"
    ) == [600, 600]


def test_late_successes_withdraw_an_alert(spark, tables, work_dir):
    data = tables(
        delivery_attempts=[attempt(number, 1, http_status=500) for number in range(3)]
    )
    run = partial(monitors.failure_alert_stream, spark, data, work_dir)
    assert values(run(), "window_start") == [at(-600), at(-300), at(0)]
    add_file(data, "delivery_attempts", [attempt(number, 1) for number in range(3, 6)])
    assert run().isEmpty()


def test_an_attempt_serves_its_message_whichever_arrives_first(spark, tables, work_dir):
    data = tables(
        queue_messages=[message(1, 1), message(3, 1)], delivery_attempts=[attempt(2, 1)]
    )
    run = partial(monitors.unserved_messages_stream, spark, data, work_dir)
    assert values(run(), "seq") == [1, 3]
    add_file(data, "queue_messages", [message(2, 1)])
    add_file(data, "delivery_attempts", [attempt(1, 1, 900), attempt(3, 1, 900.001)])
    assert values(run(), "seq") == [3]

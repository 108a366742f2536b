"""Test sketch estimates and response parsing against exact results computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path
from random import Random

from pyspark.sql import functions as F

from caserelay.operators.digest import build_bloom_filter, probe_bloom_filter
from caserelay.plans.backlog.queue import CASE_DIGEST, ghost_message_screen
from caserelay.plans.caseload.history import active_cases_estimate, find_heavy_hitters
from caserelay.plans.deliveries.endpoint import reply_time_quantiles, silent_fault_audit
from tests.rows import at, attempt, case, message, note, uid, values

DAY = 86_400


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    rng = Random(1)
    days = [0] * 9000 + [1] * 300 + [25] * 3000 + [26]
    attempts = [
        attempt(n, 1, day * DAY, reply_ms=int(rng.lognormvariate(6, 1)))
        for n, day in enumerate(days)
    ]
    latencies_by_period = defaultdict(list)
    for row in sorted(attempts, key=lambda row: row["reply_ms"]):
        day = row["started_at"].date()
        for period in (("day", day), ("month", day.replace(day=1)), ("total", None)):
            latencies_by_period[period].append(row["reply_ms"])

    data_dir = tables(
        delivery_attempts=[*attempts, *[attempts[0]] * 4000, attempt(-1, 1, 9 * DAY)]
    )
    actual = reply_time_quantiles(spark, data_dir).collect()
    assert {(row.grain, row.period_start) for row in actual} == set(latencies_by_period)
    for row in actual:
        latencies = latencies_by_period[row.grain, row.period_start]
        assert row.replies == len(latencies)
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = bisect_left(latencies, estimate) + 1
            max_rank = bisect_right(latencies, estimate)
            tolerance = 0.005 * len(latencies) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(latencies)
                <= max_rank + tolerance
            )


def test_active_case_estimates_are_within_five_percent_over_calendar_windows(
    spark, tables
):
    rng = Random(2)
    days = [0, 1, 6, 7, 29, 30, 31]
    entries = [
        (rng.choice(days), rng.choice([0, rng.randrange(30_000)]))
        for _ in range(40_000)
    ]
    entries.append((80, 5))
    history = [
        note(n, case_id, created_at=at(day * DAY))
        for n, (day, case_id) in enumerate(entries)
    ]

    actual = values(active_cases_estimate(spark, tables(voc_tracking=history)))
    for day, (date, count, *estimates) in zip([*days, 80], actual, strict=True):
        assert (date, count) == (
            at(day * DAY).date(),
            sum(d == day for d, _ in entries),
        )
        for window_days, estimate in zip((1, 7, 30), estimates):
            exact_count = len(
                {case_id for d, case_id in entries if day - window_days < d <= day}
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_finds_heavy_hitter_concentrated_at_start_of_one_partition(spark):
    row_id = F.col("id")
    frequent_key = F.when(row_id < 100, "heavy").when(row_id < 199, "light")
    key = F.coalesce(frequent_key, row_id.cast("string"))
    df = spark.range(20_000, numPartitions=8).select(key.alias("key"))
    assert values(find_heavy_hitters(df, ["key"], one_in=200)) == [
        ("key", "heavy", 100)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_bloom_filter(spark.range(50_000), "id")
    matched_df = probe_bloom_filter(
        spark.range(150_000), "id", bloom_filter, "passed"
    ).filter("passed")
    assert matched_df.filter("id < 50000").count() == 50_000
    assert matched_df.filter("id >= 50000").count() < 100


def test_message_screen_uses_compact_bloom_filter_instead_of_case_table(
    spark, tables, work_dir
):
    messages = [message(1, 1), message(2, 99_999), message(3, 1, payload="[]")]
    data_dir = tables(
        voc_master=[case(n) for n in range(10_000)], queue_messages=messages
    )
    screened_df = ghost_message_screen(spark, data_dir, work_dir)

    assert values(screened_df) == [(1, uid(1), True), (2, uid(99_999), False)]
    assert not any("voc_master" in path for path in screened_df.inputFiles())
    size_bytes = sum(
        path.stat().st_size for path in Path(work_dir, CASE_DIGEST).rglob("*.parquet")
    )
    assert size_bytes < 4 * 10_000


def test_fault_audit_checks_only_successful_responses_with_a_body(spark, tables):
    # These response bodies are synthetic.
    fault = (
        "<Envelope><Body><Fault><faultcode> Busy </faultcode></Fault></Body></Envelope>"
    )
    bodies = [fault, fault[:30], "<Envelope>no Fault</Envelope>", "", None]
    attempts = [attempt(n, 1, response_body=body) for n, body in enumerate(bodies)]
    attempts += [attempts[0], attempt(9, 1, http_status=500, response_body=fault)]
    assert values(silent_fault_audit(spark, tables(delivery_attempts=attempts))) == [
        (0, uid(1), "soap_fault", "Busy", None),
        (1, uid(1), "unreadable", None, None),
    ]

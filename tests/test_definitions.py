"""Test each job against its SQL definition on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from caserelay.catalog import all_jobs
from caserelay.definitions import read_definition, get_definition_path
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_sql
from tests.rows import write_tables
from tests.settings import LARGE_DATA_SETTINGS, applied

JOBS = all_jobs()
JOBS_WITH_DEFINITIONS = sorted(
    name for name, job in JOBS.items() if get_definition_path(job).exists()
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "sample":
        yield str(data_root / "sf0.01")
    elif request.param == "empty":
        yield write_tables(tmp_dir)
    else:
        with applied(spark, LARGE_DATA_SETTINGS):
            yield write_tables(tmp_dir, files=3, **generate_edge_case_tables(seed=1))


@pytest.fixture(scope="module")
def results(request, data_dir):
    """Run the selected jobs concurrently, since each is mostly idle on inputs this small."""

    def run_job(name: str):
        return JOBS[name](SparkSession.builder.getOrCreate(), data_dir).toArrow()

    selected_jobs = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(name, data_dir, results):
    assert_matches_sql(results[name].result(), read_definition(JOBS[name]), data_dir)


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("active_cases_estimate", ["activity_day"]),
        ("case_intake_forecast", ["hour_start"]),
        ("delivery_failure_model", ["attempt_id"]),
        ("ghost_message_screen", ["seq"]),
        ("reply_time_quantiles", ["grain", "period_start"]),
        ("resolution_time_model", ["id"]),
        ("silent_fault_audit", ["attempt_id"]),
        ("topic_suggestion_model", ["id"]),
    ],
)
def test_job_without_sql_returns_one_row_per_key(name, key, results):
    result = results[name].result()
    assert result.group_by(key).aggregate([]).num_rows == result.num_rows

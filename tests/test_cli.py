"""Test the CLI. The endpoint URL is a placeholder and is never called."""

import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from caserelay import cli
from caserelay.catalog import all_jobs
from caserelay.functions.times import utc_now
from caserelay.plans.cycles.recovery import rescue_stale
from caserelay.streaming.sending import sync_stream
from tests.rows import case, values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_job_descriptions(capsys):
    cli.main(["list"])
    assert "List every job record as it is stored." in capsys.readouterr().out


def test_docs_list_every_job():
    jobs_doc = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "jobs.md")
        .read_text(encoding="utf-8")
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE)) == sorted(
        all_jobs()
    )


def test_run_applies_settings_and_writes_output(spark, tables, tmp_path):
    data_dir = tables(voc_master=[case(1), case(2, voc_no="R2")])
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "run",
            "case_summary",
            "--data",
            data_dir,
            "--set",
            "prefix=R",
            "--output",
            output_dir,
        ]
    )
    assert values(spark.read.parquet(output_dir), "voc_no") == ["R2"]


def test_parses_settings_by_parameter_type():
    settings = cli.parse_settings(
        rescue_stale, ["now=2024-02-01T07:00+07:00", "timeout=90"]
    )
    assert settings == {"now": datetime(2024, 2, 1), "timeout": timedelta(seconds=90)}
    assert utc_now() - cli.parse_settings(rescue_stale, [])["now"] < timedelta(
        minutes=1
    )

    settings = cli.parse_settings(
        sync_stream, ["sender=https://soap.test/", "cadence=30"]
    )
    assert settings["sender"].endpoint.url == "https://soap.test/"
    assert settings["cadence"].follow


@pytest.mark.parametrize(
    "argv",
    [
        ["both"],
        ["run", "no_such_job", "--data", "x"],
        ["run", "job_list", "--data", "x", "--set", "colour=red"],
        ["worker", "--data", "x", "--work", "y"],
    ],
)
def test_rejects_invalid_commands(argv):
    with pytest.raises(SystemExit, match="2"):
        cli.main(argv)

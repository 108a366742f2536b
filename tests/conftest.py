"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from caserelay.session import build_session
from tests.rows import write_tables
from tests.settings import LARGE_DATA_SETTINGS, applied


@pytest.fixture(scope="session")
def spark():
    """Build a session with task retries and a DST time zone, which must not affect results."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample tables at three scales."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(spark, tmp_path):
    """Provide a factory that writes source tables (empty by default) and returns the directory."""
    return lambda **rows: write_tables(tmp_path / "tables", **rows)


@pytest.fixture
def work_dir(tmp_path) -> str:
    return str(tmp_path / "work")


@pytest.fixture
def as_if_huge(spark):
    with applied(spark, LARGE_DATA_SETTINGS):
        yield

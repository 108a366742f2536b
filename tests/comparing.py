"""Helpers for comparing Spark results with DuckDB reference queries on the same tables."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from caserelay.sources.schemas import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against views of the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert equal column names, types and rows, ignoring row order (float rtol of 1e-9)."""
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.schema.names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if not actual[name].equals(expected[name]):
            expected_values = expected[name].to_pylist()
            expected_values = (
                pytest.approx(expected_values, rel=1e-9)
                if name in float_columns
                else expected_values
            )
            assert actual[name].to_pylist() == expected_values, name

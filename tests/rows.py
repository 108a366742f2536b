"""Builders for small source tables. All people, numbers and texts are synthetic test data."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from caserelay.functions.cases import CATEGORY_LEVELS
from caserelay.sources.schemas import SCHEMAS, get_declared_schema

START = datetime(2024, 1, 10)
CATEGORY_PATH = dict(zip(CATEGORY_LEVELS, ("r", "t", "i", "s")))


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def uid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012d}"


def case(number: int, **overrides) -> dict:
    """Build a case row that is in scope for sync but has never been sent."""
    timestamps = {"created_at": START, "updated_at": START}
    return {
        "id": uid(number),
        "voc_no": f"C{number}",
        "status": "OPEN",
        **timestamps,
        **overrides,
    }


def claimed(number: int, **overrides) -> dict:
    return case(number, **{"run_date": at(1), "run_status": "IN_PROGRESS", **overrides})


def detail(number: int, case_number: int, **overrides) -> dict:
    keys = {"id": uid(number), "voc_master_id": uid(case_number)}
    return {
        **keys,
        "contact_postal": "00000",
        "created_at": START,
        "updated_at": START,
        **overrides,
    }


def note(number: int, case_number: int, **overrides) -> dict:
    keys = {"id": uid(number), "voc_master_id": uid(case_number), "created_by": "staff"}
    timestamps = {"created_at": START, "updated_at": START}
    return {
        **keys,
        **timestamps,
        "status": "OPEN",
        "detail": f"note {number}",
        **overrides,
    }


def mapping(number: int, **overrides) -> dict:
    """Build a mapping row for ``CATEGORY_PATH``."""
    category_ids = {f"{level}_id": value for level, value in CATEGORY_PATH.items()}
    return {"id": number, "cc_code": f"CC{number}", **category_ids, **overrides}


def status(number: int, **overrides) -> dict:
    return {
        "id": number,
        "status_th": "-",
        "mapping_topic": "-",
        "status_en": "OPEN",
        **overrides,
    }


def request(number: int, case_number: int, **overrides) -> dict:
    keys = {"id": uid(number), "voc_master_id": uid(case_number)}
    category_ids = {"new_request_type_id": "r", "new_topic_id": "t"}
    return {
        **keys,
        **category_ids,
        "description": "",
        "status": "APPROVED",
        "created_at": START,
        **overrides,
    }


def change(number: int, case_number: int, seconds: float = 0, **overrides) -> dict:
    cdc_metadata = {"change_id": number, "received_at": at(number), "op": "UPDATE"}
    return {**cdc_metadata, **case(case_number, updated_at=at(seconds)), **overrides}


def message(seq: int, case_number: int, **overrides) -> dict:
    payload = json.dumps({"vocMasterId": uid(case_number), "vocNo": f"C{case_number}"})
    return {"seq": seq, "enqueued_at": START, "payload": payload, **overrides}


def attempt(number: int, case_number: int, seconds: float = 0, **overrides) -> dict:
    """Build a row for a successful delivery attempt that took ten seconds."""
    keys = {
        "attempt_id": number,
        "message_seq": number,
        "voc_master_id": uid(case_number),
    }
    timestamps = {"started_at": at(seconds), "finished_at": at(seconds + 10)}
    return {**keys, **timestamps, "worker": "w", "http_status": 200, **overrides}


def call(number: int, verb: str, via: str = "service", **overrides) -> dict:
    return {
        "request_id": number,
        "received_at": START,
        "verb": verb,
        "via": via,
        **overrides,
    }


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write or overwrite one Parquet file using the table's declared schema."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(get_declared_schema(table_name))),
        path,
    )


def add_file(data_dir: str | Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    write_file(
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet", table_name, rows
    )


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write every source table, leaving unspecified tables empty."""
    for table_name in SCHEMAS:
        for file_index in range(files):
            add_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect a DataFrame as sorted tuples, or as scalars if one column is specified."""
    rows = sorted(
        map(tuple, df.select(*(columns or ["*"])).collect()), key=_nulls_first_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]

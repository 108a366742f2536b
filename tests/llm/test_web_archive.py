"""Test the content-addressed archive and reading and writing standard WARC files."""

import gzip
import hashlib
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caserelay.llm.warc_files import read_warc_files, write_warc_files
from caserelay.llm.web_archive import archive_pages, archive_records, restore_records

NOW = datetime(2024, 2, 1)
PAGE = "<p>" + "é" * 48 + "x"
EMBEDDED_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n" * 50_000


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def parse(record):
    """Return a record's WARC header fields and HTTP body, validating its Content-Length."""
    header, _, content = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1"
    assert content[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    return fields, content[:-4].partition(b"\r\n\r\n")[2]


def test_deduplicates_payloads_and_writes_revisit_records(spark, work_dir, as_if_huge):
    bodies = [PAGE, PAGE[:-1], None, "", EMBEDDED_WARC_HEADERS] * 8
    rows = [
        (100 - i, f"https://example.org/{i}", html) for i, html in enumerate(bodies)
    ]
    archive_pages(pages(spark, rows), work_dir, NOW)
    restored = restore_records(spark, work_dir).collect()
    records = {int(parse(row.record)[0]["Page-ID"]): row for row in restored}

    assert len(restored) == len(rows)
    assert spark.read.parquet(f"{work_dir}/payloads").count() == 4
    for page_id, url, html in rows:
        (fields, body), payload = parse(records[page_id].record), (html or "").encode()
        first_id = min(
            other_id for other_id, _, other_html in rows if other_html == html
        )
        assert records[page_id].payload == payload
        assert fields["WARC-Target-URI"] == url
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        )
        if len(payload) >= 100 and page_id != first_id:
            assert (fields["WARC-Type"], body) == ("revisit", b"")
            assert (
                fields["WARC-Refers-To"]
                == parse(records[first_id].record)[0]["WARC-Record-ID"]
            )
        else:
            assert (fields["WARC-Type"], body) == ("response", payload)


def test_handles_duplicate_rows_nulls_and_conflicting_columns(spark, work_dir):
    # The last URL simulates a header injection attempt.
    rows = [(1, None, PAGE), (1, None, PAGE), (None, "http://a\r\nWARC-Type: x", PAGE)]
    conflicting_cols = dict.fromkeys(("payload", "digest", "size"), F.lit("extra"))
    archive_pages(pages(spark, rows).withColumns(conflicting_cols), work_dir, NOW)
    fields = [
        parse(row.record)[0] for row in restore_records(spark, work_dir).collect()
    ]
    assert sorted(
        (f["WARC-Type"], f.get("Page-ID"), f["WARC-Target-URI"]) for f in fields
    ) == [
        ("response", "1", "about:blank"),
        ("response", "1", "about:blank"),
        ("revisit", None, "http://a%20%20WARC-Type:%20x"),
    ]


def test_empty_input_creates_empty_archive(spark, work_dir):
    archive_pages(pages(spark, []), work_dir, NOW)
    assert restore_records(spark, work_dir).collect() == []


def test_records_round_trip_losslessly_through_warc_files_and_second_archive(
    spark, work_dir
):
    archive_pages(
        pages(spark, [(1, "u", PAGE), (2, "v", PAGE), (3, "w", "")]), work_dir, NOW
    )
    archived_records = [
        row.record for row in restore_records(spark, work_dir).collect()
    ]
    external_template = (
        b"WARC/1.0\r\nwarc-type:  resource\r\ncontent-length:256\r\n\r\n%b\r\n\r\n"
    )
    records = sorted([*archived_records, *[external_template % bytes(range(256))] * 2])
    records_df = spark.createDataFrame(
        [(record,) for record in [*records, None]], "record binary"
    )
    write_warc_files(records_df, f"{work_dir}/files")

    files = sorted(Path(work_dir, "files").glob("*.warc.gz"))
    assert b"".join(gzip.decompress(file.read_bytes()) for file in files) == b"".join(
        records
    )
    archive_records(read_warc_files(spark, f"{work_dir}/files"), f"{work_dir}/second")
    restored = restore_records(spark, f"{work_dir}/second").collect()
    assert sorted(row.record for row in restored) == records
    assert [row.payload for row in restored].count(PAGE.encode()) == 2
    assert spark.read.parquet(f"{work_dir}/second/payloads").count() == 2


def test_detects_corrupted_payload(spark, work_dir, tmp_path):
    archive_pages(pages(spark, [(1, "u", PAGE)]), work_dir, NOW)
    # Simulate corruption by replacing the stored payload.
    payloads = pq.read_table(f"{work_dir}/payloads").set_column(
        1, "payload", pa.array([b"other"])
    )
    pq.write_table(payloads, tmp_path / "payloads")
    pq.write_table(pq.read_table(f"{work_dir}/heads"), tmp_path / "heads")
    with pytest.raises(Exception, match="damaged payload"):
        restore_records(spark, str(tmp_path)).collect()

"""A content-addressed archive of WARC records.

A crawl fetches the same payload many times. The archive stores each payload once, keyed by its
SHA-256 digest, and preserves each record's headers byte for byte in a separate table:

``payloads/``
    ``digest`` and ``payload``. Payloads are deduplicated only if their bytes are equal.
``heads/``
    One row per record: ``head`` (its WARC and HTTP headers), the ``digest`` of its payload, and
    ``inline``, which is false for a revisit record because it only references its payload.

Records are restored by joining the two tables and verifying each payload against its digest.
Both tables are Parquet, and ``heads`` is written last.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.operators.skew import lookup_join
from caserelay.sources.scratch import materialize

CRLF = "\r\n"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# WARC extension fields that link a record, and the record it revisits, to their source rows.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
) -> None:
    """Write a new archive with a WARC 1.1 record for each ``page_id``, ``url`` and ``html`` row.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the smallest id
    becomes a response record and the rest become revisit records. Rows tied for that id are all
    responses, and null ids sort last. A null ``html`` becomes an empty payload, and payloads are
    never truncated. A missing ``url`` becomes ``about:blank``; spaces and control characters in a
    URL become ``%20``. Other columns are ignored, and empty input produces an empty archive.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    page_metadata = materialize(
        pages.select(
            "page_id",
            "url",
            _sha256("payload").alias("digest"),
            F.length("payload").alias("size"),
        )
    )
    duplicate_digests = (
        page_metadata.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    is_revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(
        F.col("page_id")
    )
    heads = lookup_join(page_metadata, duplicate_digests, ["digest"]).select(
        _build_record_head(is_revisit, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}").alias(
            "head"
        ),
        "digest",
        (~is_revisit).alias("inline"),
    )
    _write_archive(pages, heads, archive_dir)


def archive_records(records: DataFrame, archive_dir: str) -> None:
    """Write a new archive from existing records in the binary column ``record``.

    Any bytes round-trip unchanged, and duplicate records are preserved. Null records are dropped.
    A revisit record is linked to its payload if it references it by a hex SHA-256 digest.
    """
    record = F.col("record")
    warc_end = _offset_after_blank_line(record, F.lit(0))
    is_http = F.lower(header_field(record, "Content-Type")).startswith(
        "application/http"
    )
    head_end = F.when(is_http, _offset_after_blank_line(record, warc_end)).otherwise(
        warc_end
    )
    declared_digest = F.regexp_extract(
        header_field(record, "WARC-Payload-Digest"), r"^sha256:(\w{64})$", 1
    )
    size = F.length(record) - len(RECORD_END) - F.col("split")
    parsed = (
        records.filter(record.isNotNull())
        .select(record, head_end.alias("split"))
        .withColumn("inline", (size > 0) & F.endswith(record, F.lit(RECORD_END)))
        .withColumn(
            "payload", F.when(F.col("inline"), F.substring(record, head_end + 1, size))
        )
    )
    heads = parsed.select(
        F.when(F.col("inline"), F.substring(record, 1, "split"))
        .otherwise(record)
        .alias("head"),
        F.coalesce(_sha256("payload"), F.unhex(declared_digest)).alias("digest"),
        "inline",
    )
    _write_archive(parsed.filter("inline"), heads, archive_dir)


def restore_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each ``record`` as its original bytes with its full ``payload``, even for revisits.

    Evaluation fails if an inline payload is missing or any payload does not match its digest.
    """
    heads = spark.read.parquet(f"{archive_dir}/heads")
    joined = lookup_join(
        heads, spark.read.parquet(f"{archive_dir}/payloads"), ["digest"]
    )
    is_valid = F.coalesce(_sha256("payload") == F.col("digest"), ~F.col("inline"))
    error = F.raise_error(
        F.concat(F.lit("missing or damaged payload "), F.hex("digest"))
    )
    payload = F.when(is_valid, F.col("payload")).otherwise(error)
    record = F.when(F.col("inline"), F.concat("head", "payload", F.lit(RECORD_END)))
    return joined.withColumn("payload", payload).select(
        F.coalesce(record, "head").alias("record"), "payload"
    )


def header_field(record: Column, name: str) -> Column:
    """Return the first value of a field in a record's WARC header, or null if it is absent."""
    header = F.substring_index(record.cast("string"), CRLF * 2, 1)
    return F.get(
        F.regexp_extract_all(header, F.lit(rf"(?i)\r\n{name}:[ \t]*([^\r]*)")), 0
    )


def _write_archive(payloads: DataFrame, heads: DataFrame, archive_dir: str) -> None:
    deduplicated = payloads.select("payload").distinct()
    hashed = deduplicated.select(_sha256("payload").alias("digest"), "payload")
    hashed.write.parquet(f"{archive_dir}/payloads", compression="zstd")
    stored = heads.sparkSession.read.schema(hashed.schema).parquet(
        f"{archive_dir}/payloads"
    )
    if not stored.groupBy("digest").count().filter(F.col("count") > 1).isEmpty():
        raise ValueError("different payloads share a digest")
    heads.write.parquet(f"{archive_dir}/heads", compression="zstd")


def _sha256(column: str) -> Column:
    return F.unhex(F.sha2(column, 256))


def _offset_after_blank_line(record: Column, start_offset: Column) -> Column:
    """Return the byte offset past the next blank line, or the record length if there is none."""
    position = F.position(
        F.lit(CRLF * 2), F.decode(record, "ISO-8859-1"), start_offset + 1
    )
    return F.when(position > 0, position + 3).otherwise(F.length(record))


def _build_record_head(is_revisit: Column, date: str) -> Column:
    """Build the WARC and HTTP headers of a response record, or a complete revisit record."""
    digest = F.lower(F.hex("digest"))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id", digest, date),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.when(url != "", url).otherwise("about:blank"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), digest),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id("first_id", digest, date)),
            "WARC-Refers-To-Date": F.when(is_revisit, date),
            PAGE_ID: F.col("page_id"),
            REFERS_TO_PAGE_ID: F.when(is_revisit, F.col("first_id")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header)
            + F.when(is_revisit, 0).otherwise(F.col("size")),
        },
    )
    return F.concat_ws("", warc_header, http_header, F.when(is_revisit, CRLF * 2)).cast(
        "binary"
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(CRLF, F.lit(first_line), *lines, F.lit(CRLF))


def _record_id(page_id_col: str, digest: Column, date: str) -> Column:
    """Build a name-based UUID, so revisits can derive the response id and retries reproduce it."""
    hashed = F.md5(
        F.concat_ws(" ", F.col(page_id_col).cast("string"), digest, F.lit(date))
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hashed, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

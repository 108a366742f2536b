"""Read the workers' raw log of HTTP calls, which may contain duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caserelay.functions.attempts import is_finished
from caserelay.operators.numbering import number_rows
from caserelay.operators.picking import latest_per_key
from caserelay.sources.schemas import get_declared_schema
from caserelay.sources.store import Store
from caserelay.sync.worker import read_outcomes


def read_stored_attempts(store: Store) -> DataFrame:
    """Read the sends recorded in ``store`` as a ``delivery_attempts`` table for use in reports.

    Response bodies are not stored, and ``message_seq`` is null if no message triggered the send.
    """
    columns = get_declared_schema("delivery_attempts").fieldNames()
    sends = read_outcomes(store).withColumns(
        {
            "message_seq": F.col("seq"),
            "voc_master_id": F.col("id"),
            "worker": F.col("worker").cast("string"),
            "response_body": F.lit(None).cast("string"),
        }
    )
    attempts = sends.select(
        "store_version", *(name for name in columns if name != "attempt_id")
    )
    order_by = ["store_version", "started_at", "voc_master_id"]
    return number_rows(attempts, order_by, "attempt_id").rows.select(columns)


def deduplicate_attempts(attempts: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate attempts, selecting and shuffling only ``attempt_id`` and ``columns``."""
    return attempts.select("attempt_id", *columns).distinct()


def get_last_finished_attempts(attempts: DataFrame) -> DataFrame:
    """Return the last finished attempt for each case ``id``, with its ``http_status``."""
    finished = attempts.filter(is_finished()).select(
        F.col("voc_master_id").alias("id"), "finished_at", "attempt_id", "http_status"
    )
    return latest_per_key(finished, ["id"], ["finished_at", "attempt_id"])

"""Validation rules for raw change feed records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
REKEY = "REKEY"
EDITS = (INSERT, UPDATE)
WRITES = (INSERT, UPDATE, DELETE)
OPERATIONS = (INSERT, UPDATE, DELETE, REKEY)

# Maximum column lengths in the case table, in characters.
MAX_VOC_NO = 15
MAX_STATUS = 50
MAX_RUN_STATUS = 20


def is_dated(operations: Sequence[str] = EDITS) -> Column:
    """Return whether ``op`` is in ``operations`` and both ``id`` and ``updated_at`` are set."""
    return (
        F.col("op").isin(*operations)
        & F.col("id").isNotNull()
        & F.col("updated_at").isNotNull()
    )


def defect() -> Column:
    """Return a change record's first validation error, or null if it is valid."""
    missing_key = F.col("id").isNull() | (
        (F.col("op") == REKEY) & F.col("old_id").isNull()
    )
    missing_value = F.isnull("voc_no") | F.isnull("status") | F.isnull("updated_at")
    too_long = (F.length("voc_no") > MAX_VOC_NO) | (F.length("status") > MAX_STATUS)
    return (
        F.when(~F.col("op").isin(*OPERATIONS), "unknown_op")
        .when(missing_key, "missing_key")
        .when(missing_value, "missing_value")
        .when(too_long, "too_long")
    )


def merge_rejection_reason() -> Column:
    """Return why a change cannot be merged by key, or null. A separate job handles key changes."""
    return F.coalesce(defect(), F.when(F.col("op") == REKEY, "key_change"))

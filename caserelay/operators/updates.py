"""Row updates by key."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class UpdateResult(NamedTuple):
    """The updated table and the updates rejected for having no matching key."""

    table: DataFrame
    rejected: DataFrame


def update_by_key(table: DataFrame, updates: DataFrame, key: str) -> UpdateResult:
    """Apply every non-key column of ``updates``, including nulls, to the row with the same key.

    Both inputs must have at most one row per key. No rows are inserted or deleted.
    """
    update_cols = [name for name in updates.columns if name != key]
    unknown_cols = sorted(set(update_cols) - set(table.columns))
    if unknown_cols:
        raise ValueError(f"the table has no column {', '.join(unknown_cols)}")
    joined = table.join(
        updates.select(key, F.struct(*update_cols).alias("_new")), key, "left"
    )
    new_row = F.col("_new")
    values = {
        name: F.when(new_row.isNotNull(), new_row[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return UpdateResult(
        joined.withColumns(values).select(table.columns),
        updates.join(table.select(key), key, "left_anti"),
    )

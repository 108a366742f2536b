"""Global row numbering without moving all rows to a single partition."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caserelay.sources.scratch import materialize


class NumberedRows(NamedTuple):
    """Numbered rows, backed by materialized data, and their total count."""

    rows: DataFrame
    total: int


def number_rows(
    rows: DataFrame, order_by: list[str | Column], output_col: str, start: int = 1
) -> NumberedRows:
    """Add consecutive row numbers, beginning at ``start`` and ordered by ``order_by``.

    The rows are range-partitioned, sorted and materialized with their position in each partition.
    Only each partition's row count and first position are collected, to compute its offset.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total = 0
    for partition_id, row_count, first_position in partition_stats:
        offsets[partition_id] = start + total - first_position
        total += row_count
    row_number = F.col("_place") + F.get(F.lit(offsets), "_range")
    return NumberedRows(
        partitioned.withColumn(output_col, row_number).drop("_range", "_place"), total
    )

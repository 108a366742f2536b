"""Skew-tolerant window aggregates over each key's preceding or following rows.

A standard window sends all rows of a key to one task. A :class:`Timeline` splits hot keys into
consecutive slices, evaluates the window within each slice, and then merges the result with one
summary row for each preceding slice (or following slice, when looking ahead).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from caserelay.operators.skew import sample_keys

SLICE_COLUMN = "_slice"
_MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Scan:
    """An aggregate of ``value`` over the rows preceding or following the current row.

    ``running`` is the window function, ``whole`` aggregates a slice given each row's sort key,
    and ``merge`` combines the within-slice result with the cross-slice result.
    """

    value: Column
    running: Callable[[Column], Column]
    whole: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the running aggregate of ``value``, excluding the current row."""
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return self.running(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null ``value`` in the preceding rows."""
    return Scan(
        value,
        running=partial(F.last, ignorenulls=True),
        whole=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        merge=F.coalesce,
    )


def first_after(value: Column) -> Scan:
    """Build a scan for the first non-null ``value`` in the following rows."""
    return Scan(
        value,
        running=partial(F.last, ignorenulls=True),
        whole=lambda sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        merge=F.coalesce,
        looks_ahead=True,
    )


def count_before(condition: Column) -> Scan:
    """Build a scan that counts the preceding rows matching ``condition``."""
    indicator = condition.cast("bigint")
    return Scan(
        indicator,
        running=F.sum,
        whole=lambda _: F.sum(indicator),
        merge=lambda in_slice, cross_slice: F.zeroifnull(in_slice)
        + F.zeroifnull(cross_slice),
    )


class Timeline:
    """Rows grouped by non-null ``key`` and strictly ordered by ``order_by``, with hot keys sliced.

    Slice boundaries come from a sample of ``rows``. They do not affect the results, so ``rows``
    may be a cheap approximation of the data scanned later, such as a log before deduplication.
    """

    def __init__(self, rows: DataFrame, key: str, order_by: Sequence[str]):
        self.key = key
        self.order = list(order_by)
        sort_keys = rows.select(key, *order_by)
        boundaries = sorted(_sample_boundaries(sort_keys, key))
        self.long_keys = sorted({row[key] for row in boundaries})
        self._levels = _build_search_tree(
            [row["cut"] for row in boundaries], sort_keys.schema
        )

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan.

        The result keeps a ``_slice`` column, so scanning it again avoids a second shuffle.
        """
        if SLICE_COLUMN not in rows.columns:
            rows = self._with_slice(rows)
        partition_by = [self.key, SLICE_COLUMN] if self.long_keys else [self.key]
        in_slice = rows.withColumns(
            {
                name: scan.over(scan.value, partition_by, self.order)
                for name, scan in scans.items()
            }
        )
        cross_slice_cols = {name: f"_far_{name}" for name in scans}
        if self.long_keys:
            cross_slice = self._across_slices(rows, scans).withColumnsRenamed(
                cross_slice_cols
            )
            combined = in_slice.join(cross_slice, partition_by, "left")
        else:
            combined = in_slice.withColumns(
                dict.fromkeys(cross_slice_cols.values(), F.lit(None))
            )
        merged = {
            name: scan.merge(F.col(name), F.col(cross_slice_cols[name]))
            for name, scan in scans.items()
        }
        return combined.withColumns(merged).select(*rows.columns, *scans)

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Assign each hot-key row a slice by binary search, counting boundaries at or before it."""
        sort_key = F.when(
            F.col(self.key).isin(self.long_keys), F.struct(self.key, *self.order)
        )
        rows = rows.withColumns({"_here": sort_key, SLICE_COLUMN: F.lit(0)})
        for level in self._levels:
            bit = F.when(F.get(level, SLICE_COLUMN) <= F.col("_here"), 1).otherwise(0)
            rows = rows.withColumn(SLICE_COLUMN, F.col(SLICE_COLUMN) * 2 + bit)
        return rows.drop("_here")

    def _across_slices(self, rows: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Return one row per hot-key slice, aggregating its preceding or following slices."""
        sort_key = F.struct(*self.order)
        slice_summaries = (
            rows.filter(F.col(self.key).isin(self.long_keys))
            .groupBy(self.key, SLICE_COLUMN)
            .agg(*(scan.whole(sort_key).alias(name) for name, scan in scans.items()))
        )
        return slice_summaries.withColumns(
            {
                name: scan.over(F.col(name), [self.key], [SLICE_COLUMN])
                for name, scan in scans.items()
            }
        )


def _sample_boundaries(sort_keys: DataFrame, key: str) -> list[Row]:
    """Sample evenly spaced boundaries within each hot key as JSON, about one per slice."""
    sample = sample_keys(sort_keys)
    if sample is None:
        return []
    step = F.lit(sample.per_slice)
    size = F.size("sampled")
    boundaries = F.transform(
        F.sequence(step, size - 1, step),
        lambda index: F.to_json(F.get("sampled", index), _MICROSECOND_JSON_OPTIONS),
    )
    return (
        sample.rows.groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct(*sort_keys.columns))).alias("sampled")
        )
        .filter(F.isnotnull(key) & (size >= step * 2))
        .select(key, F.posexplode(boundaries).alias("place", "cut"))
        .collect()
    )


def _build_search_tree(boundaries: list[str], schema: StructType) -> list[Column]:
    """Build a binary search tree of sorted boundaries: one constant array per level, root first."""
    strides = (2**power for power in reversed(range(len(boundaries).bit_length())))
    levels = (",".join(boundaries[stride - 1 :: 2 * stride]) for stride in strides)
    return [
        F.from_json(F.lit(f"[{level}]"), ArrayType(schema), _MICROSECOND_JSON_OPTIONS)
        for level in levels
    ]

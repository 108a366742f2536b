"""Helpers for applying vectorized Python functions to a column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caserelay.llm.arrays import lengths_to_offsets, run_start_mask

# Target bytes of text per batch. Processing a batch uses roughly 30 times as much memory.
BATCH_BYTES = 4 << 20

# Per-row overhead added to the text size, so that batches of empty strings are also bounded.
ROW_BYTES = 128


class WorkerSingleton:
    """An object lazily built from broadcast arguments and cached once per Python worker."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def slices(column: pa.Array) -> Iterator[slice]:
    """Split a text or ID list column into slices that exceed ``BATCH_BYTES`` by at most one row."""
    is_list = pa.types.is_list(column.type)
    sizes = pc.list_value_length(column) if is_list else pc.binary_length(column)
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64) * (4 if is_list else 1)
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes + ROW_BYTES)[:-1] // BATCH_BYTES)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(column)]))


def pack_other_columns(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns except ``excluded`` into a struct to avoid name collisions."""
    quoted_names = (
        "`{}`".format(name.replace("`", "``")) for name in df.drop(*excluded).columns
    )
    return F.struct(*map(F.col, quoted_names))


def map_column(
    df: DataFrame,
    source_col: str,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    keep_source: bool = False,
) -> DataFrame:
    """Replace ``source_col`` with the columns in ``schema``, computed per batch by ``batch_fn``.

    Other columns pass through unless an output column has the same name. No shuffle is needed.
    """
    output_schema = StructType.fromDDL(schema)
    output_cols = output_schema.fieldNames()
    passthrough = pack_other_columns(
        df, *output_cols, *([] if keep_source else [source_col])
    )
    packed_df = df.select(
        passthrough.alias("carried"), F.col(source_col).alias("source")
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["source"]):
                columns = [
                    batch["carried"][row_slice],
                    *batch_fn(batch["source"][row_slice]),
                ]
                yield pa.record_batch(columns, names=["carried", *output_cols])

    mapped_df = packed_df.mapInArrow(
        map_batches, StructType([packed_df.schema["carried"], *output_schema])
    )
    return mapped_df.select("carried.*", *output_cols)

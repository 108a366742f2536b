"""Schema-validated snapshot load of the source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caserelay.sources.schemas import CASE_TABLES
from caserelay.sources.tables import ParquetSource
from caserelay.workspace import Workspace


def snapshot_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Copy the five case tables into the store as one snapshot, and profile their columns.

    A missing column or a type mismatch fails the load before anything is written.
    """
    source = ParquetSource(spark, data_dir)
    for name in CASE_TABLES:
        source.verify(name)
    workspace = Workspace(spark, source, work_dir)
    with workspace.store.transaction() as txn:
        workspace.begin_copy(txn, *CASE_TABLES)
        snapshot = txn.replace_all({name: source.read(name) for name in CASE_TABLES})
    return reduce(
        DataFrame.union, (profile_columns(name, df) for name, df in snapshot.items())
    )


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and maximum string length in a single scan."""
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            (F.max(F.length(name)) if dtype == "string" else F.lit(None)).alias(
                "max_chars"
            ),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))

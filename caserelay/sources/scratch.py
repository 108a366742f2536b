"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from caserelay.sources.files import SharedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the library's path in the checkpoint directory, which only local mode may omit."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="caserelay-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/caserelay"


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique output path for a job that was not given a work directory."""
    return f"{get_shared_root(spark)}/work-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for temporary data that is deleted when the application exits."""
    return f"{SharedFolder(spark, get_shared_root(spark)).application_subfolder()}/rows"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, truncating their lineage.

    The result survives executor loss. Unlike a checkpoint, it is columnar and has accurate size
    statistics, which enables column pruning and join strategy selection downstream.
    """
    return _write_and_reload(new_scratch_path(rows.sparkSession), rows)


@contextmanager
def temporary_copy(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so long-running streams do not leak files."""
    spark = rows.sparkSession
    with SharedFolder(spark, get_shared_root(spark)).temporary_subfolder() as temp_dir:
        yield _write_and_reload(f"{temp_dir}/rows", rows, *partition_by)


def _write_and_reload(path: str, rows: DataFrame, *partition_by: str) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

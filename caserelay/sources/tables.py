"""Source tables stored as Parquet, one ``<name>.parquet`` file or folder each."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caserelay.sources.files import SharedFolder
from caserelay.sources.schemas import SCHEMAS


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


class SchemaMismatch(ValueError):
    """A declared column is missing from a source table or has a different type."""


class Source(Protocol):
    """Interface for reading source tables by name."""

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""

    def stamp(self, name: str) -> str | None:
        """Return a fingerprint that changes whenever the table does, or None if unavailable."""


@dataclass(frozen=True)
class ParquetSource:
    """Reader for the Parquet source tables in one folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the table's file or folder."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.read_files(name, [self.path(name)])

    def read_files(self, name: str, paths: list[str]) -> DataFrame:
        """Read the given files with the table's declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def files(self, name: str) -> DataFrame:
        """List the ``path``, ``length`` and ``modificationTime`` of each of the table's files."""
        files_df = self.spark.read.load(
            self.path(name), "binaryFile", recursiveFileLookup=True
        )
        return files_df.drop("content")

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table's files do."""
        return SharedFolder(self.spark, self.path(name)).stamp()

    def verify(self, name: str) -> None:
        """Validate the stored schema against the declared schema.

        Spark fills columns that are missing from the files with nulls, so only this check can
        distinguish a dropped column from an all-null one.
        """
        actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        mismatches = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in self.read(name).dtypes
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")

"""Utilities for small files on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedFolder:
    """A directory on HDFS, an object store or local disk, using the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_folder(self) -> bool:
        """Return whether the path is a directory rather than a single file."""
        return self._files.getFileStatus(self._root).isDirectory()

    def stamp(self) -> str:
        """Return a filename-safe fingerprint for detecting added, removed or rewritten files."""
        summary = self._files.getContentSummary(self._root)
        modified_at = self._files.getFileStatus(self._root).getModificationTime()
        return f"{summary.getFileCount()}-{summary.getLength()}-{modified_at}"

    def count_files(self) -> int:
        """Count files recursively, excluding the top-level ``_SUCCESS`` marker."""
        return self._files.getContentSummary(self._root).getFileCount() - self.exists(
            "_SUCCESS"
        )

    def exists(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._files.exists(self._to_path(self._root, name))

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._to_path(self._root, f"draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(name) and self._files.rename(
            temp_path, self._to_path(self._root, name)
        ):
            return True
        if not self.exists(name):
            raise OSError(f"could not create {name} in {self._root}")
        return False

    def application_subfolder(self) -> str:
        """Create a subdirectory that is deleted when the application exits."""
        subdir = self._new_subfolder()
        self._files.deleteOnExit(subdir)
        return subdir.toString()

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a subdirectory that is deleted when the context exits."""
        subdir = self._new_subfolder()
        try:
            yield subdir.toString()
        finally:
            self._files.delete(subdir, True)

    def _new_subfolder(self):
        subdir = self._to_path(self._root, f"scratch-{uuid4().hex}")
        self._files.mkdirs(subdir)
        return subdir

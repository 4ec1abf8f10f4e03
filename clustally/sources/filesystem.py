"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files: JavaObject = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def has_match(self, pattern: str) -> bool:
        """Return whether a path or glob pattern matches at least one file or directory."""
        return bool(self._files.globStatus(self._path(pattern)))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def row_groups(self, path: str) -> int | None:
        """Return the number of row groups in a Parquet file, or ``None`` for a directory."""
        if not self._files.getFileStatus(self._path(path)).isFile():
            return None
        reader_cls = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        reader = reader_cls.open(self._files.getConf(), self._path(path))
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def names(self, folder: str) -> list[str]:
        """List the names of the entries in a directory."""
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        ]

    def make_folder(self, path: str) -> str:
        """Create a directory and any missing parents, and return its fully qualified path."""
        qualified_path = self._files.makeQualified(self._path(path))
        self._files.mkdirs(qualified_path)
        return qualified_path.toString()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a small file atomically, failing if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another run")

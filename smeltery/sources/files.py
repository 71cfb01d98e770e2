"""File system utilities for any storage Spark is configured to use (HDFS, S3, local, ...)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a streaming reader that picks up new files regardless of their modification time.

    By default Spark silently skips a file that is a week older than the newest one it has seen.
    """
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


class Location:
    """A file or folder accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._as_path(path)
        self._storage = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._storage.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def make_folder(self) -> None:
        self._storage.mkdirs(self._path)

    def new_folder_until_exit(self, prefix: str) -> Location:
        """Create a unique subfolder that is deleted when the application exits."""
        folder = self._new_folder(prefix)
        self._storage.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Create a unique subfolder that is deleted when the ``with`` block exits."""
        folder = self._new_folder(prefix)
        try:
            yield folder
        finally:
            folder.remove()

    def remove(self) -> None:
        """Delete a folder recursively. Only call this on folders created by the current run."""
        self._storage.delete(self._path, True)

    def _new_folder(self, prefix: str) -> Location:
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        return folder

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match ``pattern``."""
        return [match.getPath().toString() for match in self._matches(pattern)]

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this folder matches ``pattern``."""
        return len(self._matches(pattern)) > 0

    def _matches(self, pattern: str):
        return (
            self._storage.globStatus(
                self._as_path(f"{glob_escape(str(self))}/{pattern}")
            )
            or []
        )

    def read_text(self) -> str:
        stream = self._storage.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_file = Location(
            self._spark, f"{self._path.getParent()}/.{uuid.uuid4().hex}.draft"
        )
        stream = self._storage.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename without overwriting. Raises ``FileExistsError`` if the target exists."""
        if target.exists() or not self._storage.rename(self._path, target._path):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"Cannot move {self} to {target}")

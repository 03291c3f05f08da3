"""Parquet write options and utilities for Hadoop-compatible file systems."""

import re
import time
import uuid
from datetime import timedelta

from pyspark.sql import SparkSession

from kerbside.schemas import TIME_FIELDS

_HIGH_CARDINALITY_COLUMNS = (
    "ride_id",
    *TIME_FIELDS,
    *(f"{name}_ts" for name in TIME_FIELDS),
    "message_value",
)

# On event data, Zstandard level 1 is as fast as Snappy and produces 40% smaller files.
# Dictionary encoding only adds overhead for high-cardinality columns.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
}


class Location:
    """A root path on HDFS, an object store or a mounted disk. Methods take relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path_class = getattr(self._java, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(self._settings)

    def _path(self, name: str):
        return self._path_class(self._root, name) if name else self._root

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def is_file(self, name: str = "") -> bool:
        return self._files.isFile(self._path(name))

    def names(self, name: str = "", older_than: timedelta | None = None) -> list[str]:
        """List a directory's immediate children by name, optionally filtered by minimum age."""
        statuses = self._files.listStatus(self._path(name))
        if older_than:
            cutoff_ms = (time.time() - older_than.total_seconds()) * 1_000
            statuses = [
                status
                for status in statuses
                if status.getModificationTime() < cutoff_ms
            ]
        return sorted(status.getPath().getName() for status in statuses)

    def highest_number(self, name: str) -> int | None:
        """Return the highest number among file names such as `7`, `7.json` or `7.compact`."""
        if not self.exists(name):
            return None
        # Fetch the listing as a single string to avoid two Py4J calls per entry.
        statuses = self._files.listStatus(self._path(name))
        paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = getattr(self._java, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        numbers = re.findall(r"/(\d+)(?:\.json|\.compact)?(?:,|}$)", listing)
        return max(map(int, numbers), default=None)

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry in the directory matches the glob pattern."""
        return bool(self._files.globStatus(self._path(pattern)))

    def bytes_in(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def parquet_size(self) -> tuple[int, int]:
        """Return the row count and row group count from this Parquet file's footer."""
        reader_class = getattr(
            self._java, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        reader = reader_class.open(self._settings, self._root)
        try:
            return reader.getRecordCount(), reader.getRowGroups().size()
        finally:
            reader.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        return self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        ):
            return True
        self._files.delete(temp_path, False)
        return False

    def move(self, name: str, target: str) -> None:
        """Move a subdirectory to `target`, which must not already exist."""
        target_path = self._path(target)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._path(name), target_path
        ):
            raise OSError(f"cannot move {name} to {target_path}")

    def remove(self, name: str) -> None:
        """Delete a file or subdirectory. Callers must only pass paths they wrote in this run."""
        self._files.delete(self._path_class(self._root, name), True)

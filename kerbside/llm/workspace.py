"""Operator utilities for staging tables, accessing shared files and shipping code to executors."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from kerbside.session import session_settings
from kerbside.sources.files import Location
from kerbside.sources.scratch import new_scratch_path, temporary_folder

# Small row groups limit writer buffer size when columns hold full documents. Hash columns
# compress better in large plain-encoded pages than with dictionary encoding.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.row.count.limit": str(2**17),
    "parquet.enable.dictionary": "false",
}
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Shuffle files are removed right after the write."""
    spark = df.sparkSession
    with session_settings(spark, _WRITE_CONF):
        df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing to shared scratch storage. The table is kept because results read it."""
    return write_table(df, new_scratch_path(df.sparkSession, "result"))


class Workspace(ExitStack):
    """A temporary folder in shared scratch storage, for tables needed only inside a `with` block."""

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._folder = self.enter_context(temporary_folder(spark))

    def stage(self, df: DataFrame) -> DataFrame:
        return write_table(df, f"{self._folder}/{uuid.uuid4().hex}")


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, once per application."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for filename, source in _iter_source_files(
            resources.files("kerbside"), "kerbside"
        ):
            archive.writestr(filename, source)
    folder = new_scratch_path(spark, "code")
    filename = "kerbside-tasks.zip"
    Location(spark, folder).create(filename, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{filename}")
    _contexts_with_package.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute local, HDFS or object store URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random access."""
    filesystem, path = resolve_file_system(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file on shared storage and rename it to `uri` on success."""
    filesystem, path = resolve_file_system(uri)
    folder, _, filename = path.rpartition("/")
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{filename}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)

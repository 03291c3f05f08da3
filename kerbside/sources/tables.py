"""Parquet and Delta table wrappers, and helpers for opening tables in any supported format."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from kerbside.operators.joins import anti_join
from kerbside.session import session_settings
from kerbside.sources.files import PARQUET_OPTIONS, Location
from kerbside.sources.keyed import KeyedTable
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.versioned import VERSIONS_DIR, Batch, VersionedTable

FORMATS = ("versioned", "parquet", "delta")

_DATA_FILE_GLOB = "{*.parquet,*=*}"
# Session config prefix for passing Delta Lake write options to SQL statements.
_DELTA_WRITE_PREFIX = "spark.databricks.delta.write"
_MIN_ROWS_PER_TASK = 5_000
_MIN_REPARTITION_GAIN = 2


class UnsupportedTableError(ValueError):
    """The table format cannot safely support the requested operation."""


@dataclass(frozen=True)
class ParquetTable:
    """An append-only Parquet file or directory that can be a streaming source or sink.

    Spark cannot split a row group, so a single file may be read by just one task. Jobs that parse
    or rewrite every row set `spread` to repartition such a file across the available cores first.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    spread: bool = False

    def read(self) -> DataFrame:
        """Read the current rows. For a streaming sink, only committed batches are visible."""
        return self._dealt_out(self.spark.read.load(self.path, "parquet", self.schema))

    def read_stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Stream all existing files, then new files as they arrive."""
        path = self.path
        if Location(self.spark, path).is_file():
            # The file stream source accepts a directory or glob, but not a single file path.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        reader = self.spark.readStream.options(**(options or {}))
        return self._dealt_out(reader.load(path, "parquet", self.schema))

    def stream_writer(self, rows: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a streaming append writer, or raise if appending would lose or hide rows.

        Spark's file sink skips batch IDs it has already committed, even under another checkpoint,
        and readers ignore files that are missing from the sink's metadata log.
        """
        sink_batch_id = Location(self.spark, self.path).highest_number(
            "_spark_metadata"
        )
        checkpoint_batch_id = Location(self.spark, checkpoint_dir).highest_number(
            "offsets"
        )
        if sink_batch_id is None:
            has_conflict = checkpoint_batch_id is None and Location(
                self.spark, self.path
            ).has_match(_DATA_FILE_GLOB)
        else:
            has_conflict = (
                checkpoint_batch_id is None or checkpoint_batch_id < sink_batch_id
            )
        if has_conflict:
            raise UnsupportedTableError(
                f"{self.path} is plain Parquet with rows not written under the checkpoint "
                f"{checkpoint_dir}; write to a new folder, or to a versioned or Delta table"
            )
        return rows.writeStream.format("parquet").options(
            path=self.path, **PARQUET_OPTIONS
        )

    def _dealt_out(self, rows: DataFrame) -> DataFrame:
        location = Location(self.spark, self.path)
        if not (self.spread and location.is_file()):
            return rows
        row_count, row_group_count = location.parquet_size()
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
        )
        if num_partitions < _MIN_REPARTITION_GAIN * max(row_group_count, 1):
            return rows
        partition_id = F.col("_metadata.row_index") * num_partitions / row_count
        return rows.repartitionById(num_partitions, partition_id.cast("int"))


@dataclass(frozen=True)
class DeltaTable:
    """A Delta Lake table. The connector manages transactions and must be on the classpath."""

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()

    def exists(self) -> bool:
        return detect_format(self.spark, self.path) == "delta"

    def has_applied(self, batch: Batch | None) -> bool:
        """Always return False; Delta skips already committed batches at write time."""
        return False

    def read(self, version: int | None = None) -> DataFrame:
        options = {} if version is None else {"versionAsOf": version}
        return self.spark.read.load(self.path, "delta", **options)

    def read_where(self, condition: Column) -> DataFrame:
        return self.read().filter(condition)

    def read_stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        return self.spark.readStream.load(self.path, "delta", **(options or {}))

    def create_if_missing(self, template_df: DataFrame) -> None:
        self.spark.createDataFrame([], template_df.schema).write.save(
            self.path, "delta", "ignore"
        )

    def overwrite(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        allow_schema_change: bool = False,
    ) -> None:
        options = {
            "overwriteSchema": allow_schema_change,
            **_transaction_options(batch),
        }
        rows.write.save(self.path, "delta", "overwrite", **options)

    def append(
        self, rows: DataFrame, batch: Batch | None = None, add_columns: bool = False
    ) -> DataFrame:
        rows.write.save(
            self.path,
            "delta",
            "append",
            mergeSchema=add_columns,
            **_transaction_options(batch),
        )
        return rows

    def upsert(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        delete: DataFrame | None = None,
    ) -> None:
        """Delete the keys in `delete` and upsert `rows` in a single MERGE."""
        self.create_if_missing(rows)
        changes = rows.withColumn("_stays", F.lit(True))
        if delete is not None:
            deleted_keys = anti_join(
                delete.select(*self.keys).distinct(), rows, self.keys
            )
            changes = changes.unionByName(deleted_keys, allowMissingColumns=True)
        merge_sql = f"""
            MERGE INTO delta.`{self.path}` stored USING {{changes}} new
            ON {" AND ".join(f"stored.{key} <=> new.{key}" for key in self.keys)}
            WHEN MATCHED AND new._stays THEN UPDATE SET *
            WHEN MATCHED THEN DELETE
            WHEN NOT MATCHED AND new._stays THEN INSERT *"""
        txn_conf = {
            f"{_DELTA_WRITE_PREFIX}.{name}": value
            for name, value in _transaction_options(batch).items()
        }
        with session_settings(changes.sparkSession, txn_conf):
            changes.sparkSession.sql(merge_sql, changes=changes)

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], batch: Batch | None = None
    ) -> None:
        self.overwrite(transform(self.read()), batch)

    def tidy(self, retention: timedelta | None = None) -> None:
        """No-op: Delta expires its own log and provides OPTIMIZE and VACUUM for data files."""


def _transaction_options(batch: Batch | None) -> dict[str, str]:
    return {"txnAppId": batch.writer, "txnVersion": str(batch.number)} if batch else {}


Table = VersionedTable | ParquetTable | DeltaTable
SnapshotTable = VersionedTable | DeltaTable
UpsertTable = KeyedTable | DeltaTable


def detect_format(spark: SparkSession, path: str) -> str | None:
    """Return the table's format (one of `FORMATS`), or None if no table exists at `path`."""
    location = Location(spark, path)
    if not location.exists():
        return None
    if location.is_file() or location.exists("_spark_metadata"):
        return "parquet"
    if location.exists(VERSIONS_DIR):
        return "versioned"
    if location.exists("_delta_log"):
        return "delta"
    return "parquet" if location.has_match(_DATA_FILE_GLOB) else None


def open_table(
    spark: SparkSession,
    path: str,
    default_format: str = "versioned",
    schema: StructType | None = None,
) -> Table:
    """Open a table in its detected format, or in `default_format` if it does not exist yet."""
    table_format = detect_format(spark, path) or default_format
    if table_format == "parquet":
        return ParquetTable(spark, path, schema)
    if table_format == "delta":
        return DeltaTable(spark, path)
    if table_format != "versioned":
        raise ValueError(
            f"unknown table format {table_format!r}; choose from {FORMATS}"
        )
    table = VersionedTable(spark, path)
    keys = table.current().keys
    return KeyedTable(spark, path, keys) if keys else table


def open_snapshot_table(
    spark: SparkSession, path: str, default_format: str = "versioned"
) -> SnapshotTable:
    """Open a table like `open_table`, requiring a format that can be safely overwritten."""
    table = open_table(spark, path, default_format)
    if isinstance(table, ParquetTable):
        raise UnsupportedTableError(
            f"{path} is plain Parquet, which cannot be replaced safely"
        )
    return table


def open_keyed_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    default_format: str = "versioned",
) -> UpsertTable:
    """Open a table like `open_table`, with support for upserts on `keys`."""
    is_delta = isinstance(open_snapshot_table(spark, path, default_format), DeltaTable)
    return (DeltaTable if is_delta else KeyedTable)(spark, path, keys)


def stream_from(table: Table, options: Mapping[str, str] | None = None) -> DataFrame:
    """Stream the table's existing rows and subsequent appends."""
    if isinstance(table, VersionedTable):
        raise UnsupportedTableError(
            f"a stream can follow only Parquet or Delta, not {table.path}"
        )
    return table.read_stream(options)


def create_working_table(spark: SparkSession, name: str) -> VersionedTable:
    """Return a new scratch table under the shared checkpoint directory."""
    return VersionedTable(spark, new_scratch_path(spark, name))


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new scratch table and read them back."""
    table = create_working_table(rows.sparkSession, name)
    table.overwrite(rows)
    return table.read()

"""Versioned Parquet tables with atomic commits and snapshot isolation.

Each write goes to a new folder. Once it succeeds, it is committed by creating a small numbered
manifest that lists the folders in the new table version:

    rides_clean/_versions/2.json
    rides_clean/rows-5be0c1.../part-00000.parquet
    rides_clean/rows-97d2aa.../utc_date=2025-03-01/part-00000.parquet

A failed write leaves the previous version intact, earlier versions remain readable by number,
and a DataFrame stays pinned to the version it was read from. This is the minimum the jobs need
on a cluster without Delta Lake, since Spark's native overwrite deletes old data before writing.
"""

import json
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from kerbside.functions.times import PLAUSIBLE_YEARS, is_plausible_date, utc_date
from kerbside.operators.slots import SLOT_COLUMN
from kerbside.sources.files import PARQUET_OPTIONS, Location

VERSIONS_DIR = "_versions"
_REWRITES_DIR = "_rewrites"

# Spark's partition name for rows with a null date.
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Catch-all partition for out-of-range dates caused by incorrect clocks.
OUT_OF_RANGE_DATE_PARTITION = "stray"

# How long continuous jobs retain replaced files for readers still on an older version.
RETENTION_SECONDS_KEY = "spark.kerbside.retentionSeconds"
_DEFAULT_RETENTION_SECONDS = 3_600
# Summaries are rewritten every batch and take seconds to read, so their retention is much shorter.
SUMMARY_RETENTION = timedelta(minutes=1)
# A folder that no version references after this long is considered orphaned.
MAX_WRITE_DURATION = timedelta(days=1)
MAX_FOLDERS = 32

# Callback that receives the original and rewritten rows, and may raise to abort the commit.
Verifier = Callable[[DataFrame, DataFrame], None]


class SchemaChangeError(ValueError):
    """The incoming schema does not match the table schema."""


class ConcurrentWriteError(RuntimeError):
    """A rewrite conflicts with another job's rewrite of the table."""


@dataclass(frozen=True)
class Batch:
    """An idempotency key for a write. Batch numbers must increase for each writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """The manifest of one table version. Version 0 represents a table with no commits."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    by_date_of: str | None = None
    keys: list[str] = field(default_factory=list)

    @property
    def file(self) -> str:
        return f"{VERSIONS_DIR}/{self.number}.json"

    def folders_of(self, dates: Collection[str] | None) -> list[str]:
        """Return the folders that may contain rows for the given dates."""
        if dates is None:
            return self.folders
        partitions, (min_year, max_year) = {*dates, ""}, PLAUSIBLE_YEARS
        if any(
            name != NULL_DATE_PARTITION
            and not str(min_year) <= name < str(max_year + 1)
            for name in dates
        ):
            partitions.add(OUT_OF_RANGE_DATE_PARTITION)
        return [
            folder
            for folder in self.folders
            if _parse_partition_date(folder) in partitions
        ]

    def dates_before(self, cutoff: date) -> list[str]:
        """Return the date partitions that may contain rows from before the cutoff."""
        earlier_dates = (
            name for name in self.folders_by_date() if name < cutoff.isoformat()
        )
        return [OUT_OF_RANGE_DATE_PARTITION, *earlier_dates]

    def folders_by_date(self) -> dict[str, list[str]]:
        """Group folders by date partition, oldest first. Unpartitioned folders use an empty key."""
        grouped = defaultdict(list)
        for folder in self.folders:
            grouped[_parse_partition_date(folder)].append(folder)
        return grouped


@dataclass
class _TrackedFile:
    """A folder or manifest written by this run, with the versions that added and replaced it."""

    added_in: int
    replaced_in: int | None = None
    replaced_at: float = 0.0


# Keyed by table path, then relative path. Only these files are eligible for cleanup.
_tracked_files: dict[str, dict[str, _TrackedFile]] = defaultdict(dict)


def _parse_partition_date(folder: str) -> str:
    return folder.partition("/utc_date=")[2]


def _date_partition_value(day: Column) -> Column:
    return F.when(~is_plausible_date(day), OUT_OF_RANGE_DATE_PARTITION).otherwise(
        day.cast("string")
    )


def _date_partition_name(day: Column) -> Column:
    return F.coalesce(_date_partition_value(day), F.lit(NULL_DATE_PARTITION))


def distinct_date_partitions(rows: DataFrame, day: Column) -> list[str]:
    """Collect the distinct date partition names. `PLAUSIBLE_YEARS` bounds the result size."""
    return [
        row[0] for row in rows.select(_date_partition_name(day)).distinct().collect()
    ]


class VersionedTable:
    """A versioned table, optionally partitioned by the UTC date of the `by_date_of` column.

    Rows with a `slot` column are sorted by it on write to enable data skipping on that column.
    """

    keys: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str, by_date_of: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.by_date_of = by_date_of
        self._folder = Location(spark, self.path)
        self._newest = Version()

    def exists(self) -> bool:
        return self.current().number > 0

    def current(self) -> Version:
        """Return the latest version."""
        number = self._folder.highest_number(VERSIONS_DIR) or 0
        if number > self._newest.number:
            self._newest = self._load(number)
        return self._newest

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return (
            batch is not None
            and self.current().batches.get(batch.writer, -1) >= batch.number
        )

    def read(
        self, version: int | None = None, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), pruning partitions to `dates` if given."""
        snapshot = self._existing() if version is None else self._load(version)
        rows = self._rows(snapshot.columns, snapshot.folders_of(dates))
        if dates is None or not snapshot.by_date_of:
            return rows
        day = self._date(rows, snapshot.by_date_of)
        return rows.filter(
            _date_partition_name(day).isin(*dates) | day.cast("string").isin(*dates)
        )

    def read_where(self, condition: Column) -> DataFrame:
        """Read current rows matching `condition`. Keyed tables must filter on key columns only."""
        snapshot = self._existing()
        return self._rows(snapshot.columns, snapshot.folders, condition)

    def create_if_missing(self, template_df: DataFrame) -> None:
        """Create an empty table if needed, using the schema of `template_df` without running it."""
        if not self.exists():
            self._publish(template_df, added=[], replaced=[])

    def overwrite(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        allow_schema_change: bool = False,
    ) -> None:
        """Overwrite the table, rejecting schema changes unless `allow_schema_change` is set."""
        if not self.has_applied(batch):
            rows = rows if allow_schema_change else self._conformed(rows)
            self._publish(rows, self._write(rows), replaced=None, batch=batch)

    def append(
        self, rows: DataFrame, batch: Batch | None = None, add_columns: bool = False
    ) -> DataFrame:
        """Append rows and return them read back from the new files to avoid recomputation.

        Missing columns are filled with nulls. New columns are rejected unless `add_columns` is
        set. If this instance has no `by_date_of`, the rows are written unpartitioned, without a
        shuffle, and date partitioning is deferred to the next compaction.
        """
        if self.has_applied(batch):
            return rows
        table_schema = self.current().columns
        missing_columns = {
            name: F.lit(None).cast(dtype)
            for name, dtype in table_schema.items()
            if name not in rows.columns
        }
        rows = self._conformed(rows.withColumns(missing_columns), add_columns)
        added = self._write(rows, dated=bool(self.by_date_of))
        self._publish(rows, added, replaced=[], batch=batch)
        return self._scan(dict(rows.dtypes), added)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        dates: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Replace all rows, or those in the given date partitions, with `transform(rows)`.

        Rows not yet partitioned by date are always passed to `transform`. Rows appended
        concurrently by another job are preserved.
        """
        if not self.has_applied(batch):
            with self._announced_rewrite() as snapshot:
                replaced = snapshot.folders_of(dates)
                rows = self._conformed(
                    transform(self._rows(snapshot.columns, replaced))
                )
                self._publish(rows, self._write(rows), replaced, batch)

    def compact(
        self, max_folders: int = MAX_FOLDERS, verify: Verifier | None = None
    ) -> None:
        """Compact small folders when the folder count exceeds `max_folders`, skipping large ones.

        With `by_date_of`, the limit applies per partition and appended rows are partitioned by date.
        """
        with self._announced_rewrite() as snapshot:
            self._compact(snapshot, max_folders, verify)
        self.discard_replaced()

    def tidy(self, retention: timedelta | None = None) -> None:
        """Compact and clean up after a micro-batch to bound the number of folders and versions.

        Compaction is skipped while another job is rewriting the table, to avoid starving that job.
        """

        def check_no_active_rewrite(*rows: DataFrame) -> None:
            if self._folder.exists(_REWRITES_DIR):
                stale_markers = self._folder.names(
                    _REWRITES_DIR, older_than=MAX_WRITE_DURATION
                )
                if len(self._folder.names(_REWRITES_DIR)) > len(stale_markers):
                    raise ConcurrentWriteError(f"{self.path} is being rewritten")

        if len((snapshot := self.current()).folders_of(())) > MAX_FOLDERS:
            with suppress(ConcurrentWriteError):
                check_no_active_rewrite()
                self._compact(snapshot, MAX_FOLDERS, check_no_active_rewrite)
        self.discard_replaced(retention)

    def discard_replaced(
        self, older_than: timedelta | None = None, keep_versions: int = 1
    ) -> None:
        """Delete files that retained versions no longer need, but only those written by this run.

        By default, files are retained for `spark.kerbside.retentionSeconds` after being replaced.
        """
        if older_than is None:
            retention_seconds = self.spark.conf.get(
                RETENTION_SECONDS_KEY, str(_DEFAULT_RETENTION_SECONDS)
            )
            older_than = timedelta(seconds=float(retention_seconds))
        oldest_retained = self.current().number - max(keep_versions, 1) + 1
        for name, file in list(_tracked_files[self.path].items()):
            is_expired = (
                time.monotonic() - file.replaced_at >= older_than.total_seconds()
            )
            if file.replaced_in and file.replaced_in <= oldest_retained and is_expired:
                self._folder.remove(name)
                _tracked_files[self.path].pop(name, None)

    def unused_paths(
        self, older_than: timedelta = MAX_WRITE_DURATION, keep_versions: int = 1
    ) -> list[str]:
        """List folders that no retained version references, for external storage cleanup.

        Uncommitted folders newer than `older_than` are excluded, as a write may be in progress.
        """
        oldest_retained = self._existing().number - max(keep_versions, 1) + 1
        filename_parts = (
            name.partition(".") for name in self._folder.names(VERSIONS_DIR)
        )
        versions = [
            self._load(int(number))
            for number, _, extension in filename_parts
            if extension == "json"
        ]
        referenced = {
            name
            for version in versions
            if version.number >= oldest_retained
            for name in version.folders
        }
        candidates = {
            name.partition("/")[0] for version in versions for name in version.folders
        }
        candidates.update(self._folder.names(older_than=older_than))
        referenced_parents = {
            folder.partition("/")[0]
            for folder in referenced
            if _parse_partition_date(folder)
        }
        folders = []
        for name in sorted(candidates.intersection(self._folder.names())):
            folders += (
                self._date_folders(name) if name in referenced_parents else [name]
            )
        return [
            f"{self.path}/{name}"
            for name in folders
            if name not in referenced and name[0] != "_"
        ]

    @contextmanager
    def _announced_rewrite(self) -> Iterator[Version]:
        self._existing()
        marker_file = f"{_REWRITES_DIR}/{uuid.uuid4().hex}"
        self._folder.create_text(marker_file, "")
        try:
            yield self.current()
        finally:
            self._folder.remove(marker_file)

    def _compact(
        self, snapshot: Version, max_folders: int, verify: Verifier | None
    ) -> None:
        replaced = []
        for day, folders in snapshot.folders_by_date().items():
            if self.by_date_of and not day:
                replaced += folders
            elif len(folders) > max_folders and (self.by_date_of or not day):
                replaced += self._worth_merging(folders)
        if replaced:
            original_rows = self._rows(snapshot.columns, replaced)
            added = self._merge(snapshot, replaced)
            if verify:
                verify(original_rows, self._rows(snapshot.columns, added))
            self._publish(original_rows, added, replaced)

    def _existing(self) -> Version:
        snapshot = self.current()
        if not snapshot.number:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return snapshot

    def _load(self, number: int) -> Version:
        manifest_file = Version(number).file
        if not self._folder.exists(manifest_file):
            raise FileNotFoundError(f"{self.path} has no version {number}")
        return Version(**json.loads(self._folder.read_text(manifest_file)))

    def _rows(
        self,
        columns: dict[str, str],
        folders: Sequence[str],
        condition: Column | str = "true",
    ) -> DataFrame:
        return self._scan(columns, folders).filter(condition)

    def _scan(self, columns: dict[str, str], folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_columns = (
                F.lit(None).cast(dtype).alias(name) for name, dtype in columns.items()
            )
            return self.spark.range(0).select(*null_columns)
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )

    @staticmethod
    def _date(rows: DataFrame, name: str) -> Column:
        return (
            F.col(name) if rows.schema[name].dataType == DateType() else utc_date(name)
        )

    def _conformed(self, rows: DataFrame, add_columns: bool = False) -> DataFrame:
        table_schema, input_schema = self.current().columns, dict(rows.dtypes)
        if add_columns or not table_schema:
            table_schema = table_schema | {
                name: dtype
                for name, dtype in input_schema.items()
                if name not in table_schema
            }
        mismatches = [
            f"{name} (stored: {table_schema.get(name, 'absent')}, offered: {input_schema.get(name, 'absent')})"
            for name in {**table_schema, **input_schema}
            if table_schema.get(name) != input_schema.get(name)
        ]
        if mismatches:
            raise SchemaChangeError(
                f"columns differ from {self.path}: {', '.join(mismatches)}"
            )
        return rows.select(*table_schema)

    def _worth_merging(self, folders: list[str]) -> list[str]:
        """Skip old folders larger than all newer ones combined, to limit write amplification."""
        sizes = [self._folder.bytes_in(folder) for folder in folders]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return folders[next(candidate_indices, len(folders)) :]

    def _merge(self, snapshot: Version, folders: list[str]) -> list[str]:
        rows = self._in_large_files(self._rows(snapshot.columns, folders))
        return self._write(rows, dated=bool(self.by_date_of))

    @staticmethod
    def _in_large_files(rows: DataFrame) -> DataFrame:
        return (
            rows.repartitionByRange(SLOT_COLUMN)
            if SLOT_COLUMN in rows.columns
            else rows.hint("rebalance")
        )

    def _write(
        self, rows: DataFrame, kind: str = "rows", dated: bool = True
    ) -> list[str]:
        name = f"{kind}-{uuid.uuid4().hex}"
        date_column = self.by_date_of or self.current().by_date_of
        if dated and date_column:
            # Rebalance so that small partitions get one file and large ones are split across tasks.
            rows = rows.withColumn(
                "utc_date", _date_partition_value(self._date(rows, date_column))
            )
            writer = rows.hint("rebalance", "utc_date").write.partitionBy("utc_date")
            writer.options(**PARQUET_OPTIONS).parquet(f"{self.path}/{name}")
            return self._date_folders(name)
        rows = (
            rows.sortWithinPartitions(SLOT_COLUMN)
            if SLOT_COLUMN in rows.columns
            else rows
        )
        rows.write.options(**PARQUET_OPTIONS).parquet(f"{self.path}/{name}")
        return [name]

    def _date_folders(self, name: str) -> list[str]:
        return [
            f"{name}/{partition}"
            for partition in self._folder.names(name)
            if "=" in partition
        ]

    def _publish(
        self,
        template_df: DataFrame,
        added: Sequence[str],
        replaced: Sequence[str] | None,
        batch: Batch | None = None,
    ) -> None:
        """Commit the next version's manifest. `replaced=None` replaces all existing folders."""
        while True:
            base = self.current()
            removed = set(base.folders if replaced is None else replaced)
            if not removed.issubset(base.folders):
                raise ConcurrentWriteError(f"{self.path} was rewritten by another job")
            version = Version(
                number=base.number + 1,
                columns=({} if replaced is None else base.columns)
                | dict(template_df.dtypes),
                folders=[
                    *(name for name in base.folders if name not in removed),
                    *added,
                ],
                batches=base.batches | ({batch.writer: batch.number} if batch else {}),
                by_date_of=self.by_date_of or base.by_date_of,
                keys=list(self.keys),
            )
            if self._folder.create_text(version.file, json.dumps(asdict(version))):
                break
            if self.current().number == base.number:
                raise OSError(f"cannot create {self.path}/{version.file}")
        self._newest = version
        tracked = _tracked_files[self.path]
        referenced = {*version.folders, version.file}
        tracked.update(
            {name: _TrackedFile(version.number) for name in (*added, version.file)}
        )
        for name, file in list(tracked.items()):
            if (
                name not in referenced
                and file.added_in < version.number
                and not file.replaced_in
            ):
                file.replaced_at, file.replaced_in = time.monotonic(), version.number

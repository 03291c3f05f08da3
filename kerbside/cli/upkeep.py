"""Commands for late-arriving data, table maintenance and validation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import schemas
from kerbside.cli import options
from kerbside.cli.options import Arguments, command, path_option, option
from kerbside.plans import (
    current_rides,
    erasure,
    flow,
    incremental,
    loading,
    maintenance,
    publishing,
    repairs,
    snapshot_diff,
)
from kerbside.plans.bronze import with_timestamps
from kerbside.plans.lake import Lake
from kerbside.quality.reconciliation import reconcile
from kerbside.sources.scratch import checkpoint
from kerbside.sources.tables import (
    open_keyed_table,
    open_snapshot_table,
    open_table,
    detect_format,
)
from kerbside.sources.topics import FolderTopic
from kerbside.sources.versioned import MAX_WRITE_DURATION, Batch, VersionedTable

_INITIAL_BRONZE_OPTION = path_option(
    "--bronze", "the bronze table to start from; read on the first run only"
)


def _read_bronze(spark: SparkSession, args: Arguments) -> DataFrame:
    return open_table(spark, args.bronze, schema=schemas.BRONZE_SCHEMA).read()


def _read_event_batch(spark: SparkSession, args: Arguments) -> DataFrame:
    return open_table(spark, args.events, schema=schemas.TRIP_EVENT_SCHEMA).read()


@command("load", options.EVENTS, options.BRONZE)
def load(spark: SparkSession, args: Arguments) -> int:
    """Append a batch of events to bronze, rejecting the batch if any timestamp is malformed."""
    table = open_snapshot_table(spark, args.bronze, args.format)
    validation_report = loading.validate_and_load(
        _read_event_batch(spark, args), table, Batch(args.events)
    )
    validation_report.show(truncate=False)
    return 0 if validation_report.first().load_allowed else 1


@command("merge-rides", _INITIAL_BRONZE_OPTION, options.EVENTS, options.TABLE)
def merge_rides(spark: SparkSession, args: Arguments) -> None:
    """Upsert corrected and missing rides into the current ride state table."""
    if not detect_format(spark, args.table):
        current_rides.build(_read_bronze(spark, args), args.table, args.format)
    rides = open_keyed_table(spark, args.table, current_rides.KEYS)
    current_rides.merge(rides, with_timestamps(_read_event_batch(spark, args)))


@command("backfill-daily", _INITIAL_BRONZE_OPTION, options.EVENTS, options.TABLE)
def backfill_daily(spark: SparkSession, args: Arguments) -> None:
    """Backfill a daily status table with late events, overwriting only the affected dates."""
    if not detect_format(spark, args.table):
        incremental.build_daily_by_date(
            _read_bronze(spark, args), args.table, args.format
        )
    late_events = with_timestamps(_read_event_batch(spark, args))
    daily_table = open_snapshot_table(spark, args.table)
    incremental.backfill_daily(daily_table, late_events, Batch(args.events))


@command(
    "add-hourly",
    _INITIAL_BRONZE_OPTION,
    path_option("--messages", "new messages as Parquet; a path is taken in only once"),
    options.SILVER,
    options.TABLE,
)
def add_hourly(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update silver and an hourly revenue table from new messages."""
    silver = open_snapshot_table(spark, args.silver, args.format)
    job = incremental.IncrementalRevenue(silver, args.table, args.format)
    job.start_from(_read_bronze(spark, args))
    job.apply(FolderTopic(args.messages).read(spark), Batch(args.messages))


@command("deduplicate", options.BRONZE, options.TABLE)
def deduplicate(spark: SparkSession, args: Arguments) -> None:
    """Write a deduplicated copy of bronze with an occurrence count for each event."""
    table = open_snapshot_table(spark, args.table, args.format)
    table.overwrite(maintenance.deduplicate(_read_bronze(spark, args)))


@command(
    "compact",
    option("table", "the location of a versioned table"),
    option(
        "--file-bytes",
        "target file size",
        type=int,
        default=maintenance.TARGET_FILE_BYTES,
    ),
)
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files from streaming appends. Event tables are organized by date."""
    table = open_table(spark, args.table)
    if not isinstance(table, VersionedTable):
        raise SystemExit(f"{args.table} is not a versioned table")
    if "created_at_ts" in table.read().columns and not table.keys:
        maintenance.compact_by_date(table, args.file_bytes)
    else:
        table.compact(max_folders=1, verify=maintenance.require_same_rows)


@command(
    "unused",
    option("table", "the location of a versioned table"),
    option(
        "--older-than",
        "least age in seconds of a failed write (a day); lower it only while no job writes",
        type=options.seconds,
        default=MAX_WRITE_DURATION,
    ),
    option(
        "--keep", "how many of the newest versions stay readable", type=int, default=1
    ),
)
def unused(spark: SparkSession, args: Arguments) -> None:
    """List the directories left by a table's old versions and failed writes."""
    for path in VersionedTable(spark, args.table).unused_paths(
        args.older_than, args.keep
    ):
        print(path)


@command(
    "erase",
    options.ROOT,
    path_option("--passengers", "the pool of registered passengers"),
    path_option("--report", "where the counts are written"),
)
def erase(spark: SparkSession, args: Arguments) -> int:
    """Delete rides of passengers who requested erasure; fail if any file still contains one."""
    passengers = open_table(
        spark, args.passengers, schema=schemas.PASSENGER_SCHEMA
    ).read()
    lake = Lake.at(spark, args.root, args.format)
    report = open_snapshot_table(spark, args.report, args.format)
    report.overwrite(erasure.erase_passengers(lake, passengers))
    if report.read().filter(F.col("rows_left") > 0).isEmpty():
        return 0
    print("NOT finished: remove these folders of earlier runs, then erase again")
    print(*erasure.list_obsolete_paths(lake), sep="\n")
    return 1


@command(
    "archive",
    options.ROOT,
    option(
        "--before",
        "the first UTC date that stays",
        type=date.fromisoformat,
        required=True,
    ),
)
def archive(spark: SparkSession, args: Arguments) -> int:
    """Archive old events from bronze and silver. Gold aggregates still include them."""
    return options.report(
        flow.archive_before(Lake.at(spark, args.root, args.format), args.before)
    )


@command("repair", path_option("--quarantine", "faulty messages"), options.BRONZE)
def repair(spark: SparkSession, args: Arguments) -> None:
    """Repair quarantined messages that have an unambiguous fix and move them into bronze."""
    bronze = open_snapshot_table(spark, args.bronze, args.format)
    repairs.replay(open_snapshot_table(spark, args.quarantine), bronze)


@command(
    "publish", options.ROOT, path_option("--to", "the folder that other tools read")
)
def publish(spark: SparkSession, args: Arguments) -> None:
    """Export bronze, silver and gold as path-based tables. Requires --format parquet or delta."""
    publishing.publish(Lake.at(spark, args.root), args.to, args.format)


@command("reconcile", options.ROOT)
def reconcile_layers(spark: SparkSession, args: Arguments) -> int:
    """Reconcile bronze, silver and gold by day; fail if any day does not balance."""
    daily_report = reconcile(Lake.at(spark, args.root, args.format))
    unbalanced_days = checkpoint(daily_report.filter(~F.col("balanced")))
    if unbalanced_days.isEmpty():
        print("every day balances")
        return 0
    unbalanced_days.orderBy("ride_date").show(truncate=False)
    return 1


@command(
    "diff-drivers",
    option("table", "the location of the driver statistics"),
    option("before", "the earlier version's number", type=int),
    option("after", "the later version's number", type=int),
)
def diff_drivers(spark: SparkSession, args: Arguments) -> None:
    """Show drivers whose metrics differ between two table versions."""
    table = open_snapshot_table(spark, args.table)
    snapshot_diff.changed_drivers(table, args.before, args.after).show(truncate=False)

"""Commands for validated ingestion, offset recovery and streaming tables."""

from pyspark.sql import SparkSession

from kerbside import schemas
from kerbside.cli import options
from kerbside.cli.options import (
    Arguments,
    command,
    path_option,
    option,
    build_stream_run,
)
from kerbside.plans.bronze import decode
from kerbside.plans.lake import Lake
from kerbside.sources.tables import open_snapshot_table, open_table, stream_from
from kerbside.streaming import (
    alerts,
    deduplication,
    ingest,
    matching,
    ride_state,
    sessions,
    summaries,
)

_TOPIC_STREAM_OPTIONS = (*options.TOPIC_OPTIONS, *options.RUN_OPTIONS)

_STREAMING_TABLES = {
    "deduplicated_bronze": deduplication.ingest_once,
    "hourly_revenue": summaries.hourly_revenue,
    "ride_state": ride_state.track_rides,
    "passenger_sessions": sessions.track_sessions,
    "request_matches": matching.match_requests,
    "unanswered_requests": alerts.watch_requests,
}


@command(
    "ingest-validated",
    *_TOPIC_STREAM_OPTIONS,
    options.BRONZE,
    path_option("--quarantine", "faulty messages"),
)
def ingest_validated(spark: SparkSession, args: Arguments) -> None:
    """Stream valid messages into bronze and invalid ones into a quarantine table."""
    bronze = open_snapshot_table(spark, args.bronze, args.format)
    quarantine = open_snapshot_table(spark, args.quarantine, args.format)
    messages = options.topic(args).read_stream(spark)
    ingest.ingest_with_quarantine(
        messages, bronze, quarantine, build_stream_run(args)
    ).awaitTermination()


@command(
    "recover",
    *_TOPIC_STREAM_OPTIONS,
    options.BRONZE,
    path_option("--commits", "the stopped reader's offset log"),
    option(
        "--partitions",
        "the Kafka topic's number of partitions, to seek in it",
        type=int,
    ),
)
def recover(spark: SparkSession, args: Arguments) -> None:
    """Resume ingestion from committed offsets, without the original checkpoint."""
    commits = open_table(
        spark, args.commits, schema=schemas.OFFSET_COMMIT_SCHEMA
    ).read()
    topic = options.topic(args, args.partitions)
    table = open_table(spark, args.bronze, args.format)
    ingest.ingest_from_commits(
        topic, commits, table, build_stream_run(args)
    ).awaitTermination()


@command(
    "live",
    option("name", "which one", choices=[*_STREAMING_TABLES]),
    *_TOPIC_STREAM_OPTIONS,
    options.TABLE,
)
def live_table(spark: SparkSession, args: Arguments) -> None:
    """Maintain a streaming table directly from the topic."""
    messages = options.topic(args).read_stream(spark)
    _STREAMING_TABLES[args.name](
        messages, args.table, build_stream_run(args), args.format
    ).awaitTermination()


@command("live-lake", *_TOPIC_STREAM_OPTIONS, options.ROOT)
def live_lake(spark: SparkSession, args: Arguments) -> None:
    """Stream messages into bronze, silver and gold, as an alternative to ingest and refresh."""
    events = decode(options.topic(args).read_stream(spark))
    lake = Lake.at(spark, args.root, args.format)
    ingest.stream_to_lake(events, lake, build_stream_run(args)).awaitTermination()


@command("live-silver", options.BRONZE, options.SILVER, *options.RUN_OPTIONS)
def live_silver(spark: SparkSession, args: Arguments) -> None:
    """Clean rows appended to a Parquet or Delta bronze table and stream them into silver."""
    bronze = stream_from(open_table(spark, args.bronze, schema=schemas.BRONZE_SCHEMA))
    table = open_table(spark, args.silver, args.format)
    ingest.stream_to_silver(bronze, table, build_stream_run(args)).awaitTermination()


@command(
    "live-drivers",
    *_TOPIC_STREAM_OPTIONS,
    path_option("--history", "earlier bronze rows"),
    options.TABLE,
)
def live_drivers(spark: SparkSession, args: Arguments) -> None:
    """Bootstrap driver statistics from history, then update them from the message stream."""
    history = open_table(spark, args.history, schema=schemas.BRONZE_SCHEMA).read()
    messages = options.topic(args).read_stream(spark)
    run = build_stream_run(args)
    summaries.driver_stats(
        messages, history, args.table, run, args.format
    ).awaitTermination()


@command(
    "live-vehicles",
    *_TOPIC_STREAM_OPTIONS,
    path_option("--drivers", "registered drivers"),
    options.TABLE,
)
def live_vehicles(spark: SparkSession, args: Arguments) -> None:
    """Update the daily status summary per vehicle class from the message stream."""
    drivers = open_table(spark, args.drivers, schema=schemas.DRIVER_SCHEMA)
    messages = options.topic(args).read_stream(spark)
    run = build_stream_run(args)
    stream = summaries.vehicle_status_daily(
        messages, drivers, args.table, run, args.format
    )
    stream.awaitTermination()


@command(
    "live-demand",
    *_TOPIC_STREAM_OPTIONS,
    options.TABLE,
    path_option("--set-aside", "mistimed requests"),
)
def live_demand(spark: SparkSession, args: Arguments) -> None:
    """Count requests in sliding windows, quarantining those with out-of-range event times."""
    quarantine = open_snapshot_table(spark, args.set_aside, args.format)
    messages = options.topic(args).read_stream(spark)
    run = build_stream_run(args)
    summaries.sliding_demand(
        messages, args.table, quarantine, run, args.format
    ).awaitTermination()

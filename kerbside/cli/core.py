"""Commands for the main pipeline, from messages through bronze, silver and gold."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from kerbside import schemas
from kerbside.cli import options
from kerbside.cli.options import Arguments, command, path_option, option
from kerbside.plans import bronze, flow, gold, inspection, refresh, silver, synthetic
from kerbside.plans.lake import Lake
from kerbside.sources.tables import open_snapshot_table, open_table
from kerbside.streaming.ingest import ingest
from kerbside.streaming.runs import StreamRun

_REFRESH_INTERVAL_OPTION = option(
    "--every",
    "keep going, and refresh at this many seconds' interval (60 if no number follows)",
    type=options.seconds,
    nargs="?",
    const=refresh.REFRESH_INTERVAL,
)


@command(
    "ingest",
    *options.TOPIC_OPTIONS,
    options.BRONZE,
    *options.RUN_OPTIONS,
    option("--zone", "the zone of times sent without one", default="UTC"),
)
def ingest_messages(spark: SparkSession, args: Arguments) -> None:
    """Stream every message from the start of the topic into bronze."""
    messages = options.topic(args).read_stream(spark)
    table = open_table(spark, args.bronze, args.format)
    ingest(
        messages, table, options.build_stream_run(args), args.zone
    ).awaitTermination()


@command(
    "silver",
    options.BRONZE,
    options.SILVER,
    path_option("--rejects", "also keep the dropped rows here", required=False),
)
def rebuild_silver(spark: SparkSession, args: Arguments) -> None:
    """Rebuild silver from bronze."""
    silver.rebuild(
        open_table(spark, args.bronze, schema=schemas.BRONZE_SCHEMA),
        open_snapshot_table(spark, args.silver, args.format),
        open_snapshot_table(spark, args.rejects, args.format) if args.rejects else None,
    )


@command(
    "gold",
    option("name", "which table", choices=list(gold.TABLES)),
    options.SILVER,
    options.TABLE,
)
def rebuild_gold(spark: SparkSession, args: Arguments) -> None:
    """Rebuild one gold table from silver and show its first rows."""
    table = open_snapshot_table(spark, args.table, args.format)
    gold.rebuild_and_show(args.name, open_table(spark, args.silver).read(), table)


@command("refresh", options.ROOT, options.RETRY_WAIT, _REFRESH_INTERVAL_OPTION)
def refresh_lake(spark: SparkSession, args: Arguments) -> int | None:
    """Rebuild silver and then the three gold tables."""
    lake = Lake.at(spark, args.root, args.format)
    retry = refresh.RetryPolicy(wait=args.retry_wait)
    if args.every is None:
        return options.report(refresh.refresh(lake, retry))
    for results in refresh.refresh_periodically(lake, args.every, retry):
        options.report(results)
    return None


@command(
    "run",
    *options.TOPIC_OPTIONS,
    options.ROOT,
    options.RETRY_WAIT,
    _REFRESH_INTERVAL_OPTION,
)
def run_flow(spark: SparkSession, args: Arguments) -> int | None:
    """Ingest new messages, then refresh silver and gold."""
    lake = Lake.at(spark, args.root, args.format)
    retry = refresh.RetryPolicy(wait=args.retry_wait)
    messages = options.topic(args).read_stream(spark)
    if args.every is None:
        return options.report(flow.catch_up(messages, lake, retry))
    stream = ingest(messages, lake.bronze, StreamRun(lake.checkpoint))
    for results in flow.refresh_while_streaming(stream, lake, args.every, retry):
        options.report(results)
    return None


@command(
    "inspect",
    option("table", "the location of any table"),
    option("--rows", "how many rows to show", type=int, default=10),
    option(
        "--order-by",
        "columns to sort by; events show newest first",
        nargs="+",
        default=[],
    ),
)
def inspect_table(spark: SparkSession, args: Arguments) -> None:
    """Show a table's first rows (untruncated), schema and row count."""
    df = open_table(spark, args.table).read()
    if "created_at_ts" in df.columns and not args.order_by:
        inspection.show_latest(df, args.rows)
    else:
        inspection.show(df, args.rows, args.order_by)
    print(f"{df.count()} rows")


@command("replay", options.BRONZE, *options.TOPIC_OPTIONS)
def replay(spark: SparkSession, args: Arguments) -> None:
    """Send stored events to a topic as JSON messages."""
    events = open_table(spark, args.bronze, schema=schemas.BRONZE_SCHEMA).read()
    options.topic(args).send(bronze.encode(events))


@command(
    "generate",
    *options.TOPIC_OPTIONS,
    path_option(
        "--drivers",
        "registered drivers to use instead of invented ones",
        required=False,
    ),
    path_option("--passengers", "registered passengers to use instead", required=False),
    option("--per-passenger", "events for each passenger", type=int, default=3),
)
def generate(spark: SparkSession, args: Arguments) -> None:
    """Generate synthetic trip events for the past hour and send them to a topic."""
    drivers, passengers = (
        (
            open_table(spark, path).read()
            if path
            else synthetic.generate_id_pool(spark, id_column)
        )
        for path, id_column in (
            (args.drivers, "driver_id"),
            (args.passengers, "passenger_id"),
        )
    )
    duration = timedelta(hours=1)
    start = datetime.now(UTC) - duration
    events = synthetic.generate_trip_events(
        drivers, passengers, start, duration, args.per_passenger
    )
    options.topic(args).send(bronze.encode(events))

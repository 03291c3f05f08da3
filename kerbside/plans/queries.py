"""Batch jobs over the input tables. Each job builds its tables in a new scratch directory."""

from collections.abc import Mapping
from datetime import UTC, date, datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.payloads import payload_text
from kerbside.plans import (
    bronze,
    current_rides,
    erasure,
    flow,
    gold,
    incremental,
    inspection,
    loading,
    local_time,
    maintenance,
    publishing,
    silver,
    snapshot_diff,
    synthetic,
)
from kerbside.plans.lake import Lake
from kerbside.plans.refresh import refresh, require_success
from kerbside.schemas import TRIP_EVENT_SCHEMA
from kerbside.sources.inputs import Inputs, input_table, read_input, stream_input
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.tables import Table, create_working_table, materialize
from kerbside.sources.topics import FolderTopic
from kerbside.sources.versioned import Batch

_GOLD_KEYS = ("table_name", "event_hour", "driver_id", "ride_date", "status")


def _bronze_table(spark: SparkSession, data: Inputs) -> Table:
    return input_table(spark, data, "bronze_rides", spread=True)


def silver_rides_clean(spark: SparkSession, data: Inputs) -> DataFrame:
    """Rebuild silver: add duration and price bucket, and drop rows without a positive duration."""
    table = create_working_table(spark, "rides_clean")
    silver.rebuild(_bronze_table(spark, data), table)
    return table.read()


def silver_rejected_rides(spark: SparkSession, data: Inputs) -> DataFrame:
    """Rebuild silver and return the rejected rows with their rejection reasons."""
    silver_table = create_working_table(spark, "rides_clean")
    rejects_table = create_working_table(spark, "rides_rejected")
    silver.rebuild(_bronze_table(spark, data), silver_table, rejects_table)
    return rejects_table.read().select(
        "ride_id",
        "driver_id",
        "status",
        "start_time",
        "end_time",
        "created_at_ts",
        "ride_duration_minutes",
        "reason",
    )


def _rebuild_gold(spark: SparkSession, data: Inputs, name: str) -> DataFrame:
    silver_df = silver_rides_clean(spark, data)
    return gold.rebuild_and_show(name, silver_df, create_working_table(spark, name))


def gold_hourly_revenue(spark: SparkSession, data: Inputs) -> DataFrame:
    """Rebuild hourly ride counts, revenue, average price and status counts from stored silver."""
    return _rebuild_gold(spark, data, "hourly_revenue")


def gold_driver_stats(spark: SparkSession, data: Inputs) -> DataFrame:
    """Rebuild ride counts, revenue, averages and completion rate per driver from stored silver."""
    return _rebuild_gold(spark, data, "driver_stats")


def gold_ride_status_daily(spark: SparkSession, data: Inputs) -> DataFrame:
    """Rebuild counts and averages per date and status from stored silver."""
    return _rebuild_gold(spark, data, "ride_status_daily")


def refresh_silver_and_gold(spark: SparkSession, data: Inputs) -> DataFrame:
    """Refresh silver and the three gold tables, and return their row and ride counts."""
    bronze_table = _bronze_table(spark, data)
    lake = Lake.at(spark, new_scratch_path(spark, "lake"), bronze=bronze_table)
    require_success(refresh(lake))
    return lake.sizes()


def messages_to_gold(spark: SparkSession, data: Inputs) -> DataFrame:
    """Run the pipeline end to end from raw messages, and return the union of the gold tables."""
    lake = Lake.at(spark, new_scratch_path(spark, "lake"))
    require_success(flow.catch_up(stream_input(spark, data, "ride_messages"), lake))
    return _union_gold_tables(
        {name: table.read() for name, table in lake.gold.items()},
        "total_rides",
        "avg_price",
    )


def _union_gold_tables(tables: Mapping[str, DataFrame], *measures: str) -> DataFrame:
    labeled_dfs = (
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    )
    return combined_df.select(*_GOLD_KEYS, *measures)


def inspect_bronze(spark: SparkSession, data: Inputs) -> DataFrame:
    """Show the ten latest bronze rows and the table's schema."""
    return inspection.show_latest(read_input(spark, data, "bronze_rides"), 10)


def inspect_silver(spark: SparkSession, data: Inputs) -> DataFrame:
    """Show three rows of the silver table, and return its column metadata and row count."""
    silver_df = silver_rides_clean(spark, data)
    inspection.show(silver_df, 3)
    return inspection.describe(silver_df)


def inspect_gold_hourly_revenue(spark: SparkSession, data: Inputs) -> DataFrame:
    """Show the first 40 hours of the stored hourly revenue table and its schema."""
    table = create_working_table(spark, "hourly_revenue")
    gold.rebuild(
        "hourly_revenue", silver.clean(read_input(spark, data, "bronze_rides")), table
    )
    return inspection.show(table.read(), 40, ["event_hour"])


def ride_message_encode(spark: SparkSession, data: Inputs) -> DataFrame:
    """Replay bronze into a topic as JSON messages, then read them back and decode them."""
    topic = FolderTopic(new_scratch_path(spark, "replay"))
    topic.send(bronze.encode(_bronze_table(spark, data).read()))
    decoded_df = bronze.parse_messages(topic.read(spark), keep=["message_value"])
    return decoded_df.select(
        *TRIP_EVENT_SCHEMA.names, payload_text().alias("message_json")
    )


def synthesize_trip_events(
    spark: SparkSession, data: Inputs, day: date = date(2025, 4, 14)
) -> DataFrame:
    """Generate one day of synthetic trip events for the registered drivers and passengers."""
    return synthetic.generate_trip_events(
        read_input(spark, data, "driver_pool"),
        read_input(spark, data, "passenger_pool"),
        start=datetime.combine(day, time(tzinfo=UTC)),
    )


def event_time_validation(spark: SparkSession, data: Inputs) -> DataFrame:
    """Validate the backfill batch's timestamps, and load it only if none is malformed."""
    events = read_input(spark, data, "ride_backfill")
    return loading.validate_and_load(
        events, create_working_table(spark, "bronze"), Batch("ride_backfill")
    )


def hourly_revenue_in_zone(
    spark: SparkSession, data: Inputs, zone: str = "America/New_York"
) -> DataFrame:
    """Compute hourly revenue, interpreting timezone-naive timestamps as local time in `zone`."""
    return local_time.hourly_revenue(_bronze_table(spark, data).read(), zone)


def bronze_deduplicate(spark: SparkSession, data: Inputs) -> DataFrame:
    """Write a deduplicated copy of bronze with each event's occurrence count."""
    bronze_df = read_input(spark, data, "bronze_rides")
    return materialize(maintenance.deduplicate(bronze_df), "bronze_deduplicated")


def _read_backfill(spark: SparkSession, data: Inputs) -> DataFrame:
    return bronze.with_timestamps(read_input(spark, data, "ride_backfill"))


def ride_backfill_upsert(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build a table of each ride's latest state, then upsert the corrected and missing rides."""
    history_df = read_input(spark, data, "bronze_rides")
    rides_table = current_rides.build(
        history_df, new_scratch_path(spark, "current_rides")
    )
    current_rides.merge(rides_table, _read_backfill(spark, data))
    output_columns = (
        "ride_id",
        "driver_id",
        "status",
        "price",
        "created_at_ts",
        "outcome",
    )
    return rides_table.read().select(*output_columns)


def gold_hourly_incremental(
    spark: SparkSession, data: Inputs, increments: int = 2
) -> DataFrame:
    """Build silver and hourly revenue from bronze, then apply the messages incrementally."""
    job = incremental.IncrementalRevenue(
        create_working_table(spark, "rides_clean"),
        new_scratch_path(spark, "hourly_revenue"),
    )
    job.start_from(_bronze_table(spark, data).read())
    backlog_df = read_input(spark, data, "ride_messages", spread=True)
    for batch_id, messages in enumerate(
        incremental.split_by_send_time(backlog_df, increments)
    ):
        job.apply(messages, Batch("ride_messages", batch_id))
    return job.read()


def gold_daily_backfill(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build the daily status table, then rewrite the date partitions affected by the backfill."""
    history_df = read_input(spark, data, "bronze_rides")
    daily_table = incremental.build_daily_by_date(
        history_df, new_scratch_path(spark, "ride_status_daily")
    )
    incremental.backfill_daily(
        daily_table, _read_backfill(spark, data), Batch("ride_backfill")
    )
    return daily_table.read().select(*gold.ride_status_daily().columns, "rewritten")


def gold_driver_snapshot_diff(spark: SparkSession, data: Inputs) -> DataFrame:
    """Write driver statistics before and after the backfill, and compare the two versions."""
    history_df = read_input(spark, data, "bronze_rides")
    table = create_working_table(spark, "driver_stats")
    for df in (history_df, history_df.unionByName(_read_backfill(spark, data))):
        gold.rebuild("driver_stats", silver.clean(df), table)
    return snapshot_diff.changed_drivers(table, before=1, after=2)


def _build_lake_with_history(spark: SparkSession, data: Inputs) -> Lake:
    lake = Lake.at(spark, new_scratch_path(spark, "lake"))
    lake.bronze.append(_bronze_table(spark, data).read())
    return lake


def passenger_erasure(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build a lake from a copy of bronze, then apply passenger erasure requests."""
    lake = _build_lake_with_history(spark, data)
    require_success(refresh(lake))
    return erasure.erase_passengers(lake, read_input(spark, data, "passenger_pool"))


def bronze_retention_archive(
    spark: SparkSession, data: Inputs, cutoff: date = date(2025, 3, 10)
) -> DataFrame:
    """Archive old events, append the backfill, and refresh gold without reading archived events."""
    lake = _build_lake_with_history(spark, data)
    lake.archive.take_from(lake.bronze, cutoff)
    lake.bronze.append(_read_backfill(spark, data))
    require_success(refresh(lake))
    current_df = _union_gold_tables(
        {name: table.read() for name, table in lake.gold.items()},
        "total_rides",
        "avg_price",
    )
    archived_df = _union_gold_tables(
        {name: lake.archive.sums(name, moves=1) for name in lake.gold}, "total_rides"
    )
    archived_df = archived_df.withColumnRenamed("total_rides", "archived_rides")
    grouped = current_df.unionByName(archived_df, allowMissingColumns=True).groupBy(
        *_GOLD_KEYS
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in ("total_rides", "archived_rides", "avg_price")
    )
    return grouped.agg(*agg_exprs).fillna(0, "archived_rides")


def publish_open_tables(
    spark: SparkSession, data: Inputs, table_format: str = "parquet"
) -> DataFrame:
    """Publish all layers before and after the backfill, then profile the published tables."""
    lake = _build_lake_with_history(spark, data)
    root = new_scratch_path(spark, "published")
    require_success(refresh(lake))
    publishing.publish(lake, root, table_format)
    lake.bronze.append(_read_backfill(spark, data))
    require_success(refresh(lake))
    publishing.publish(lake, root, table_format)
    return publishing.describe(spark, root, table_format)

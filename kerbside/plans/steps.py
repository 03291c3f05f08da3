"""Individual transformations from raw message to gold metric, each runnable on the input tables.

Use these to trace an unexpected gold metric back to its source. They reuse the same expressions
as the production jobs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import rides
from kerbside.functions.payloads import payload_text
from kerbside.functions.times import utc_date, utc_hour
from kerbside.operators.scans import scan_in_ranges, sum_before
from kerbside.operators.summaries import Summary
from kerbside.plans import bronze, gold, inspection, silver
from kerbside.schemas import TIME_FIELDS, TRIP_EVENT_SCHEMA
from kerbside.sources.inputs import Inputs, read_input


def _read_bronze(spark: SparkSession, data: Inputs) -> DataFrame:
    return read_input(spark, data, "bronze_rides")


def _read_messages(spark: SparkSession, data: Inputs) -> DataFrame:
    return read_input(spark, data, "ride_messages")


def _build_silver(spark: SparkSession, data: Inputs) -> DataFrame:
    return silver.clean(_read_bronze(spark, data))


def _count_rows_per_group(summary: Summary, rows: DataFrame) -> DataFrame:
    return summary.compute(rows).select(*summary.keys, "total_rides")


def _compute_driver_measure(name: str, rows: DataFrame, **keys: Column) -> DataFrame:
    return Summary(keys, {name: gold.driver_stats().measures[name]}).compute(rows)


def _compute_sort_positions(summary: Summary, rows: DataFrame) -> DataFrame:
    keys = list(summary.keys)
    numbered = scan_in_ranges(
        summary.compute(rows).select(keys), [], keys, n=sum_before(F.lit(1))
    )
    return numbered.select((F.col("n") + 1).alias("position"), *keys).orderBy(
        "position"
    )


def src_table_scan(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the ride ID, driver ID, status and price of each bronze row."""
    return _read_bronze(spark, data).select("ride_id", "driver_id", "status", "price")


def decode_value_text(spark: SparkSession, data: Inputs) -> DataFrame:
    """Decode each message payload as text, returning null for invalid UTF-8."""
    text = F.try_validate_utf8(payload_text()).alias("json_str")
    return _read_messages(spark, data).select("partition_id", "message_offset", text)


def decode_json(spark: SparkSession, data: Inputs) -> DataFrame:
    """Parse each message's ride ID, status, distance and price using the declared schema."""
    fields = ["ride_id", "status", "distance_km", "price"]
    return bronze.parse_messages(_read_messages(spark, data), fields=fields).select(
        fields
    )


def decode_flatten(spark: SparkSession, data: Inputs) -> DataFrame:
    """Flatten all nine fields of each message into columns."""
    return bronze.parse_messages(_read_messages(spark, data)).select(
        TRIP_EVENT_SCHEMA.names
    )


def cast_event_times(spark: SparkSession, data: Inputs) -> DataFrame:
    """Cast the three time fields of each message to timestamps."""
    events = bronze.decode(
        _read_messages(spark, data), fields=["ride_id", *TIME_FIELDS]
    )
    return events.select("ride_id", *(f"{name}_ts" for name in TIME_FIELDS))


def epoch_seconds(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each bronze row's start and end in the whole epoch seconds used for its duration."""
    epochs = (
        F.unix_seconds(f"{name}_time_ts").alias(f"{name}_epoch")
        for name in ("start", "end")
    )
    return _read_bronze(spark, data).select("ride_id", *epochs)


def ride_duration(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the duration of each bronze row before filtering."""
    return silver.enrich(_read_bronze(spark, data)).select(
        "ride_id", "ride_duration_minutes"
    )


def valid_duration_filter(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the durations that pass the silver filter."""
    return _build_silver(spark, data).select("ride_id", "ride_duration_minutes")


def price_bucket(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the price bucket of each bronze row."""
    return silver.enrich(_read_bronze(spark, data)).select(
        "ride_id", "price", "price_bucket"
    )


def event_hour(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the UTC hour used to group each silver row."""
    return _build_silver(spark, data).select(
        "ride_id", utc_hour("created_at_ts").alias("event_hour")
    )


def ride_date(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the UTC date used to group each silver row."""
    return _build_silver(spark, data).select(
        "ride_id", utc_date("created_at_ts").alias("ride_date")
    )


def status_flag(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each silver row's flags for the completed and requested counts."""
    flags = (
        rides.status_flag(name).alias(f"is_{name}")
        for name in ("completed", "requested")
    )
    return _build_silver(spark, data).select("ride_id", *flags)


def completion_rate(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each driver's completion rate with the completed and total ride counts."""
    drivers = gold.driver_stats().compute(_build_silver(spark, data))
    return drivers.select(
        "driver_id", "completed_rides", "total_rides", "completion_rate"
    )


def group_by_driver(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count silver rows per driver."""
    return _count_rows_per_group(gold.driver_stats(), _build_silver(spark, data))


def group_by_hour(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count silver rows per hour."""
    return _count_rows_per_group(gold.hourly_revenue(), _build_silver(spark, data))


def group_by_date_status(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count silver rows per date and status."""
    return _count_rows_per_group(gold.ride_status_daily(), _build_silver(spark, data))


def agg_total_rides(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the silver row count, which `total_rides` must sum to in every gold table."""
    return inspection.row_count(_build_silver(spark, data)).toDF("total_rides")


def agg_total_revenue(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each status's contribution to the reported revenue."""
    return _compute_driver_measure(
        "total_revenue", _build_silver(spark, data), status=F.col("status")
    )


def agg_avg_price(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the average price per status."""
    return _compute_driver_measure(
        "avg_price", _build_silver(spark, data), status=F.col("status")
    )


def agg_avg_distance(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the average distance per status."""
    return _compute_driver_measure(
        "avg_distance_km", _build_silver(spark, data), status=F.col("status")
    )


def agg_avg_duration(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the average duration per status."""
    silver_df = _build_silver(spark, data)
    return _compute_driver_measure(
        "avg_ride_duration_minutes", silver_df, status=F.col("status")
    )


def count_status_zero_filled(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count completed rides per hour with the driver table's logic: 0 if all statuses are null."""
    silver_df = _build_silver(spark, data)
    return _compute_driver_measure(
        "completed_rides", silver_df, event_hour=utc_hour("created_at_ts")
    )


def count_status_null_preserving(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count statuses per hour with the hourly table's logic: null if all statuses are null."""
    hourly = gold.hourly_revenue().compute(_build_silver(spark, data))
    return hourly.select("event_hour", "completed_rides", "requested_rides")


def sort_by_hour(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the sort position of each hour in the hourly table."""
    return _compute_sort_positions(gold.hourly_revenue(), _build_silver(spark, data))


def sort_by_date_status(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the sort position of each date and status in the daily table."""
    return _compute_sort_positions(gold.ride_status_daily(), _build_silver(spark, data))


def preview_top_n(
    spark: SparkSession, data: Inputs, count: int = gold.PREVIEW_ROWS
) -> DataFrame:
    """Preview the oldest silver events to expose null timestamps and clock resets."""
    events = _build_silver(spark, data).select("ride_id", "created_at_ts")
    return inspection.first_rows(events, ["created_at_ts", "ride_id"], count).drop(
        "position"
    )


def table_row_count(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the silver row count."""
    return inspection.row_count(_build_silver(spark, data))


def table_schema_report(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report the stored bronze table's schema and size."""
    return inspection.describe(_read_bronze(spark, data))

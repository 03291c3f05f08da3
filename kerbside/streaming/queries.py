"""Streaming jobs that process all available input and return their output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.plans import gold, repairs
from kerbside.schemas import POSITION_COLUMNS
from kerbside.sources.inputs import (
    Inputs,
    input_table,
    input_topic,
    read_input,
    stream_input,
)
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.tables import (
    ParquetTable,
    SnapshotTable,
    open_table,
    create_working_table,
)
from kerbside.streaming import (
    alerts,
    deduplication,
    ingest,
    matching,
    ride_state,
    sessions,
    summaries,
)
from kerbside.streaming.runs import StreamRun


def _read_message_stream(spark: SparkSession, data: Inputs) -> DataFrame:
    return input_topic(data).read_stream(spark)


def _create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(new_scratch_path(spark, "checkpoint"), until_caught_up=True)


def _create_sink(spark: SparkSession, name: str) -> ParquetTable:
    return ParquetTable(spark, new_scratch_path(spark, name))


def src_message_stream(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the topic, partition and offset of every message read from the source."""
    sink = _create_sink(spark, "positions")
    positions = _read_message_stream(spark, data).select("topic", *POSITION_COLUMNS)
    _create_stream_run(spark).append(positions, sink).awaitTermination()
    return sink.read()


def src_stream_earliest(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the offset range per partition read by a stream that starts without a checkpoint."""
    return (
        src_message_stream(spark, data)
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("message_offset").alias("first_offset"),
            F.max("message_offset").alias("last_offset"),
        )
    )


def bronze_ingest(spark: SparkSession, data: Inputs) -> DataFrame:
    """Decode every message using the declared schema and append it to bronze."""
    bronze = _create_sink(spark, "bronze")
    ingest.ingest(
        _read_message_stream(spark, data), bronze, _create_stream_run(spark)
    ).awaitTermination()
    return bronze.read()


def sink_stream_append(spark: SparkSession, data: Inputs) -> DataFrame:
    """Ingest into a versioned bronze table that supports later compaction and erasure."""
    bronze = create_working_table(spark, "bronze")
    ingest.ingest(
        _read_message_stream(spark, data), bronze, _create_stream_run(spark)
    ).awaitTermination()
    return bronze.read().select("ride_id", "status", "price")


def sink_stream_resume(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count bronze rows per ride after running ingestion twice with the same checkpoint."""
    bronze = _create_sink(spark, "bronze")
    run = _create_stream_run(spark)
    for _ in range(2):
        ingest.ingest(_read_message_stream(spark, data), bronze, run).awaitTermination()
    return bronze.read().groupBy("ride_id").agg(F.count("*").alias("copies"))


def _ingest_bronze_and_quarantine(
    spark: SparkSession, data: Inputs
) -> tuple[SnapshotTable, SnapshotTable]:
    bronze = create_working_table(spark, "bronze")
    quarantine = create_working_table(spark, "quarantine")
    messages = _read_message_stream(spark, data)
    ingest.ingest_with_quarantine(
        messages, bronze, quarantine, _create_stream_run(spark)
    ).awaitTermination()
    return bronze, quarantine


def ingest_quarantine(spark: SparkSession, data: Inputs) -> DataFrame:
    """Ingest with validation and return the quarantined messages with their rejection reasons."""
    _, quarantine = _ingest_bronze_and_quarantine(spark, data)
    payload_size = F.length("message_value").cast("long").alias("value_bytes")
    return quarantine.read().select(*POSITION_COLUMNS, "reason", payload_size)


def quarantine_replay(spark: SparkSession, data: Inputs) -> DataFrame:
    """Repair quarantined messages that have an unambiguous fix and replay them into bronze."""
    bronze, quarantine = _ingest_bronze_and_quarantine(spark, data)
    quarantined = quarantine.read().select(*POSITION_COLUMNS, "reason")
    repairs.replay(quarantine, bronze)
    output_columns = (
        "ride_id",
        "distance_km",
        "price",
        "start_time_ts",
        "end_time_ts",
        "created_at_ts",
    )
    replayed = bronze.read().select(
        *POSITION_COLUMNS, F.lit(True).alias("replayed"), *output_columns
    )
    return quarantined.join(replayed, list(POSITION_COLUMNS), "left").fillna(
        False, "replayed"
    )


def bronze_recover_from_offsets(spark: SparkSession, data: Inputs) -> DataFrame:
    """Resume ingestion from the offsets committed by a stopped consumer."""
    bronze = create_working_table(spark, "bronze")
    commits = read_input(spark, data, "offset_commits")
    topic = input_topic(data)
    ingest.ingest_from_commits(
        topic, commits, bronze, _create_stream_run(spark)
    ).awaitTermination()
    output_columns = ("ride_id", "driver_id", "status", "price", "created_at_ts")
    return bronze.read().select(*POSITION_COLUMNS, *output_columns)


def stream_silver_rides(spark: SparkSession, data: Inputs) -> DataFrame:
    """Clean a stream of bronze rows and append them to silver."""
    silver = _create_sink(spark, "rides_clean")
    bronze_df = stream_input(spark, data, "bronze_rides")
    ingest.stream_to_silver(
        bronze_df, silver, _create_stream_run(spark)
    ).awaitTermination()
    return silver.read()


def stream_deduplicate(spark: SparkSession, data: Inputs) -> DataFrame:
    """Ingest into bronze, deduplicating events that were sent more than once."""
    path = new_scratch_path(spark, "bronze")
    deduplication.ingest_once(
        _read_message_stream(spark, data), path, _create_stream_run(spark)
    ).awaitTermination()
    return open_table(spark, path).read()


def stream_hourly_revenue(spark: SparkSession, data: Inputs) -> DataFrame:
    """Aggregate hourly revenue directly from the message stream, including late events."""
    path = new_scratch_path(spark, "hourly_revenue")
    summaries.hourly_revenue(
        _read_message_stream(spark, data), path, _create_stream_run(spark)
    ).awaitTermination()
    return open_table(spark, path).read()


def stream_driver_stats(spark: SparkSession, data: Inputs) -> DataFrame:
    """Bootstrap driver statistics from bronze and update them from the message stream."""
    path = new_scratch_path(spark, "driver_stats")
    history = read_input(spark, data, "bronze_rides")
    messages = _read_message_stream(spark, data)
    summaries.driver_stats(
        messages, history, path, _create_stream_run(spark)
    ).awaitTermination()
    return open_table(spark, path).read().select(gold.driver_stats().columns)


def stream_vehicle_status_daily(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the daily status summary from the message stream, by the driver's vehicle class."""
    path = new_scratch_path(spark, "vehicle_status_daily")
    messages = _read_message_stream(spark, data)
    drivers = input_table(spark, data, "driver_pool")
    summaries.vehicle_status_daily(
        messages, drivers, path, _create_stream_run(spark)
    ).awaitTermination()
    return (
        open_table(spark, path)
        .read()
        .select(summaries.daily_status_by("vehicle_class").columns)
    )


def stream_sliding_demand(spark: SparkSession, data: Inputs) -> DataFrame:
    """Aggregate on-time requests in 15-minute windows that slide every five minutes."""
    path = new_scratch_path(spark, "sliding_demand")
    rejected_table = create_working_table(spark, "set_aside")
    messages = _read_message_stream(spark, data)
    summaries.sliding_demand(
        messages, path, rejected_table, _create_stream_run(spark)
    ).awaitTermination()
    return open_table(spark, path).read().select(summaries.demand_per_window().columns)


def stream_ride_state(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the current status of every ride in the message stream."""
    path = new_scratch_path(spark, "ride_state")
    ride_state.track_rides(
        _read_message_stream(spark, data), path, _create_stream_run(spark)
    ).awaitTermination()
    return open_table(spark, path).read().drop("slot")


def stream_passenger_sessions(spark: SparkSession, data: Inputs) -> DataFrame:
    """Sessionize each passenger's messages using a 30-minute inactivity gap."""
    path = new_scratch_path(spark, "passenger_sessions")
    sessions.track_sessions(
        _read_message_stream(spark, data), path, _create_stream_run(spark)
    ).awaitTermination()
    return (
        open_table(spark, path).read().drop("completed_messages", "first_slot", "slot")
    )


def stream_request_accept_match(spark: SparkSession, data: Inputs) -> DataFrame:
    """Match requests to their acceptances and compute the passenger's wait time."""
    path = new_scratch_path(spark, "request_matches")
    matching.match_requests(
        _read_message_stream(spark, data), path, _create_stream_run(spark)
    ).awaitTermination()
    return open_table(spark, path).read()


def stream_unanswered_requests(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the active alerts for requests that received no response within ten minutes."""
    path = new_scratch_path(spark, "unanswered_requests")
    alerts.watch_requests(
        _read_message_stream(spark, data), path, _create_stream_run(spark)
    ).awaitTermination()
    return open_table(spark, path).read()

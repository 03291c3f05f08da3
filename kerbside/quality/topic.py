"""Topic checks for schema drift, ingestion delay and missing offsets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.payloads import field_types, payload_text
from kerbside.functions.times import seconds_between, utc_hour
from kerbside.operators.percentiles import percentile_of, rank_values
from kerbside.plans.bronze import decode
from kerbside.schemas import TRIP_EVENT_SCHEMA
from kerbside.sources.topics import get_committed_offsets, is_unread

OFFSETS_PER_BLOCK = 2**16


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report the message count and first and last occurrence of each top-level key and JSON type.

    Ingestion silently ignores keys that are not `declared` and parses quoted numbers as null; this
    report surfaces such changes. If an object has duplicate keys, the last value is used.
    """
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    # Millions of messages share a few schemas, so aggregate by schema before exploding the fields.
    schema_counts = (
        messages.select(
            field_types(payload_text()).alias("fields"),
            F.col("message_ts").alias("first_seen"),
            F.col("message_ts").alias("last_seen"),
        )
        .groupBy("fields")
        .agg(F.count("*").alias("messages"), *time_range_aggs)
    )

    def is_last_occurrence(field: Column, index: Column) -> Column:
        position_from_end = F.array_position("names_backwards", field["field_name"])
        return position_from_end == F.size("fields") - index

    return (
        schema_counts.withColumn("names_backwards", F.reverse("fields.field_name"))
        .select(
            F.inline(F.filter("fields", is_last_occurrence)), *schema_counts.columns[1:]
        )
        .groupBy("field_name", "json_type")
        .agg(F.sum("messages").alias("messages"), *time_range_aggs)
        .withColumn("declared", F.col("field_name").isin(TRIP_EVENT_SCHEMA.names))
    )


def offset_audit(
    messages: DataFrame, commits: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Report each partition's offset range, missing offsets and consumer lag.

    Gaps are detected within blocks of offsets and then between blocks, so a large partition is
    never sorted in a single task.
    """
    offset = F.col("message_offset")
    unread = is_unread()
    message_ranges = messages.join(
        get_committed_offsets(commits), "partition_id", "left"
    ).select(
        "partition_id",
        "committed_offset",
        F.floor(offset / block_size).alias("block"),
        F.lit(1).alias("messages"),
        offset.alias("first_offset"),
        offset.alias("last_offset"),
        F.lit(0).alias("missing_offsets"),
        F.lit(0).alias("largest_gap"),
        unread.cast("int").alias("unread_messages"),
        F.when(unread, F.col("message_ts")).alias("oldest_unread_ts"),
    )
    block_ranges = _merge_offset_ranges(message_ranges, ["partition_id", "block"])
    return _merge_offset_ranges(block_ranges, ["partition_id"])


def _merge_offset_ranges(offset_ranges: DataFrame, keys: list[str]) -> DataFrame:
    previous_end = F.lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    gap_before = F.greatest(F.col("first_offset") - previous_end - 1, F.lit(0))
    return (
        offset_ranges.withColumn("gap_before", gap_before)
        .groupBy(*keys)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum(F.col("missing_offsets") + F.col("gap_before")).alias(
                "missing_offsets"
            ),
            F.max(F.greatest("largest_gap", "gap_before")).alias("largest_gap"),
            F.max("committed_offset").alias("committed_offset"),
            F.sum("unread_messages").alias("unread_messages"),
            F.min("oldest_unread_ts").alias("oldest_unread_ts"),
        )
    )


def hourly_delays(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay from event creation to publication, per publish hour.

    They indicate how long late data keeps changing an hour's metrics. Delays can be negative if a
    producer's clock runs ahead.
    """
    messages_with_hour = messages.withColumn("sent_hour", utc_hour("message_ts"))
    histogram = (
        decode(messages_with_hour, ["sent_hour", "message_ts"], fields=["created_at"])
        .groupBy(
            "sent_hour", seconds_between("created_at_ts", "message_ts").alias("delay")
        )
        .agg(
            F.count("*").alias("messages"),
            F.count("created_at_ts").alias("timed"),
            F.count_if(F.col("created_at_ts") < F.col("sent_hour")).alias(
                "from_earlier_hour"
            ),
        )
    )
    return (
        rank_values(histogram, "sent_hour", "delay", "timed")
        .groupBy("sent_hour")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("timed").alias("timed_messages"),
            percentile_of("delay", 50).alias("median_delay_seconds"),
            percentile_of("delay", 99).alias("p99_delay_seconds"),
            F.max("delay").alias("max_delay_seconds"),
            F.sum("from_earlier_hour").alias("earlier_hour_messages"),
        )
    )

"""Decode raw messages into bronze rows: one row per message, with no filtering or cleaning.

JSON and timestamps are parsed inside `inline` generators. With a plain projection, predicate
pushdown would copy the parsing expressions into each downstream filter, roughly doubling the cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.nulls import all_not_null
from kerbside.functions.payloads import (
    TYPE_MISMATCH_COLUMN,
    encode_event,
    parse_event,
    payload_text,
)
from kerbside.functions.times import parse_time
from kerbside.schemas import TIME_FIELDS, TRIP_EVENT_SCHEMA

_ALL_FIELDS = tuple(TRIP_EVENT_SCHEMA.names)


def decode(
    messages_df: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[str] = _ALL_FIELDS,
    zone: str = "UTC",
) -> DataFrame:
    """Decode messages into bronze rows, preceded by the message columns listed in `keep`.

    An unparseable message yields all-null fields. Pass `fields` to parse only a subset.
    """
    return with_timestamps(
        parse_messages(messages_df, keep, fields).drop(TYPE_MISMATCH_COLUMN), zone
    )


def parse_messages(
    messages_df: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[str] = _ALL_FIELDS,
) -> DataFrame:
    """Parse payloads into raw fields and `TYPE_MISMATCH_COLUMN`, without converting timestamps."""
    return messages_df.select(*keep, F.inline(parse_event(payload_text(), fields)))


def decode_with_errors(messages_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode messages, adding an error `reason` and the raw bytes (both null if valid)."""
    start_malformed, end_malformed, created_malformed = map(is_malformed, TIME_FIELDS)
    reason = (
        F.when(F.coalesce(F.length("message_value"), F.lit(0)) == 0, "empty")
        .when(F.col(TYPE_MISMATCH_COLUMN).isNull(), "not_object")
        .when(F.col(TYPE_MISMATCH_COLUMN), "wrong_type")
        .when(start_malformed | end_malformed | created_malformed, "bad_time")
    )
    return (
        with_timestamps(parse_messages(messages_df, [*keep, "message_value"]))
        .withColumn("reason", reason)
        .withColumn(
            "message_value", F.when(all_not_null("reason"), F.col("message_value"))
        )
        .drop(TYPE_MISMATCH_COLUMN)
    )


def with_timestamps(events_df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add a timestamp column per time field (null if malformed), keeping the original strings."""
    time_fields = (name for name in TIME_FIELDS if name in events_df.columns)
    timestamps = F.struct(
        *(parse_time(F.col(name), zone).alias(f"{name}_ts") for name in time_fields)
    )
    return events_df.select("*", F.inline(F.array(timestamps)))


def is_malformed(time_field: str) -> Column:
    """Return whether the field is non-null but could not be parsed as a timestamp."""
    return F.col(time_field).isNotNull() & F.col(f"{time_field}_ts").isNull()


def encode(events_df: DataFrame) -> DataFrame:
    """Serialise stored events as messages with a null key, ready to publish to a topic."""
    return events_df.select(
        F.lit(None).cast("binary").alias("message_key"),
        encode_event().alias("message_value"),
    )

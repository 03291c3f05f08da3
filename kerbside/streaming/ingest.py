"""Streaming ingestion into the bronze and silver layers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.nulls import all_not_null
from kerbside.plans.bronze import decode, decode_with_errors
from kerbside.plans.incremental import add_events
from kerbside.plans.lake import Lake
from kerbside.plans.silver import clean
from kerbside.schemas import BRONZE_SCHEMA, POSITION_COLUMNS
from kerbside.sources.scratch import cached
from kerbside.sources.tables import SnapshotTable, Table
from kerbside.sources.topics import Topic, get_committed_offsets, is_unread
from kerbside.sources.versioned import Batch
from kerbside.streaming.runs import StreamRun


def ingest(
    messages: DataFrame, bronze: Table, run: StreamRun, time_zone: str = "UTC"
) -> StreamingQuery:
    """Append one bronze row per message. Malformed messages yield nulls and never fail the stream."""
    return run.append(decode(messages, zone=time_zone), bronze)


def ingest_with_quarantine(
    messages: DataFrame,
    bronze: SnapshotTable,
    quarantine: SnapshotTable,
    run: StreamRun,
) -> StreamingQuery:
    """Append valid messages to bronze, and quarantine invalid ones with their raw payloads."""

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        is_invalid = all_not_null("reason")
        with cached(batch_df):
            bronze.append(
                batch_df.filter(~is_invalid).select(*BRONZE_SCHEMA.names), batch
            )
            quarantine.append(
                batch_df.filter(is_invalid).drop(*BRONZE_SCHEMA.names), batch
            )
        bronze.tidy()
        quarantine.tidy()

    return run.each_batch(
        decode_with_errors(messages, [*POSITION_COLUMNS, "message_ts"]), route_batch
    )


def ingest_from_commits(
    topic: Topic, commits: DataFrame, bronze: Table, run: StreamRun
) -> StreamingQuery:
    """Resume ingestion from a consumer's committed offsets after a checkpoint is lost.

    Rows include their partition and offset, so the recovery can be checked for gaps and duplicates.
    Rows already in the table have nulls in these columns.
    """
    return run.append(stream_unread_events(topic, commits), bronze, add_columns=True)


def stream_unread_events(topic: Topic, commits: DataFrame) -> DataFrame:
    """Return a stream of bronze rows past the committed offsets, with their partition and offset."""
    committed_offsets = get_committed_offsets(commits)
    messages = topic.read_stream(commits.sparkSession, committed_offsets)
    return decode(
        messages.join(committed_offsets, "partition_id", "left").filter(is_unread()),
        POSITION_COLUMNS,
    )


def stream_to_lake(events: DataFrame, lake: Lake, run: StreamRun) -> StreamingQuery:
    """Incrementally update all lake layers from a stream of bronze rows, without reading history."""
    return run.each_batch(events, partial(add_events, lake))


def stream_to_silver(
    bronze_df: DataFrame, silver: Table, run: StreamRun
) -> StreamingQuery:
    """Clean a stream of bronze rows into silver. The rules are row-level, so the query is stateless."""
    return run.append(clean(bronze_df), silver)

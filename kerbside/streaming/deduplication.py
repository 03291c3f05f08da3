"""Streaming deduplication against the full event history.

A watermark would evict old events. Without one, streaming state would grow unbounded and all
duplicates of an event would go to one task. Instead, a table stores a 16-byte fingerprint per event.
Duplicates share an event time, so the table is time-ordered and a batch reads only its own minutes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.fingerprints import FINGERPRINT_COLUMNS, fingerprint
from kerbside.functions.nulls import all_not_null
from kerbside.functions.times import MINUTE, time_bucket
from kerbside.operators.slots import SLOT_COLUMN, build_slot_filter
from kerbside.plans.bronze import decode
from kerbside.schemas import TRIP_EVENT_SCHEMA
from kerbside.sources.scratch import cached
from kerbside.sources.tables import open_snapshot_table
from kerbside.sources.versioned import Batch, VersionedTable
from kerbside.streaming.runs import StreamRun


def ingest_once(
    messages: DataFrame, path: str, run: StreamRun, new_format: str = "versioned"
) -> StreamingQuery:
    """Deduplicate events into bronze. Those without a ride ID cannot be identified and are all kept."""
    bronze = open_snapshot_table(messages.sparkSession, path, new_format)
    seen_table = VersionedTable(messages.sparkSession, f"{path}/_seen")
    has_ride_id = all_not_null("ride_id")
    fingerprint_cols = fingerprint(TRIP_EVENT_SCHEMA.names)
    minute_slot = F.coalesce(time_bucket("created_at_ts", MINUTE), F.lit(-1)).alias(
        SLOT_COLUMN
    )

    def process_batch(events: DataFrame, batch: Batch) -> None:
        with cached(events):
            history = seen_table.read_where(
                build_slot_filter(events.filter(has_ride_id).select(minute_slot))
            )
            new_events = _deduplicate_against_history(
                events.filter(has_ride_id).select("*", *fingerprint_cols), history
            )
            # Write bronze first: until `seen_table` commits, a replay finds the same new events.
            appended = bronze.append(
                new_events.unionByName(events.filter(~has_ride_id)), batch
            )
            seen_table.append(
                appended.filter(has_ride_id).select(minute_slot, *fingerprint_cols),
                batch,
            )
        bronze.tidy()
        seen_table.tidy()

    decoded = decode(messages)
    bronze.create_if_missing(decoded)
    seen_table.create_if_missing(decoded.select(minute_slot, *fingerprint_cols))
    return run.each_batch(decoded, process_batch)


def _deduplicate_against_history(events: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct events whose fingerprints are not in `history`.

    The history is first semi-joined to the batch's fingerprints. As long as those are small enough
    to broadcast, the history is only scanned and never shuffled.
    """
    duplicates = history.join(
        events.select(FINGERPRINT_COLUMNS).distinct(), FINGERPRINT_COLUMNS, "left_semi"
    )
    return (
        events.distinct()
        .join(duplicates, FINGERPRINT_COLUMNS, "left_anti")
        .drop(*FINGERPRINT_COLUMNS)
    )

"""Sessionize passenger events using a 30-minute inactivity gap.

Spark's session windows emit a session only once the watermark closes it, and drop later arrivals.
Here, open sessions are visible immediately, and a late event can still merge two sessions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.nulls import all_not_null
from kerbside.functions.rides import has_status
from kerbside.functions.times import MINUTE, time_bucket
from kerbside.operators.intervals import merge_intervals
from kerbside.operators.slots import SLOT_COLUMN, build_slot_filter
from kerbside.plans.bronze import decode
from kerbside.sources.scratch import cached
from kerbside.sources.tables import open_keyed_table
from kerbside.sources.versioned import Batch
from kerbside.streaming.runs import StreamRun

SESSION_GAP_SECONDS = 30 * MINUTE

_COUNT_COLUMNS = ("messages", "requested_messages", "completed_messages")
_STORED_COLUMN_NAMES = {"start": "session_start", "end": "session_end"}


def track_sessions(
    messages: DataFrame, path: str, run: StreamRun, new_format: str = "versioned"
) -> StreamingQuery:
    """Maintain the sessions table. A batch rewrites only its passengers' sessions in nearby slots."""
    keys = ["passenger_id", "first_slot", SLOT_COLUMN]
    table = open_keyed_table(messages.sparkSession, path, keys, new_format)

    def upsert_batch(events: DataFrame, batch: Batch) -> None:
        partial_sessions = _build_partial_sessions(events)
        if not table.exists():
            table.upsert(_merge_partial_sessions(partial_sessions), batch)
            return
        with cached(partial_sessions):
            candidates = table.read_where(
                build_slot_filter(partial_sessions, reach=1, first_slot="first_slot")
            )
            existing = candidates.join(partial_sessions, "passenger_id", "left_semi")
            renamed = existing.withColumnsRenamed(
                {v: k for k, v in _STORED_COLUMN_NAMES.items()}
            )
            merged = _merge_partial_sessions(
                partial_sessions.unionByName(renamed.select(partial_sessions.columns))
            )
            table.upsert(merged, batch, delete=existing)

    events = decode(messages, fields=["passenger_id", "status", "created_at"]).drop(
        "created_at"
    )
    return run.each_batch(
        events.filter(all_not_null("passenger_id", "created_at_ts")), upsert_batch
    )


def _build_partial_sessions(events: DataFrame) -> DataFrame:
    """Build one partial session per passenger and slot: at most 48 a day, even for a guest account."""
    slot = time_bucket("created_at_ts", SESSION_GAP_SECONDS)
    return events.groupBy("passenger_id", slot.alias(SLOT_COLUMN)).agg(
        F.min("created_at_ts").alias("start"),
        F.max("created_at_ts").alias("end"),
        F.count("*").alias("messages"),
        F.count_if(has_status("requested")).alias("requested_messages"),
        F.count_if(has_status("completed")).alias("completed_messages"),
    )


def _merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions and key each result by its first and last 30-minute slots."""
    merged = merge_intervals(
        partial_sessions, ["passenger_id"], SESSION_GAP_SECONDS, _COUNT_COLUMNS
    )
    return merged.withColumns(
        {
            "has_completed": F.col("completed_messages") > 0,
            "first_slot": time_bucket("start", SESSION_GAP_SECONDS),
            SLOT_COLUMN: time_bucket("end", SESSION_GAP_SECONDS),
        }
    ).withColumnsRenamed(_STORED_COLUMN_NAMES)

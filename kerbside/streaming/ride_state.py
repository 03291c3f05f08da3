"""Track the current status of every ride, handling late and out-of-order events.

State lives in the output table: each micro-batch is merged with the existing rows for its rides.
The streaming query is therefore stateless and never drops late events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.nulls import all_not_null
from kerbside.functions.rides import STATUSES, has_status
from kerbside.operators.slots import SLOT_COLUMN, hash_slot, build_slot_filter
from kerbside.plans.bronze import decode
from kerbside.sources.scratch import cached
from kerbside.sources.tables import open_keyed_table
from kerbside.sources.versioned import Batch
from kerbside.streaming.runs import StreamRun


def track_rides(
    messages: DataFrame, path: str, run: StreamRun, new_format: str = "versioned"
) -> StreamingQuery:
    """Maintain each ride's latest status, first and last event times, and event count."""
    table = open_keyed_table(
        messages.sparkSession, path, ["ride_id", SLOT_COLUMN], new_format
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not table.exists():
            table.upsert(_merge_states(batch_df), batch)
            return
        with cached(_merge_states(batch_df)) as updates:
            existing = table.read_where(build_slot_filter(updates)).join(
                updates, "ride_id", "left_semi"
            )
            table.upsert(_merge_states(existing.unionByName(updates)), batch)

    event_time = F.col("created_at_ts")
    states = (
        decode(messages, fields=["ride_id", "status", "created_at"])
        .filter(all_not_null("ride_id", "created_at_ts") & has_status(*STATUSES))
        .withColumns(
            {
                "first_event_ts": event_time,
                "last_event_ts": event_time,
                "messages": F.lit(1),
            }
        )
    )
    return run.each_batch(states.drop("created_at", "created_at_ts"), upsert_batch)


def _merge_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per ride. A max timestamp per status is fixed-width, avoiding a sort."""
    per_ride = states.groupBy("ride_id").agg(
        F.min("first_event_ts").alias("first_event_ts"),
        F.sum("messages").alias("messages"),
        *(
            F.max(F.when(has_status(name), F.col("last_event_ts"))).alias(name)
            for name in STATUSES
        ),
    )
    last_event_ts = F.greatest(*STATUSES)
    status = F.coalesce(
        *(F.when(F.col(name) == last_event_ts, name) for name in reversed(STATUSES))
    )
    return per_ride.select(
        "ride_id",
        status.alias("status"),
        "first_event_ts",
        last_event_ts.alias("last_event_ts"),
        "messages",
        status.isin("requested", "accepted").alias("is_open"),
        hash_slot("ride_id"),
    )

"""Alerts for ride requests with no timely response, retracted if the response was delivered late.

The clock is the maximum message timestamp seen, so replaying the topic produces the same alerts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.nulls import is_false_or_null, all_not_null
from kerbside.functions.rides import has_status
from kerbside.functions.times import MINUTE, add_seconds
from kerbside.operators.slots import SLOT_COLUMN, hash_slot, build_slot_filter
from kerbside.plans.bronze import decode
from kerbside.sources.keyed import KeyedTable
from kerbside.sources.scratch import cached
from kerbside.sources.tables import open_keyed_table
from kerbside.sources.versioned import Batch, VersionedTable
from kerbside.streaming.runs import StreamRun

RESPONSE_TIMEOUT_SECONDS = 10 * MINUTE

_ALERT_COLUMNS = ("ride_id", "requested_at", "deadline")


def watch_requests(
    messages: DataFrame, path: str, run: StreamRun, new_format: str = "versioned"
) -> StreamingQuery:
    """Maintain the alerts table. Each micro-batch evaluates only updated and pending rides."""
    spark = messages.sparkSession
    alerts_table = open_keyed_table(spark, path, ["ride_id"], new_format)
    rides_table = KeyedTable(spark, f"{run.checkpoint}/rides", ["ride_id", SLOT_COLUMN])
    # Unanswered requests that are not yet overdue, plus one null-ride_id row that stores the clock.
    pending_table = VersionedTable(spark, f"{run.checkpoint}/pending")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(_aggregate_first_request_and_response(batch_df)) as incoming:
            existing = rides_table.read_where(build_slot_filter(incoming)).join(
                incoming, "ride_id", "left_semi"
            )
            # The merge uses min and max timestamps, so it is idempotent when a batch is replayed.
            with cached(
                _aggregate_first_request_and_response(existing.unionByName(incoming))
            ) as updated:
                rides_table.upsert(updated.filter(all_not_null("ride_id")), batch)
                update_alerts(updated, batch)

    def update_alerts(updated: DataFrame, batch: Batch) -> None:
        pending = pending_table.read()
        message_times = pending.select("heard_at").union(updated.select("heard_at"))
        max_micros = message_times.agg(F.unix_micros(F.max("heard_at"))).first()[0]
        clock = F.timestamp_micros(F.lit(max_micros).cast("long"))
        is_overdue = F.col("deadline") < clock
        answered_in_time = F.col("answered_at") <= F.col("deadline")

        requests = updated.filter(all_not_null("ride_id", "requested_at"))
        unchanged = pending.filter(all_not_null("ride_id")).join(
            requests, "ride_id", "left_anti"
        )
        unanswered = unchanged.unionByName(
            requests.filter(is_false_or_null(answered_in_time))
        )
        retracted = requests.filter(answered_in_time & is_overdue)
        alerts_table.upsert(
            unanswered.filter(is_overdue).select(*_ALERT_COLUMNS),
            batch,
            delete=retracted,
        )

        # Write pending state last: until it commits, a replayed batch reads the same requests.
        clock_row = spark.range(0, 1, 1, 1).select(clock.alias("heard_at"))
        still_pending = unanswered.filter(~is_overdue).unionByName(
            clock_row, allowMissingColumns=True
        )
        pending_table.overwrite(still_pending, batch)
        pending_table.tidy()

    event_time = F.col("created_at_ts")
    events = decode(
        messages, ["message_ts"], fields=["ride_id", "status", "created_at"]
    ).select(
        "ride_id",
        F.when(has_status("requested"), event_time).alias("requested_at"),
        F.when(has_status("accepted", "completed", "cancelled"), event_time).alias(
            "answered_at"
        ),
        F.col("message_ts").alias("heard_at"),
    )
    for table in (rides_table, pending_table):
        table.create_if_missing(_aggregate_first_request_and_response(events))
    return run.each_batch(events, process_batch)


def _aggregate_first_request_and_response(events: DataFrame) -> DataFrame:
    """Aggregate timestamps per ride. The null ride_id group is kept, as it advances the clock too."""
    return events.groupBy("ride_id").agg(
        F.min("requested_at").alias("requested_at"),
        F.min("answered_at").alias("answered_at"),
        F.max("heard_at").alias("heard_at"),
        add_seconds(F.min("requested_at"), RESPONSE_TIMEOUT_SECONDS).alias("deadline"),
        hash_slot("ride_id"),
    )

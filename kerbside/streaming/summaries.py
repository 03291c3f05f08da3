"""Summary tables updated incrementally from the message stream.

No watermarks are used: a late event updates its group regardless of age, matching a full recompute.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.nulls import is_false_or_null
from kerbside.functions.rides import has_status
from kerbside.functions.times import MINUTE, seconds_between
from kerbside.operators.joins import semi_join
from kerbside.operators.summaries import Mean, Summary, Sum
from kerbside.plans import gold
from kerbside.plans.bronze import decode
from kerbside.plans.incremental import merge_increment
from kerbside.plans.silver import clean
from kerbside.schemas import POSITION_COLUMNS
from kerbside.sources.scratch import cached
from kerbside.sources.tables import (
    SnapshotTable,
    Table,
    open_keyed_table,
    open_snapshot_table,
)
from kerbside.sources.versioned import Batch
from kerbside.streaming.runs import StreamRun

DEMAND_WINDOW = "15 minutes"
DEMAND_SLIDE = "5 minutes"
CLOCK_TOLERANCE_SECONDS = 10 * MINUTE

_METRIC_INPUT_COLUMNS = (
    "driver_id",
    "status",
    "price",
    "distance_km",
    "ride_duration_minutes",
)


def hourly_revenue(
    messages: DataFrame, path: str, run: StreamRun, new_format: str = "versioned"
) -> StreamingQuery:
    """Maintain the hourly revenue table. Spark's state store holds one row per hour."""
    table = open_snapshot_table(messages.sparkSession, path, new_format)
    return run.mirror(gold.hourly_revenue().compute(clean(decode(messages))), table)


def driver_stats(
    messages: DataFrame,
    history: DataFrame,
    path: str,
    run: StreamRun,
    new_format: str = "versioned",
) -> StreamingQuery:
    """Maintain driver statistics, bootstrapping from the bronze `history` on the first run only."""
    summary = gold.driver_stats()
    table = open_keyed_table(messages.sparkSession, path, ["driver_id"], new_format)
    table.overwrite(summary.mergeable(clean(history)), Batch("history"))

    # Unlike the other summaries, this one grows with the fleet, so upsert only the changed drivers.
    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(summary.mergeable(batch_df), eager=True) as increment:
            existing = semi_join(table.read(), increment, table.keys)
            table.upsert(summary.merge(existing.unionByName(increment)), batch)

    return run.each_batch(
        clean(decode(messages)).select(*_METRIC_INPUT_COLUMNS), upsert_batch
    )


def daily_status_by(column: str) -> Summary:
    """Return the daily status summary with `column` as an additional grouping key."""
    daily_summary = gold.ride_status_daily()
    date_key, status_key = daily_summary.keys.items()
    return replace(
        daily_summary, keys=dict([date_key, (column, F.col(column)), status_key])
    )


def vehicle_status_daily(
    messages: DataFrame,
    drivers: Table,
    path: str,
    run: StreamRun,
    new_format: str = "versioned",
) -> StreamingQuery:
    """Maintain the daily status summary per vehicle class, rereading the driver pool each batch."""
    driver_summary = daily_status_by("driver_id")
    class_summary = daily_status_by("vehicle_class")
    table = open_snapshot_table(messages.sparkSession, path, new_format)

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Pre-aggregate by driver so a fleet account joins a few rows instead of millions.
        vehicle_classes = drivers.read().select("driver_id", "vehicle_class")
        enriched = driver_summary.mergeable(batch_df).join(
            vehicle_classes, "driver_id", "left"
        )
        merge_increment(table, class_summary, class_summary.merge(enriched), batch)

    return run.each_batch(
        clean(decode(messages)).select("created_at_ts", *_METRIC_INPUT_COLUMNS),
        merge_batch,
    )


def demand_per_window() -> Summary:
    """Return the summary of request count and mean quoted price, keyed by a sliding `window` column."""
    return Summary(
        keys={"window_start": F.col("window.start"), "window_end": F.col("window.end")},
        measures={"requests": Sum(F.lit(1)), "avg_price": Mean(F.col("price"))},
    )


def sliding_demand(
    messages: DataFrame,
    path: str,
    rejected_table: SnapshotTable,
    run: StreamRun,
    new_format: str = "versioned",
) -> StreamingQuery:
    """Count requests in sliding windows, routing late or mistimed ones to `rejected_table`.

    Each request's event time is compared with its own message timestamp. A watermark would compare
    it with previously read data, making the counts depend on micro-batch boundaries.
    """
    summary = demand_per_window()
    table = open_snapshot_table(messages.sparkSession, path, new_format)
    is_on_time = (
        F.abs(seconds_between("created_at_ts", "message_ts")) <= CLOCK_TOLERANCE_SECONDS
    )

    def merge_batch(requests: DataFrame, batch: Batch) -> None:
        with cached(requests):
            rejected_table.append(requests.filter(is_false_or_null(is_on_time)), batch)
            windowed = requests.filter(is_on_time).select(
                F.window("created_at_ts", DEMAND_WINDOW, DEMAND_SLIDE), "price"
            )
            merge_increment(table, summary, summary.mergeable(windowed), batch)
        rejected_table.tidy()

    events = decode(messages, [*POSITION_COLUMNS, "message_ts"])
    return run.each_batch(events.filter(has_status("requested")), merge_batch)

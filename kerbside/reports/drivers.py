"""Driver revenue and activity reports. Each report takes the bronze DataFrame.

A fleet account is a single `driver_id` with a large share of all trips. To handle this skew, no
report here sorts all trips for one id in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.nulls import all_not_null
from kerbside.functions.numbers import is_finite, is_positive
from kerbside.functions.rides import has_status
from kerbside.functions.times import HOUR, MICROS, MINUTE, time_bucket, utc_date
from kerbside.operators.intervals import merge_intervals
from kerbside.operators.scans import (
    Timeline,
    apply_per_timeline,
    scan_in_ranges,
    sum_after,
    sum_before,
)
from kerbside.plans.silver import clean, get_completed_events, get_distinct_trips


def top_per_day(bronze: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top drivers by completed-trip revenue, breaking ties by lowest id.

    Spark also applies the limit before the shuffle, so each task emits only its top `places`.
    """
    rank_window = Window.partitionBy("ride_date").orderBy(
        F.desc("revenue"), "driver_id"
    )
    return (
        get_distinct_trips(bronze, "driver_id", "created_at_ts", "price")
        .filter(all_not_null("driver_id", "created_at_ts"))
        .filter(is_finite("price"))
        .groupBy(utc_date("created_at_ts").alias("ride_date"), "driver_id")
        .agg(F.count("*").alias("trips"), F.round(F.sum("price"), 2).alias("revenue"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= places)
        .select("ride_date", "position", "driver_id", "trips", "revenue")
    )


def revenue_concentration(bronze: DataFrame) -> DataFrame:
    """Rank all drivers by revenue, with their decile and cumulative revenue share.

    Shows how concentrated revenue is among the top accounts. The ranking is global but is
    computed in parallel over range partitions.
    """
    driver_revenue = (
        get_distinct_trips(bronze, "driver_id", "price")
        .filter(all_not_null("driver_id") & is_positive("price"))
        .groupBy("driver_id")
        .agg(F.round(F.sum("price"), 2).alias("revenue"))
        .withColumn("richest_first", -F.col("revenue"))
    )
    ranked = scan_in_ranges(
        driver_revenue,
        keys=[],
        order=["richest_first", "driver_id"],
        ahead=sum_before(F.lit(1)),
        behind=sum_after(F.lit(1)),
        revenue_ahead=sum_before(F.col("revenue")),
        revenue_behind=sum_after(F.col("revenue")),
    )
    position = F.col("ahead") + 1
    running_total = F.col("revenue_ahead") + F.col("revenue")
    return ranked.select(
        "driver_id",
        "revenue",
        position.alias("position"),
        F.ceil(10 * position / (position + F.col("behind")))
        .cast("int")
        .alias("decile"),
        F.try_divide(running_total, running_total + F.col("revenue_behind")).alias(
            "cumulative_share"
        ),
    )


def rolling_completion(bronze: DataFrame) -> DataFrame:
    """Compute rolling 7-day rides, completions and revenue per driver and active day.

    Unlike the all-time rate in gold, this reveals a recent drop in a driver's completion rate.
    The window spans calendar days, including inactive ones, and runs over daily aggregates
    rather than events.
    """
    window_7d = (
        Window.partitionBy("driver_id")
        .orderBy(F.unix_date("ride_date"))
        .rangeBetween(-6, 0)
    )
    daily_totals = (
        clean(bronze)
        .filter(all_not_null("driver_id", "created_at_ts"))
        .groupBy("driver_id", utc_date("created_at_ts").alias("ride_date"))
        .agg(
            F.count("*").alias("total_rides"),
            F.count_if(has_status("completed")).alias("completed"),
            F.sum("price").alias("revenue"),
        )
    )
    rides, completed, revenue = (
        F.sum(name).over(window_7d) for name in daily_totals.columns[2:]
    )
    return daily_totals.select(
        "driver_id",
        "ride_date",
        "total_rides",
        rides.alias("rides_7d"),
        completed.alias("completed_7d"),
        (completed / rides).alias("completion_rate_7d"),
        revenue.alias("revenue_7d"),
    )


def shifts(bronze: DataFrame, break_seconds: int = HOUR) -> DataFrame:
    """Sessionize each driver's trips into shifts, splitting on idle gaps over `break_seconds`.

    `busy_minutes` is the time covered by at least one trip, so overlapping trips count once.
    `utilisation` is busy time as a fraction of the shift duration.
    """
    trip_intervals = (
        get_distinct_trips(bronze, "driver_id", "start_time_ts", "end_time_ts", "price")
        .filter(all_not_null("driver_id"))
        .groupBy("driver_id", _first_time_boundary_in_trip())
        .agg(
            F.min("start_time_ts").alias("start"),
            F.max("end_time_ts").alias("end"),
            F.count("*").alias("trips"),
            F.sum("price").alias("revenue"),
        )
    )
    sum_cols = ["trips", "revenue"]
    duration = F.unix_micros("end") - F.unix_micros("start")
    busy_intervals = merge_intervals(
        trip_intervals, ["driver_id"], 0, sum_cols
    ).withColumn("busy", duration)
    return merge_intervals(
        busy_intervals, ["driver_id"], break_seconds, [*sum_cols, "busy"]
    ).select(
        "driver_id",
        F.col("start").alias("shift_start"),
        F.col("end").alias("shift_end"),
        *sum_cols,
        (F.col("busy") / (MINUTE * MICROS)).alias("busy_minutes"),
        (F.col("busy") / duration).alias("utilisation"),
    )


def _first_time_boundary_in_trip() -> Column:
    """Return a trip's first minute boundary, or its first second boundary if it ends sooner.

    Trips that share an instant form one contiguous interval, so a groupBy can merge them. This
    pre-aggregation leaves about one row per minute to sort for a fleet account, at any volume.
    """
    next_minute = (time_bucket("start_time_ts", MINUTE) + 1) * MINUTE
    reaches_next_minute = next_minute <= F.unix_seconds("end_time_ts")
    return F.when(reaches_next_minute, next_minute).otherwise(
        F.unix_seconds("start_time_ts") + 1
    )


def overlapping_rides(bronze: DataFrame) -> DataFrame:
    """Find rides that overlap other rides by the same driver, with an exact overlap count.

    Overlaps suggest a shared account or a clock error. Back-to-back rides do not overlap.

    To avoid a self-join, the count is the rides started before this one ends, minus the rides
    ended by its start, minus the ride itself. Both terms are running counts per driver.
    """
    completed = get_completed_events(bronze).filter(
        all_not_null("driver_id", "ride_id")
    )
    return apply_per_timeline(
        completed, "driver_id", ["at", "is_start", "ride_id"], _count_overlaps
    )


def _count_overlaps(completed: DataFrame, timeline: Timeline) -> DataFrame:
    rides = completed.groupBy("driver_id", "ride_id").agg(
        F.min("start_time_ts").alias("ride_start"),
        F.max("end_time_ts").alias("ride_end"),
    )
    endpoints = F.array(
        F.struct(F.col("ride_start").alias("at"), F.lit(True).alias("is_start")),
        F.struct(F.col("ride_end").alias("at"), F.lit(False).alias("is_start")),
    )
    is_start = F.col("is_start")
    running_counts = timeline.scan(
        rides.select("driver_id", "ride_id", F.inline(endpoints)),
        started=sum_before(is_start.cast("int")),
        ended=sum_before((~is_start).cast("int")),
    )
    overlap_count = (
        F.sum(F.when(is_start, -F.col("ended")).otherwise(F.col("started"))) - 1
    )
    return (
        running_counts.groupBy("driver_id", "ride_id")
        .agg(
            F.min("at").alias("ride_start"),
            F.max("at").alias("ride_end"),
            overlap_count.alias("overlapping_rides"),
        )
        .filter(F.col("overlapping_rides") > 0)
    )

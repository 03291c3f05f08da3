"""Passenger activity and retention reports. Each report takes the bronze DataFrame."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.nulls import all_not_null
from kerbside.functions.rides import has_status
from kerbside.functions.times import seconds_between, utc_date
from kerbside.operators.scans import Timeline, apply_per_timeline, first_after
from kerbside.plans.silver import get_completed_events, get_distinct_trips


def statistics(bronze: DataFrame) -> DataFrame:
    """Compute each passenger's trip count, spend, days since last trip and most frequent driver.

    Recency is relative to the latest trip in the data, not today, so reruns are deterministic.
    """
    pairs = (
        get_distinct_trips(
            bronze, "passenger_id", "driver_id", "price", "start_time_ts"
        )
        .filter(all_not_null("passenger_id"))
        .groupBy("passenger_id", "driver_id")
        .agg(
            F.count("*").alias("trips"),
            F.sum("price").alias("spend"),
            F.min("start_time_ts").alias("first"),
            F.max("start_time_ts").alias("last"),
        )
    )
    as_of_date = (
        get_completed_events(bronze).agg(utc_date(F.max("start_time_ts"))).scalar()
    )
    driver_sort_key = F.when(
        all_not_null("driver_id"), F.struct(-F.col("trips"), "driver_id")
    )
    passengers = pairs.groupBy("passenger_id").agg(
        F.sum("trips").alias("trips"),
        F.sum("spend").alias("total_spend"),
        F.min("first").alias("first_trip_ts"),
        F.max("last").alias("last_trip_ts"),
        F.count("driver_id").alias("distinct_drivers"),
        F.min(driver_sort_key)["driver_id"].alias("top_driver_id"),
    )
    return passengers.select(
        "passenger_id",
        "trips",
        "total_spend",
        "first_trip_ts",
        "last_trip_ts",
        F.datediff(as_of_date, utc_date("last_trip_ts")).alias("days_since_last"),
        "distinct_drivers",
        "top_driver_id",
    )


def cohort_retention(bronze: DataFrame) -> DataFrame:
    """Compute weekly passenger retention, with cohorts defined by first-trip week.

    Weeks begin on Monday. Passengers who skip a week are counted again when they return.
    """
    active_weeks = (
        get_completed_events(bronze)
        .filter(all_not_null("passenger_id"))
        .select(
            "passenger_id", F.trunc(utc_date("start_time_ts"), "week").alias("week")
        )
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("passenger_id"))
        )
    )
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every passenger is active in their first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_passengers").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.groupBy("cohort_week", week_offset.alias("weeks_later"))
        .agg(F.count("*").alias("active_passengers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_passengers") / F.col("cohort_size"))
    )


def rebookings(bronze: DataFrame) -> DataFrame:
    """Match each cancelled ride to the passenger's next request for a different ride.

    There is no time limit. To avoid joining cancellations to requests, each row looks ahead to the
    passenger's next request. If it is for the cancelled ride, the next different ride is used.
    """
    events = (
        bronze.filter(all_not_null("passenger_id", "ride_id", "created_at_ts"))
        .filter(has_status("requested", "cancelled"))
        .withColumn("is_cancellation", has_status("cancelled"))
    )
    order_cols = ["at", "is_cancellation", "ride_id"]
    return apply_per_timeline(events, "passenger_id", order_cols, _find_next_requests)


def _find_next_requests(events: DataFrame, timeline: Timeline) -> DataFrame:
    is_cancellation = F.col("is_cancellation")
    # Keep every distinct request, but only the first cancellation per ride.
    deduped_events = (
        events.withColumn(
            "request_time", F.when(~is_cancellation, F.col("created_at_ts"))
        )
        .groupBy("passenger_id", "ride_id", "is_cancellation", "request_time")
        .agg(F.min("created_at_ts").alias("at"))
        .drop("request_time")
    )
    request = F.when(~is_cancellation, F.struct("ride_id", "at"))
    next_ride_differs = F.col("next.ride_id") != F.col("ride_id")
    different_ride_request = F.when(~is_cancellation & next_ride_differs, F.col("next"))
    deduped_events = timeline.scan(deduped_events, next=first_after(request))
    deduped_events = timeline.scan(
        deduped_events, next_change=first_after(different_ride_request)
    )

    rebooking = F.when(next_ride_differs, F.col("next")).otherwise(F.col("next_change"))
    return deduped_events.filter(is_cancellation).select(
        "passenger_id",
        "ride_id",
        F.col("at").alias("cancelled_at"),
        rebooking["ride_id"].alias("next_ride_id"),
        rebooking["at"].alias("next_requested_at"),
        seconds_between("at", rebooking["at"]).alias("gap_seconds"),
    )

"""Ride demand and fleet capacity reports. Each report takes bronze rows as input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.nulls import all_not_null, sum_or_zero
from kerbside.functions.rides import has_status
from kerbside.functions.times import hour_of_day, utc_date, utc_hour
from kerbside.operators.scans import scan_in_ranges, sum_before
from kerbside.plans.silver import get_distinct_trips


def by_hour_of_week(bronze: DataFrame) -> DataFrame:
    """Aggregate trips, fares and durations for each of the 168 hours of the week (Monday = 1).

    The profile is used for shift planning, so hours without trips are included. `trips_per_day`
    divides by the number of dates on that weekday with at least one trip.
    """
    date = utc_date("start_time_ts")
    hourly_totals = (
        get_distinct_trips(bronze, "start_time_ts", "price", "ride_duration_minutes")
        .groupBy(date.alias("date"), hour_of_day("start_time_ts").alias("hour_of_day"))
        .agg(
            F.count("*").alias("trips"),
            F.sum("price").alias("revenue"),
            F.count("price").alias("prices"),
            F.sum("ride_duration_minutes").alias("minutes"),
        )
        .withColumn("weekday", F.weekday("date") + 1)
    )
    hour_spine = bronze.sparkSession.range(1, 8).select(
        F.col("id").cast("int").alias("weekday"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"),
    )
    # The data is already aggregated by hour. Windows do not support distinct counts, so use the
    # maximum dense rank to count dates.
    date_window = Window.partitionBy("weekday").orderBy(F.asc_nulls_last("date"))
    date_rank = F.when(all_not_null("date"), F.dense_rank().over(date_window))
    return (
        hourly_totals.unionByName(hour_spine, allowMissingColumns=True)
        .withColumn("date_number", date_rank)
        .withColumn("dates", F.max("date_number").over(Window.partitionBy("weekday")))
        .groupBy("weekday", "hour_of_day")
        .agg(
            sum_or_zero("trips").alias("trips"),
            (sum_or_zero("trips") / F.max("dates")).alias("trips_per_day"),
            F.try_divide(F.sum("revenue"), F.sum("prices")).alias("avg_price"),
            (F.sum("minutes") / F.sum("trips")).alias("avg_ride_duration_minutes"),
        )
    )


def hourly_demand_vs_supply(bronze: DataFrame) -> DataFrame:
    """Count distinct requested rides, requesting passengers and working drivers per hour.

    A driver counts as working in any hour in which they accept or complete a ride. A high
    `requests_per_driver` indicates a supply shortage; it is null if no drivers worked.
    """
    is_request = has_status("requested")
    is_working = has_status("accepted", "completed")
    return (
        bronze.filter(all_not_null("created_at_ts"))
        .groupBy(utc_hour("created_at_ts").alias("event_hour"))
        .agg(
            F.count_distinct(F.when(is_request, F.col("ride_id"))).alias(
                "requested_rides"
            ),
            F.count_distinct(F.when(is_request, F.col("passenger_id"))).alias(
                "requesting_passengers"
            ),
            F.count_distinct(F.when(is_working, F.col("driver_id"))).alias(
                "working_drivers"
            ),
        )
        .withColumn(
            "requests_per_driver", F.try_divide("requested_rides", "working_drivers")
        )
    )


def peak_concurrency(bronze: DataFrame) -> DataFrame:
    """Return each hour's peak concurrent trip count and its timestamp, measured at trip starts.

    The peak determines the required fleet size. A trip that ends exactly when another starts does
    not overlap it. Concurrency is a running sum over start and end events, avoiding a self-join.
    """
    boundary_events = F.array(
        F.struct(F.col("start_time_ts").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_time_ts").alias("at"), F.lit(-1).alias("change")),
    )
    change = F.col("change")
    net_changes = (
        get_distinct_trips(bronze, "start_time_ts", "end_time_ts")
        .select(F.inline(boundary_events))
        .groupBy("at")
        .agg(F.sum(change).alias("change"), F.count_if(change > 0).alias("starts"))
    )
    concurrent_trips = F.col("before") + change
    return (
        scan_in_ranges(net_changes, keys=[], order=["at"], before=sum_before(change))
        .filter(F.col("starts") > 0)
        .groupBy(utc_hour("at").alias("start_hour"))
        .agg(
            F.sum("starts").alias("trips_started"),
            F.max(concurrent_trips).alias("peak_trips"),
            F.min_by("at", F.struct(-concurrent_trips, "at")).alias("peak_at"),
        )
    )

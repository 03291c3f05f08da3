"""Hourly revenue for producers that send timezone-naive timestamps in local time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import local_hour_start, to_local_time
from kerbside.plans.bronze import with_timestamps
from kerbside.plans.silver import clean
from kerbside.schemas import TRIP_EVENT_SCHEMA


def hourly_revenue(bronze: DataFrame, zone: str) -> DataFrame:
    """Re-parse the timestamp strings in the given time zone and aggregate by local hour.

    Durations are elapsed time, so they stay correct across daylight saving (DST) transitions.
    The hour repeated when DST ends produces two rows with the same `local_hour`.
    """
    return (
        clean(with_timestamps(bronze.select(TRIP_EVENT_SCHEMA.names), zone))
        .groupBy(local_hour_start("created_at_ts", zone).alias("event_hour"))
        .agg(
            F.count("*").alias("total_rides"),
            F.sum("price").alias("total_revenue"),
            F.avg("ride_duration_minutes").alias("avg_ride_duration_minutes"),
        )
        .select(
            "event_hour",
            to_local_time("event_hour", zone)
            .cast("string")
            .substr(1, 16)
            .alias("local_hour"),
            "total_rides",
            "total_revenue",
            "avg_ride_duration_minutes",
        )
    )

"""Forecast one week of hourly ride counts from the preceding weeks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.times import HOUR, time_bucket, utc_midnight
from kerbside.plans.silver import clean

HOURS_PER_WEEK = 168
HALF_LIFE_WEEKS = 2.0
# Use integer weights so their sums do not depend on row order.
_FULL_WEIGHT = 2**16
# Ride count above which a weekday's own hourly profile outweighs the overall profile.
_PRIOR_RIDES = 5_000


def forecast_week(
    bronze_df: DataFrame, first_day: date, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Return `forecast_rides` and `actual_rides` to date for the 168 hours from `first_day`.

    All earlier weeks contribute, with weights that halve every `half_life_weeks`. Daily volume is
    the weighted median for the same weekday, which is robust to outages and one-off spikes. It is
    distributed across hours using that weekday's hourly profile, smoothed toward the overall
    profile. Data from `first_day` onward is excluded from the forecast.
    """
    first_hour = time_bucket(utc_midnight(F.lit(first_day)), HOUR)
    created_at = F.col("created_at_ts")
    hour = F.col("hour")
    counts_df = (
        clean(bronze_df)
        .filter(created_at < utc_midnight(F.lit(first_day + timedelta(weeks=1))))
        .groupBy((time_bucket(created_at, HOUR) - first_hour).alias("hour"))
        .agg(F.count("*").alias("rides"))
    )
    # From here on there is at most one row per calendar hour, regardless of ride volume.
    horizon_df = bronze_df.sparkSession.range(HOURS_PER_WEEK).toDF("hour")
    hourly_df = (
        horizon_df.join(counts_df, "hour", "full").fillna(0, "rides").repartition(1)
    )

    day = F.floor(hour / 24)
    weekday = F.pmod(day, 7)
    hour_of_day = F.pmod(hour, 24)
    half_lives = F.floor((-1 - hour) / HOURS_PER_WEEK) / half_life_weeks
    weight = F.when(
        hour < 0, F.greatest(F.floor(_FULL_WEIGHT * F.pow(0.5, half_lives)), F.lit(1))
    )

    def sum_weighted_rides(*partition_cols: Column) -> Column:
        return (
            F.sum(weight * F.col("rides")).over(Window.partitionBy(*partition_cols))
            / _FULL_WEIGHT
        )

    # Set the daily total only on each past day's first row, so the median counts each day with rides once.
    day_window = Window.partitionBy(day)
    is_past_day_start = (hour < 0) & (hour == F.min(hour).over(day_window))
    hourly_df = hourly_df.withColumn(
        "day_rides", F.when(is_past_day_start, F.sum("rides").over(day_window))
    )
    weighted_median = F.percentile("day_rides", 0.5, F.coalesce(weight, F.lit(0)))
    daily_volume = F.coalesce(
        weighted_median.over(Window.partitionBy(weekday)),
        weighted_median.over(Window.partitionBy()),
    )
    overall_share = F.try_divide(sum_weighted_rides(hour_of_day), sum_weighted_rides())
    hourly_share = (
        sum_weighted_rides(weekday, hour_of_day) + _PRIOR_RIDES * overall_share
    ) / (sum_weighted_rides(weekday) + _PRIOR_RIDES)
    return (
        hourly_df.withColumn(
            "forecast_rides", F.coalesce(daily_volume * hourly_share, F.lit(0.0))
        )
        .filter(hour >= 0)
        .select(
            F.timestamp_seconds((first_hour + hour) * HOUR).alias("event_hour"),
            F.col("rides").alias("actual_rides"),
            "forecast_rides",
        )
    )

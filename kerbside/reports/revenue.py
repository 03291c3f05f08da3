"""Revenue reports by time, status, price bucket and city. Each takes the bronze DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.fingerprints import fingerprint
from kerbside.functions.nulls import is_false_or_null, all_not_null, sum_or_zero
from kerbside.functions.rides import STATUSES, has_status, status_flag_or_zero
from kerbside.functions.times import (
    HOUR,
    hour_of_day,
    add_seconds,
    utc_date,
    utc_hour,
    utc_midnight,
)
from kerbside.operators.summaries import Mean, Summary, Sum
from kerbside.plans import gold
from kerbside.plans.silver import clean
from kerbside.schemas import BRONZE_SCHEMA
from kerbside.sources.scratch import checkpoint

HOURS_PER_WEEK = 168


def rollup(bronze: DataFrame) -> DataFrame:
    """Aggregate rides and revenue by hour, then roll up to day, week, month and grand total."""
    measures = {
        "total_rides": Sum(F.lit(1)),
        "total_revenue": Sum(F.col("price")),
        "avg_price": Mean(F.col("price")),
        "completed_rides": Sum(status_flag_or_zero("completed")),
    }
    hourly = Summary({"hour": utc_hour("created_at_ts")}, measures).mergeable(
        clean(bronze)
    )
    date = utc_date("hour")
    period_starts = {
        "hour": F.col("hour"),
        "day": utc_midnight(date),
        "week": utc_midnight(F.trunc(date, "week")),
        "month": utc_midnight(F.trunc(date, "month")),
        "total": F.lit(None).cast("timestamp_ltz"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    period_summary = Summary(
        {name: F.col(name) for name in ("grain", "period_start")}, measures
    )
    hourly_by_grain = hourly.select("*", F.inline(F.array(*periods)))
    return period_summary.merge(hourly_by_grain).select(period_summary.columns)


def by_status(bronze: DataFrame) -> DataFrame:
    """Compute daily reported revenue by status and earned revenue from distinct completed trips."""
    is_completed = has_status("completed")
    # Group each completed trip with its duplicates; other rows are summed before the shuffle.
    dedup_keys = (
        F.when(is_completed, part) for part in fingerprint(BRONZE_SCHEMA.names)
    )
    groups = (
        clean(bronze)
        .groupBy(utc_date("created_at_ts").alias("ride_date"), "status", *dedup_keys)
        .agg(F.sum("price").alias("reported"), F.max("price").alias("price"))
    )

    def sum_revenue_if(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("reported")))

    return groups.groupBy("ride_date").agg(
        sum_or_zero("reported").alias("reported_revenue"),
        *(
            sum_revenue_if(has_status(status)).alias(f"{status}_revenue")
            for status in ("requested", "accepted", "completed", "cancelled")
        ),
        sum_revenue_if(is_false_or_null(has_status(*STATUSES))).alias("other_revenue"),
        sum_or_zero(F.when(is_completed, F.col("price"))).alias("earned_revenue"),
    )


def bucket_status_mix(bronze: DataFrame) -> DataFrame:
    """Aggregate by price bucket and status, with subtotals from a cube over pre-aggregated rows."""
    base_totals = checkpoint(
        clean(bronze)
        .groupBy("price_bucket", "status")
        .agg(
            F.count("*").alias("rides"),
            F.sum("price").alias("revenue"),
            F.sum("distance_km").alias("distance"),
            F.count("distance_km").alias("distances"),
        )
    )
    levels = F.lit(["bucket_status", "bucket", "status", "total"])
    return (
        base_totals.cube("price_bucket", "status")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            F.sum("rides").alias("total_rides"),
            F.sum("revenue").alias("total_revenue"),
            F.try_divide(F.sum("distance"), F.sum("distances")).alias(
                "avg_distance_km"
            ),
        )
        .select(
            "level",
            "price_bucket",
            "status",
            "total_rides",
            "total_revenue",
            "avg_distance_km",
            (F.col("total_rides") / base_totals.agg(F.sum("rides")).scalar()).alias(
                "share_of_rides"
            ),
        )
    )


def hourly_trend(bronze: DataFrame) -> DataFrame:
    """Compute hourly totals with trailing 24-hour, day-to-date and same-hour-last-week values.

    Each hour is exploded into the 25 output hours that use it, avoiding an unpartitioned window.
    """
    lags = F.explode(F.array_append(F.sequence(F.lit(0), F.lit(23)), HOURS_PER_WEEK))
    hourly = gold.hourly_revenue().compute(
        clean(bronze).filter(all_not_null("created_at_ts"))
    )
    lag = F.col("lag")

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)))

    is_same_day = hour_of_day("event_hour") + lag < 24
    return (
        hourly.withColumn("lag", lags)
        .groupBy(add_seconds("event_hour", lag * HOUR).alias("event_hour"))
        .agg(
            sum_if("total_rides", lag == 0).alias("total_rides"),
            sum_if("total_revenue", lag == 0).alias("total_revenue"),
            sum_if("total_rides", lag < 24).alias("rides_24h"),
            sum_if("total_revenue", lag < 24).alias("revenue_24h"),
            sum_if("total_revenue", is_same_day).alias("revenue_day_to_date"),
            sum_if("total_revenue", lag == HOURS_PER_WEEK).alias("revenue_week_ago"),
        )
        .filter(all_not_null("total_rides"))
    )


def by_city(bronze: DataFrame, drivers: DataFrame) -> DataFrame:
    """Aggregate rides, revenue and active drivers per day and driver city (case-insensitive).

    Rides with unmatched drivers get a null city, so totals reconcile with gold. Rides are
    pre-aggregated per driver and day before the driver pool join to avoid fleet account skew.
    """
    driver_days = (
        clean(bronze)
        .groupBy(utc_date("created_at_ts").alias("ride_date"), "driver_id")
        .agg(
            F.count("*").alias("rides"),
            F.sum("price").alias("revenue"),
            F.count_if(has_status("completed")).alias("completed"),
        )
    )
    city_lookup = drivers.select("driver_id", F.lower(F.trim("city")).alias("city"))
    return (
        driver_days.join(city_lookup, "driver_id", "left")
        .groupBy("ride_date", "city")
        .agg(
            F.sum("rides").alias("total_rides"),
            F.sum("revenue").alias("total_revenue"),
            F.count("driver_id").alias("active_drivers"),
            (F.sum("completed") / F.sum("rides")).alias("completion_rate"),
        )
    )

"""Entry points that run each report against the input tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.reports import (
    billing,
    demand,
    drivers,
    fares,
    lifecycle,
    network,
    passengers,
    revenue,
    sketches,
)
from kerbside.sources.inputs import Inputs, read_input
from kerbside.sources.tables import open_table, materialize


def _read_bronze(spark: SparkSession, data: Inputs) -> DataFrame:
    return read_input(spark, data, "bronze_rides")


def revenue_rollup(spark: SparkSession, data: Inputs) -> DataFrame:
    """Aggregate rides and revenue by hour, day, week and month, with a grand total."""
    return revenue.rollup(_read_bronze(spark, data))


def daily_revenue_by_status(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute daily reported revenue by status, alongside earned revenue."""
    return revenue.by_status(_read_bronze(spark, data))


def price_bucket_status_mix(spark: SparkSession, data: Inputs) -> DataFrame:
    """Aggregate rides by price bucket and status, with subtotals and a grand total."""
    return revenue.bucket_status_mix(_read_bronze(spark, data))


def hourly_revenue_trend(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute hourly revenue with trailing 24-hour, day-to-date and prior-week values."""
    return revenue.hourly_trend(_read_bronze(spark, data))


def city_daily_revenue(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute rides, revenue, active drivers and completion rate per day and driver city."""
    return revenue.by_city(
        _read_bronze(spark, data), read_input(spark, data, "driver_pool")
    )


def hour_of_week_demand(spark: SparkSession, data: Inputs) -> DataFrame:
    """Aggregate trips, fares and durations by weekday and hour of day."""
    return demand.by_hour_of_week(_read_bronze(spark, data))


def demand_supply_hourly(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compare requested rides with active drivers per hour."""
    return demand.hourly_demand_vs_supply(_read_bronze(spark, data))


def peak_concurrent_rides(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the peak number of concurrent trips per hour."""
    return demand.peak_concurrency(_read_bronze(spark, data))


def fare_percentiles_by_distance(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute exact fare percentiles of completed trips per 1 km distance band."""
    return fares.percentiles_by_distance(_read_bronze(spark, data))


def fare_outliers(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find trips priced at over twice or under half the median for their distance band."""
    return fares.outliers(_read_bronze(spark, data))


def top_drivers_daily(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each day's top ten drivers by completed-trip revenue."""
    return drivers.top_per_day(_read_bronze(spark, data))


def driver_revenue_concentration(spark: SparkSession, data: Inputs) -> DataFrame:
    """Rank all drivers by revenue, with deciles and cumulative share."""
    return drivers.revenue_concentration(_read_bronze(spark, data))


def driver_rolling_completion(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each driver's rolling 7-day completion rate and revenue."""
    return drivers.rolling_completion(_read_bronze(spark, data))


def driver_shifts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Sessionize each driver's trips into shifts, with busy time, utilisation and revenue."""
    return drivers.shifts(_read_bronze(spark, data))


def driver_overlapping_rides(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find completed rides that overlap other rides by the same driver."""
    return drivers.overlapping_rides(_read_bronze(spark, data))


def passenger_stats(spark: SparkSession, data: Inputs) -> DataFrame:
    """Write each passenger's recency, frequency, spend and most frequent driver."""
    return materialize(
        passengers.statistics(_read_bronze(spark, data)), "passenger_stats"
    )


def passenger_cohort_retention(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute weekly passenger retention by first-trip cohort."""
    return passengers.cohort_retention(_read_bronze(spark, data))


def rebooking_after_cancellation(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find the passenger's next request after each cancelled ride."""
    return passengers.rebookings(_read_bronze(spark, data))


def ride_status_history(spark: SparkSession, data: Inputs) -> DataFrame:
    """Write each ride's status history as an SCD Type 2 table."""
    return materialize(
        lifecycle.status_history(_read_bronze(spark, data)), "ride_status_history"
    )


def ride_status_transitions(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the frequency and average elapsed time of each ride status transition."""
    return lifecycle.transitions(_read_bronze(spark, data))


def ride_status_funnel(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the daily funnel from request through acceptance to completion or cancellation."""
    return lifecycle.funnel(_read_bronze(spark, data))


def ride_facts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Write one row per ride with its stages, outcome, quote and fare."""
    return materialize(billing.ride_facts(_read_bronze(spark, data)), "ride_facts")


def _load_ride_facts(spark: SparkSession, data: Inputs, stored: str) -> DataFrame:
    return (
        open_table(spark, stored).read()
        if stored
        else billing.ride_facts(_read_bronze(spark, data))
    )


def driver_weekly_payouts(
    spark: SparkSession, data: Inputs, facts: str = ""
) -> DataFrame:
    """Compute weekly payouts per driver; every completed ride is paid once or held.

    If `facts` names a materialized `ride_facts` table, it is read instead of bronze.
    """
    return billing.weekly_payouts(
        _load_ride_facts(spark, data, facts), read_input(spark, data, "driver_pool")
    )


def fare_quote_accuracy(
    spark: SparkSession, data: Inputs, facts: str = ""
) -> DataFrame:
    """Measure the daily deviation of final fares from the prices quoted at request time.

    If `facts` names a materialized `ride_facts` table, it is read instead of bronze.
    """
    return billing.quote_accuracy(_load_ride_facts(spark, data, facts))


def approx_active_users(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate daily, weekly and total distinct passengers, drivers and rides from stored sketches."""
    daily_sketches = materialize(
        sketches.daily_id_sketches(_read_bronze(spark, data)), "daily_id_sketches"
    )
    return sketches.active_users(daily_sketches)


def approx_ride_quantiles(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate the daily p50, p95 and p99 of price, distance and duration."""
    return sketches.daily_quantiles(_read_bronze(spark, data))


def approx_heavy_accounts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find driver and passenger accounts with at least 1% of their role's events."""
    return sketches.heavy_accounts(_read_bronze(spark, data))


def repeat_pair_groups(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find connected components of drivers and passengers linked by repeat rides."""
    return network.repeat_groups(_read_bronze(spark, data))


def driver_network_rank(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute PageRank for each driver and passenger in the graph of completed rides."""
    return network.centrality(_read_bronze(spark, data))


def adjusted_driver_completion(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute driver completion rates adjusted for passenger effects and small sample sizes."""
    return network.adjusted_completion(_read_bronze(spark, data))

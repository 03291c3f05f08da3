"""Billing reports: the ride fact table, driver payouts and quote accuracy.

The gold tables count events, so a ride with three stages and one duplicate message is counted four
times. Payouts and billing must use ride-level data instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.nulls import all_not_null, sum_or_zero
from kerbside.functions.numbers import is_positive
from kerbside.functions.rides import STATUSES, has_status, normalize_id_or_null, stage
from kerbside.functions.times import plausible_time_or_null, utc_date
from kerbside.operators.percentiles import percentile_of, rank_values

COMMISSION_PERCENT = 20
# Fares above this are likely decimal point errors and are held for review.
MAX_PAYABLE_FARE = 400
QUOTE_TOLERANCE = 0.1


def ride_facts(bronze: DataFrame) -> DataFrame:
    """Build one row per ride ID with each stage's first timestamp, the outcome, quote and fare.

    `outcome` is the status of the latest completion or cancellation, or `open` if there is none.
    IDs, fare and distance take the latest non-null value, so corrections override earlier values
    but missing values do not. IDs are lowercased and trimmed. An event without a plausible
    timestamp sets no stage timestamp and sorts as the oldest, but its quote is only a fallback.

    This is a single aggregation, so partial aggregation before the shuffle handles skewed ride IDs.
    """
    event_ts = plausible_time_or_null("created_at_ts")

    def latest_non_null(value: Column) -> Column:
        candidate = F.struct(event_ts, stage(), value.alias("value"))
        return F.max(F.when(value.isNotNull(), candidate))["value"]

    def value_if_status(name: str, *statuses: str) -> Column:
        return F.when(has_status(*statuses), F.col(name))

    quote = F.when(
        has_status("requested") & all_not_null("price"),
        F.struct(event_ts.isNull(), event_ts, "price"),
    )
    final_status = latest_non_null(value_if_status("status", "cancelled", "completed"))
    return (
        bronze.filter(all_not_null("ride_id"))
        .groupBy("ride_id")
        .agg(
            latest_non_null(normalize_id_or_null("passenger_id")).alias("passenger_id"),
            latest_non_null(normalize_id_or_null("driver_id")).alias("driver_id"),
            *(
                F.min(F.when(has_status(name), event_ts)).alias(f"{name}_at")
                for name in STATUSES
            ),
            F.coalesce(final_status, F.lit("open")).alias("outcome"),
            F.min(quote)["price"].alias("quoted_price"),
            latest_non_null(value_if_status("price", "completed")).alias("fare"),
            latest_non_null(value_if_status("distance_km", "completed")).alias(
                "distance_km"
            ),
        )
    )


def weekly_payouts(
    facts: DataFrame, drivers: DataFrame, commission_percent: int = COMMISSION_PERCENT
) -> DataFrame:
    """Compute each driver's payout per completion week from `ride_facts`.

    Every completed ride is either paid or held. It is held if it has no valid fare, has no date
    (`week_start` is then null), or its driver ID does not match exactly one registered driver.
    Amounts are integer cents, so sums are order-independent. The commission is rounded down.
    """
    is_valid_fare = is_positive("fare") & (F.col("fare") <= MAX_PAYABLE_FARE)
    cents = F.when(is_valid_fare, F.round(F.col("fare") * 100).cast("long"))
    accounts = drivers.groupBy(normalize_id_or_null("driver_id").alias("account")).agg(
        F.when(F.count("*") == 1, F.min("driver_id")).alias("registered_id")
    )
    week = F.trunc(utc_date("completed_at"), "week").alias("week_start")
    # Aggregate before the join so a high-volume fleet account contributes only one row per week.
    weekly_earnings = (
        _filter_completed(facts)
        .groupBy(F.col("driver_id").alias("account"), week)
        .agg(
            F.count("*").alias("rides"),
            F.count(cents).alias("priced"),
            sum_or_zero(cents).alias("cents"),
        )
        .join(accounts, "account", "left")
    )
    payable_flag = all_not_null("registered_id", "week_start").cast("int")
    paid_rides = F.col("priced") * payable_flag
    fare_cents = F.col("cents") * payable_flag
    commission = F.floor(fare_cents * commission_percent / 100)
    return weekly_earnings.select(
        F.coalesce("registered_id", "account").alias("driver_id"),
        "week_start",
        paid_rides.alias("paid_rides"),
        (F.col("rides") - paid_rides).alias("held_rides"),
        fare_cents.alias("fare_cents"),
        commission.alias("commission_cents"),
        (fare_cents - commission).alias("payout_cents"),
    )


def quote_accuracy(facts: DataFrame, tolerance: float = QUOTE_TOLERANCE) -> DataFrame:
    """Compare final fares with quotes per completion date, using `ride_facts`.

    The fare-to-quote percentiles are exact. Unlike a mean, they are robust to outliers such as a
    price that is 100 times too large. Rides without a date are grouped under a null `ride_date`.
    """
    ratio, ride_count = F.col("ratio"), F.col("count")
    histogram = (
        _filter_completed(facts)
        .filter(is_positive("fare") & is_positive("quoted_price"))
        .withColumn("ratio", F.col("fare") / F.col("quoted_price"))
        .groupBy(F.struct(utc_date("completed_at").alias("date")).alias("day"), "ratio")
        .count()
    )
    return (
        rank_values(histogram, "day", "ratio", "count")
        .groupBy(F.col("day.date").alias("ride_date"))
        .agg(
            F.sum(ride_count).alias("quoted_rides"),
            sum_or_zero(F.when(ratio > 1 + tolerance, ride_count)).alias(
                "above_quote_rides"
            ),
            sum_or_zero(F.when(ratio < 1 - tolerance, ride_count)).alias(
                "below_quote_rides"
            ),
            *(percentile_of("ratio", p).alias(f"p{p}_fare_to_quote") for p in (50, 95)),
        )
    )


def _filter_completed(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("outcome") == "completed")

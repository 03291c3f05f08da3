"""Reports that use bounded-size sketches to avoid shuffling every id or value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.nulls import all_not_null
from kerbside.functions.numbers import is_finite
from kerbside.functions.times import utc_date
from kerbside.plans.silver import clean

# 2**14 registers give a standard error of 0.8% in at most 16 kB per sketch.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
ACCOUNT_COUNTERS = 4_096

_COUNTED_IDS = {
    "passengers": "passenger_id",
    "drivers": "driver_id",
    "rides": "ride_id",
}
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def daily_id_sketches(bronze: DataFrame) -> DataFrame:
    """Build row counts and HyperLogLog sketches of passengers, drivers and rides per event date."""

    def build_sketch(id_col: str) -> Column:
        # Hash ids first: sketches ignore empty strings, which are valid ids here.
        hashed = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col))
        return F.hll_sketch_agg(hashed, SKETCH_BITS)

    return (
        clean(bronze)
        .filter(all_not_null("created_at_ts"))
        .groupBy(utc_date("created_at_ts").alias("ride_date"))
        .agg(
            F.count("*").alias("total_rows"),
            *(
                build_sketch(id_col).alias(name)
                for name, id_col in _COUNTED_IDS.items()
            ),
        )
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per day, per week and overall, using only `daily_id_sketches`."""
    period_starts = {
        "day": F.col("ride_date"),
        "week": F.trunc("ride_date", "week"),
        "total": F.lit(None).cast("date"),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["total_rows", *_COUNTED_IDS], list(period_starts), "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _COUNTED_IDS
            ),
        )
    )


def daily_quantiles(bronze: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 of finite prices, distances and durations per event date."""

    def estimate_quantiles(measure: str) -> Column:
        value = F.when(is_finite(measure), F.col(measure))
        estimates = F.percentile_approx(
            value, list(_QUANTILES.values()), QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )

    measures = F.array(
        *map(estimate_quantiles, ("price", "distance_km", "ride_duration_minutes"))
    )
    return (
        clean(bronze)
        .groupBy(utc_date("created_at_ts").alias("ride_date"))
        .agg(measures.alias("measures"))
        .select("ride_date", F.inline("measures"))
        .filter(F.col("value_count") > 0)
    )


def heavy_accounts(bronze: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Find drivers and passengers with at least `1 / share_denominator` of their role's events.

    The first pass counts events in a fixed number of hash buckets. A heavy hitter's bucket must
    also meet the threshold, so the second pass counts only ids in those buckets, with no false
    negatives.
    """
    account_structs = (
        F.struct(F.lit(role).alias("role"), F.col(f"{role}_id").alias("account_id"))
        for role in ("driver", "passenger")
    )
    accounts = (
        bronze.select(F.inline(F.array(*account_structs)))
        .filter(all_not_null("account_id"))
        .withColumn("counter", F.pmod(F.xxhash64("account_id"), ACCOUNT_COUNTERS))
    )
    meets_threshold = F.col("count") * share_denominator >= F.col("role_rows")
    candidate_buckets = (
        accounts.groupBy("role", "counter")
        .count()
        .withColumn("role_rows", F.sum("count").over(Window.partitionBy("role")))
        .filter(meets_threshold)
        .drop("count")
    )
    # Safe to broadcast: each role has at most `share_denominator` candidate buckets.
    return (
        accounts.join(F.broadcast(candidate_buckets), ["role", "counter"])
        .groupBy("role", "account_id", "role_rows")
        .count()
        .filter(meets_threshold)
        .select(
            "role", "account_id", F.col("count").alias("estimated_rows"), "role_rows"
        )
    )

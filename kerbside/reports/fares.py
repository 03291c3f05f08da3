"""Fare percentiles and outlier detection by trip distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.nulls import all_not_null
from kerbside.functions.numbers import is_positive
from kerbside.operators.percentiles import percentile_of, rank_values
from kerbside.plans.silver import get_completed_events, get_distinct_trips

# Distances are bucketed into 1 km bands; the top band also includes all longer trips.
MAX_DISTANCE_BAND = 15
PERCENTILES = (25, 50, 75, 99)


def _with_distance_band(rides: DataFrame) -> DataFrame:
    band = F.floor(F.least("distance_km", F.lit(MAX_DISTANCE_BAND))).cast("int")
    valid_rides = rides.filter(is_positive("price") & is_positive("distance_km"))
    return valid_rides.withColumn("distance_band", band)


def percentiles_by_distance(bronze: DataFrame) -> DataFrame:
    """Compute exact fare percentiles per distance band, without interpolation.

    Trips without a positive, finite price and distance are excluded.
    """
    fares = _with_distance_band(get_distinct_trips(bronze, "distance_km", "price"))
    histogram = fares.groupBy("distance_band", "price").count()
    return (
        rank_values(histogram, "distance_band", "price", "count")
        .groupBy("distance_band")
        .agg(
            F.sum("count").alias("trips"),
            *(percentile_of("price", p).alias(f"p{p}_price") for p in PERCENTILES),
        )
    )


def outliers(bronze: DataFrame, factor: float = 2) -> DataFrame:
    """Find trips priced above `median * factor` or below `median / factor` for their band.

    These fares need review. The baseline is the median because outliers distort the mean.
    """
    medians = percentiles_by_distance(bronze).select(
        "distance_band", F.col("p50_price").alias("median_price")
    )
    price = F.col("price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "over").when(
        price < median / factor, "under"
    )
    # The broadcast has at most MAX_DISTANCE_BAND + 1 rows. Deduplicate last, when few rows remain.
    return (
        _with_distance_band(get_completed_events(bronze))
        .join(F.broadcast(medians), "distance_band")
        .withColumn("direction", direction)
        .filter(all_not_null("direction"))
        .distinct()
        .select(
            "ride_id",
            "driver_id",
            "start_time_ts",
            "distance_km",
            "price",
            "median_price",
            "direction",
        )
    )

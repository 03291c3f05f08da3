"""Reconciliation across layers to verify that a refresh preserved row counts and revenue."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.nulls import is_false_or_null, sum_or_zero
from kerbside.functions.rides import duration_minutes
from kerbside.functions.times import utc_date
from kerbside.plans.archive import count_completed_moves
from kerbside.plans.lake import Lake
from kerbside.plans.silver import clean

_COUNT_COLUMNS = (
    "bronze_rows",
    "rejected_rows",
    "silver_rows",
    "hourly_rides",
    "daily_rides",
)
_REVENUE_COLUMNS = ("silver_revenue", "hourly_revenue")


def reconcile(lake: Lake) -> DataFrame:
    """Return each stored table's totals per event date, and whether the row counts match.

    Archived events are included in the bronze and silver totals because gold still covers them.
    """
    archived = [
        lake.archive.events(move + 1).read()
        for move in range(count_completed_moves(lake.bronze))
    ]
    union_all = partial(
        reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
    )

    def select_metrics(df: DataFrame, date: Column, **metrics: Column) -> DataFrame:
        metric_cols = (metric.alias(name) for name, metric in metrics.items())
        return df.select(date.alias("ride_date"), *metric_cols)

    layers = [
        select_metrics(
            union_all([lake.bronze.read(), *archived]),
            utc_date("created_at_ts"),
            bronze_rows=F.lit(1),
            rejected_rows=is_false_or_null(duration_minutes() > 0).cast("int"),
        ),
        select_metrics(
            union_all([lake.silver.read(), *map(clean, archived)]),
            utc_date("created_at_ts"),
            silver_rows=F.lit(1),
            silver_revenue=F.col("price"),
        ),
        select_metrics(
            lake.gold["hourly_revenue"].read(),
            utc_date("event_hour"),
            hourly_rides=F.col("total_rides"),
            hourly_revenue=F.col("total_revenue"),
        ),
        select_metrics(
            lake.gold["ride_status_daily"].read(),
            F.col("ride_date"),
            daily_rides=F.col("total_rides"),
        ),
    ]
    valid_row_counts = [
        F.col("bronze_rows") - F.col("rejected_rows"),
        *_COUNT_COLUMNS[2:],
    ]
    return (
        union_all(layers)
        .groupBy("ride_date")
        .agg(
            *(sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS),
            *(F.sum(name).alias(name) for name in _REVENUE_COLUMNS),
        )
        .withColumn(
            "balanced", F.least(*valid_row_counts) == F.greatest(*valid_row_counts)
        )
    )

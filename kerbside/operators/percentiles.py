"""Exact percentiles that never gather a group's values in one place, as `percentile` does."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.scans import scan_in_ranges, sum_after, sum_before


def rank_values(histogram: DataFrame, key: str, value: str, count: str) -> DataFrame:
    """Given how often each value occurs per key, add the columns that `percentile_of` reads."""
    n = F.col(count)
    ranked = scan_in_ranges(
        histogram, [key], [value], _below=sum_before(n), _above=sum_after(n)
    )
    return ranked.withColumn("_up_to", F.col("_below") + n)


def percentile_of(value: str, percent: int) -> Column:
    """Aggregate ranked values into the one at position `percent` * n / 100, rounded up."""
    size = F.col("_up_to") + F.col("_above")
    return F.min(F.when(F.col("_up_to") * 100 >= size * percent, F.col(value)))

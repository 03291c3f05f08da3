"""Merge time intervals that overlap or are separated by a short gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.times import add_seconds


def merge_intervals(
    intervals_df: DataFrame, keys: Sequence[str], gap_seconds: int, sums: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (`start` to `end`) that are at most `gap_seconds` apart.

    Returns the keys, the merged `start` and `end`, and the total of each column in `sums`.
    Merging in stages gives the same result as merging all at once. Callers use this to handle
    hot keys in parallel: they merge within short time slots first, so the number of intervals
    left per key depends on the time span rather than the event volume.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals_df.withColumn(
            "_opens", F.col("start") > add_seconds(prev_max_end, gap_seconds)
        )
        .withColumn("_merged", F.count_if("_opens").over(window))
        .groupBy(*keys, "_merged")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .drop("_merged")
    )

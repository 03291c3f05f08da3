"""Week-over-week drift in trip distributions, which reveals pricing changes and stale models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import is_finite
from kerbside.functions.times import utc_date
from kerbside.operators.scans import scan_in_ranges, sum_after, sum_before
from kerbside.plans.silver import get_distinct_trips

# Critical value of the two-sample Kolmogorov-Smirnov test at the 1% significance level.
CRITICAL_VALUE = 1.63

_MEASURES = ("price", "distance_km", "ride_duration_minutes")
_WEEKS = ("current", "previous")


def weekly_drift(
    bronze: DataFrame, critical_value: float = CRITICAL_VALUE
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic per trip start week and measure.

    `drift` is the maximum difference between the empirical CDFs of a week and the previous week.
    Both `drift` and `drifted` are null if the previous week has no values. The CDFs are running
    sums over a range-partitioned histogram, so no week has to fit in a single task.
    """
    running_sums = {f"{week}_below": sum_before(F.col(week)) for week in _WEEKS}
    running_sums |= {f"{week}_above": sum_after(F.col(week)) for week in _WEEKS}

    def cumulative_count(week: str) -> Column:
        return F.col(f"{week}_below") + F.col(week)

    def total_count(week: str) -> Column:
        return cumulative_count(week) + F.col(f"{week}_above")

    current_cdf, previous_cdf = (
        F.try_divide(cumulative_count(week), total_count(week)) for week in _WEEKS
    )
    sample_size_factor = F.sqrt(
        1 / F.col("value_count") + F.try_divide(F.lit(1), "previous_count")
    )
    return (
        scan_in_ranges(
            _paired_histograms(bronze),
            ["week_start", "measure"],
            ["value"],
            **running_sums,
        )
        .groupBy("week_start", "measure")
        .agg(
            F.sum("current").alias("value_count"),
            F.sum("previous").alias("previous_count"),
            F.max(F.abs(current_cdf - previous_cdf)).alias("drift"),
        )
        .filter(F.col("value_count") > 0)
        .withColumn("drifted", F.col("drift") > critical_value * sample_size_factor)
    )


def _paired_histograms(bronze: DataFrame) -> DataFrame:
    """Count occurrences in the current and previous week for each week, measure and value."""
    week_offset = F.col("weeks_later")
    return (
        get_distinct_trips(bronze, "start_time_ts", *_MEASURES)
        .unpivot(
            F.trunc(utc_date("start_time_ts"), "week").alias("week"),
            _MEASURES,
            "measure",
            "value",
        )
        .filter(is_finite("value"))
        .withColumn("weeks_later", F.explode(F.lit([0, 1])))
        .groupBy(
            F.date_add("week", 7 * week_offset).alias("week_start"), "measure", "value"
        )
        .agg(
            *(F.count_if(week_offset == n).alias(week) for n, week in enumerate(_WEEKS))
        )
    )

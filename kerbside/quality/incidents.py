"""Detection of feed-wide incidents during which gold metrics are unreliable."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.nulls import true_condition_names, all_not_null
from kerbside.functions.times import HOUR, time_bucket, plausible_time_or_null
from kerbside.sources.scratch import checkpoint

FALSE_ALARM_RATE = 1e-5
# In a healthy feed, each field's null rate stays below this threshold.
MAX_NULL_RATE = 0.05

_COUNT_COLUMNS = ("rows_seen", "statuses", "prices")
_MIN_WEEKS = 3
# 90% of Poisson counts have a squared deviation below this multiple of their mean.
_POISSON_DISPERSION = 2.706


def feed_incidents(
    bronze: DataFrame,
    false_alarm_rate: float = FALSE_ALARM_RATE,
    max_null_rate: float = MAX_NULL_RATE,
) -> DataFrame:
    """Return one row per run of consecutive hours with the same `incident`, of any length.

    An hour is `silent` if it has at most 10% of its baseline row count, and `no_status` or
    `no_price` if that field is null in most rows. A run is reported if its probability in a healthy
    feed is below `false_alarm_rate`, so low traffic requires a longer run but is still checked.

    The feed is evaluated from its first active hour to the end of its last active day, capped at
    the current time.
    """
    row_count, baseline, hour, incident = map(
        F.col, ("rows_seen", "usual_rows", "hour", "incident")
    )
    conditions = {
        "silent": row_count * 10 <= baseline,
        "no_status": F.col("statuses") * 2 < row_count,
        "no_price": F.col("prices") * 2 < row_count,
    }
    is_silent = incident == "silent"
    null_count = row_count - F.when(
        incident == "no_status", F.col("statuses")
    ).otherwise(F.col("prices"))
    # Hours with a zero baseline keep an outage contiguous, but cannot start or end it.
    informative_hour = F.when(~is_silent | (baseline > 0), hour)
    surprisal = F.when(
        is_silent, _poisson_surprisal(row_count, baseline) / F.col("burstiness")
    ).otherwise(_poisson_surprisal(F.col("blanks"), row_count * max_null_rate))
    return (
        _compute_hourly_baselines(bronze)
        .withColumn(
            "burstiness",
            _overdispersion(row_count, baseline, sound=~conditions["silent"]),
        )
        .withColumn("incident", F.explode(true_condition_names(conditions)))
        .withColumn(
            "run",
            hour - F.row_number().over(Window.partitionBy(incident).orderBy(hour)),
        )
        .groupBy("incident", "run")
        .agg(
            F.timestamp_seconds(F.min(informative_hour) * HOUR).alias("started_at"),
            F.timestamp_seconds((F.max(informative_hour) + 1) * HOUR).alias("ended_at"),
            F.sum(row_count).alias("rows_seen"),
            F.sum(baseline).alias("usual_rows"),
            F.sum(null_count).alias("blanks"),
            F.max("burstiness").alias("burstiness"),
        )
        .filter(surprisal > -math.log(false_alarm_rate))
        .drop("run", "blanks", "burstiness")
    )


def _overdispersion(row_count: Column, baseline: Column, sound: Column) -> Column:
    """Estimate overdispersion relative to a Poisson process over the healthy (`sound`) hours."""
    dispersion = F.when(
        sound, F.pow(row_count - baseline, 2) / F.greatest(baseline, F.lit(1))
    )
    p90_dispersion = F.percentile(dispersion, 0.9).over(Window.partitionBy())
    return F.greatest(p90_dispersion / _POISSON_DISPERSION, F.lit(1))


def _poisson_surprisal(observed: Column, expected: Column) -> Column:
    """Return the negative log of the Chernoff bound on the Poisson tail probability."""
    return (
        expected
        - observed
        + F.coalesce(observed * F.log(F.try_divide(observed, expected)), F.lit(0.0))
    )


def _compute_hourly_baselines(bronze: DataFrame) -> DataFrame:
    """Compute the observed counts and baseline row count for every hour of the feed.

    The baseline is the median for that hour of the week over all active days, falling back to the
    hour of the day when history is short. A day is active if it has at least 10% of the
    event-weighted median daily row count, so outlier dates and outages do not lower the baseline.

    After the first aggregation, the data size is bounded by the number of calendar hours.
    """
    hour = F.col("hour")
    row_count = F.col("rows_seen")
    is_active = F.col("busy")
    global_window = Window.partitionBy()
    hourly_counts = checkpoint(
        bronze.groupBy(
            time_bucket(plausible_time_or_null("created_at_ts"), HOUR).alias("hour")
        )
        .agg(F.count("*"), F.count("status"), F.count("price"))
        .toDF("hour", *_COUNT_COLUMNS)
        .filter(all_not_null("hour"))
    )
    day = F.floor(hour / 24).alias("day")
    active_days = (
        hourly_counts.groupBy(day)
        .agg(F.sum(row_count).alias("rows_seen"))
        .select(
            "day",
            (
                row_count * 10
                >= F.percentile(row_count, 0.5, row_count).over(global_window)
            ).alias("busy"),
        )
        .filter(is_active)
    )
    hour_range = active_days.agg(
        F.sequence(F.min("day") * 24, F.max("day") * 24 + 23).alias("hours")
    )
    hours = (
        hour_range.select(F.explode("hours").alias("hour"))
        .filter(hour < time_bucket(F.current_timestamp(), HOUR))
        .select("hour", day)
        .join(active_days, "day", "left")
        .join(hourly_counts, "hour", "left")
        .fillna(0, _COUNT_COLUMNS)
    )
    weekly_window, daily_window = (
        Window.partitionBy(hour % period) for period in (7 * 24, 24)
    )
    median = F.median(F.when(is_active, row_count))
    weekly_baseline = F.when(
        F.count(is_active).over(weekly_window) >= _MIN_WEEKS, median.over(weekly_window)
    )
    first_active_hour = F.min(F.when(row_count * 10 > F.col("usual_rows"), hour)).over(
        global_window
    )
    baselines = hours.withColumn(
        "usual_rows", F.coalesce(weekly_baseline, median.over(daily_window))
    )
    return baselines.withColumn("began", first_active_hour).filter(
        hour >= F.col("began")
    )

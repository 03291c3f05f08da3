"""Completeness and validity checks for the bronze table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.fingerprints import fingerprint
from kerbside.functions.nulls import is_false_or_null, all_not_null, sum_or_zero
from kerbside.functions.numbers import is_positive
from kerbside.functions.rides import (
    STATUSES,
    duration_minutes,
    has_status,
    normalize_id,
)
from kerbside.functions.times import utc_date
from kerbside.plans.silver import clean
from kerbside.schemas import BRONZE_SCHEMA


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's null count, distinct count, top value frequency and max string length.

    All columns are profiled in one scan and one large shuffle. Each cell is unpivoted into a row
    with one column per data type, so values are compared in their native type, not as strings.
    """
    dtypes = list(dict.fromkeys(["string", *(dtype for _, dtype in df.dtypes)]))
    value_cols = [f"slot_{index}" for index in range(len(dtypes))]

    def build_cell_struct(position: int, name: str, source_dtype: str) -> Column:
        values = (
            F.col(name) if dtype == source_dtype else F.lit(None).cast(dtype)
            for dtype in dtypes
        )
        fields = (value.alias(col) for value, col in zip(values, value_cols))
        return F.struct(F.lit(position).alias("position"), *fields)

    cells = F.array(
        *(
            build_cell_struct(position, *column)
            for position, column in enumerate(df.dtypes)
        )
    )
    histogram = df.select(F.inline(cells)).groupBy("position", *value_cols).count()
    column_positions = df.sparkSession.range(len(df.columns)).toDF("position")
    non_null_count = F.coalesce(
        *(F.when(F.col(col).isNotNull(), F.col("count")) for col in value_cols)
    )
    return (
        histogram.unionByName(column_positions, allowMissingColumns=True)
        .groupBy(F.lit(df.columns)[F.col("position").cast("int")].alias("column_name"))
        .agg(
            sum_or_zero("count").alias("row_count"),
            (sum_or_zero("count") - sum_or_zero(non_null_count)).alias("null_count"),
            F.count(non_null_count).alias("distinct_count"),
            F.coalesce(F.max(non_null_count), F.lit(0)).alias("top_value_rows"),
            F.max(F.length(value_cols[0])).alias("max_length"),
        )
    )


def daily_rule_violations(bronze: DataFrame) -> DataFrame:
    """Count the rows violating each quality rule per event date. A row may violate several rules.

    A spike in one count shows when a producer shipped a faulty release. `repeated_rows` counts
    duplicates beyond the first occurrence.
    """
    ride_id, passenger_id, driver_id = map(
        F.col, ("ride_id", "passenger_id", "driver_id")
    )
    rules = {
        "missing_id_rows": (ride_id != "") & (passenger_id != "") & (driver_id != ""),
        "unknown_status_rows": has_status(*STATUSES),
        "bad_price_rows": is_positive("price"),
        "bad_distance_rows": is_positive("distance_km"),
        "bad_duration_rows": duration_minutes() > 0,
    }
    violation_flags = (
        is_false_or_null(rule).alias(name) for name, rule in rules.items()
    )
    date = utc_date("created_at_ts").alias("ride_date")
    row_count = F.col("count")
    events = bronze.groupBy(
        date, *violation_flags, *fingerprint(BRONZE_SCHEMA.names)
    ).count()
    return events.groupBy("ride_date").agg(
        F.sum(row_count).alias("total_rows"),
        *(sum_or_zero(F.when(F.col(name), row_count)).alias(name) for name in rules),
        F.sum(row_count - 1).alias("repeated_rows"),
    )


def driver_coverage(bronze: DataFrame, drivers: DataFrame) -> DataFrame:
    """Classify each driver ID as `active`, `idle` (registered, no rides) or `unregistered`."""
    driver_activity = (
        clean(bronze)
        .filter(all_not_null("driver_id"))
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("total_rides"),
            F.max("created_at_ts").alias("last_event_ts"),
        )
    )
    registered = drivers.select(
        "driver_id", "joined_on", F.lit(True).alias("registered")
    )
    coverage = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(F.col("total_rides").isNull(), "idle")
        .otherwise("active")
    )
    return (
        driver_activity.join(registered, "driver_id", "full")
        .withColumn("coverage", coverage)
        .select("driver_id", "coverage", "joined_on", "total_rides", "last_event_ts")
        .fillna(0, "total_rides")
    )


def driver_id_repairs(bronze: DataFrame, drivers: DataFrame) -> DataFrame:
    """Find unregistered IDs that match exactly one registered driver, ignoring case and padding.

    The driver statistics attribute these rides and their revenue to a nonexistent account.
    """
    normalized_id = normalize_id("driver_id").alias("plain_id")
    id_lookup = (
        drivers.groupBy(normalized_id)
        .agg(
            F.min("driver_id").alias("registered_id"), F.count("*").alias("candidates")
        )
        .filter(F.col("candidates") == 1)
    )
    return (
        clean(bronze)
        .groupBy("driver_id")
        .agg(F.count("*").alias("total_rides"), F.sum("price").alias("total_revenue"))
        .join(drivers, "driver_id", "left_anti")
        .select("*", normalized_id)
        .join(id_lookup, "plain_id")
        .select("driver_id", "registered_id", "total_rides", "total_revenue")
    )

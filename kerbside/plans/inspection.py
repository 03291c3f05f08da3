"""Read-only helpers for inspecting stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.nulls import all_not_null
from kerbside.sources.scratch import checkpoint


def first_rows(
    df: DataFrame, order_by: Sequence[Column | str], num_rows: int
) -> DataFrame:
    """Return the top `num_rows` rows with their `position`. Each task emits only its own top N."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(num_rows).select(position.alias("position"), "*")


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the exact `row_count`."""
    return df.agg(F.count("*").alias("row_count"))


def describe(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, type and nullability, plus the table's row count."""
    column_metadata = (
        F.struct(
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.nullable).alias("nullable"),
        )
        for position, field in enumerate(df.schema, 1)
    )
    return row_count(df).select(F.inline(F.array(*column_metadata)), "row_count")


def show(
    df: DataFrame, num_rows: int, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Print up to `num_rows` untruncated rows and the schema, and return those rows.

    Without `order_by`, the selected rows are arbitrary.
    """
    preview_df = (
        checkpoint(first_rows(df, order_by, num_rows))
        if order_by
        else df.limit(num_rows)
    )
    preview_df.show(num_rows, truncate=False)
    df.printSchema()
    return preview_df


def show_latest(events: DataFrame, num_rows: int) -> DataFrame:
    """Call `show` on the latest events, using the remaining columns as tie-breakers.

    The cutoff is computed from the timestamp column alone, so predicate pushdown avoids reading
    the other columns from most files.
    """
    latest_first = F.desc_nulls_last("created_at_ts")
    latest_df = (
        events.filter(all_not_null("created_at_ts"))
        .orderBy(latest_first)
        .limit(num_rows)
    )
    timestamps = latest_df.select(F.unix_micros("created_at_ts")).collect()
    if timestamps and len(timestamps) == num_rows:
        events = events.filter(
            F.col("created_at_ts") >= F.timestamp_micros(F.lit(min(timestamps)[0]))
        )
    tie_breakers = events.drop("created_at_ts").columns
    return show(events, num_rows, [latest_first, *map(F.asc_nulls_last, tie_breakers)])

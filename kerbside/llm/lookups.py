"""Skew-aware joins to lookup tables with one row per key.

A single key may account for a third of the input rows. Spark's built-in skew handling does not
apply when one side was just aggregated on the join key, which is the usual case here, so hot keys
are detected and salted explicitly. Without hot keys, these are plain joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.skew import HotKeys


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table. Materialise `df` first, as an extra pass counts its keys."""
    return HotKeys.of(df, key).join(df, lookup_df, key, how)


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-key aggregates to each row, like a window function. Drop rows with a null key."""
    return join_lookup(df, df.groupBy(key).agg(*aggregates), key)


def with_lookup_column(
    df: DataFrame, name: str, key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Set column `name` to the matching value from a key-value table, or null if there is none.

    The other columns of `df` may have any name and type.
    """
    keyed_df = df.drop(name).select(F.struct("*").alias("row"), key.alias("key"))
    joined_df = HotKeys.of(keyed_df, "key").join(
        keyed_df, lookup_df.toDF("key", "value"), "key", "left", by=()
    )
    return joined_df.select("row.*", F.col("value").alias(name))

"""Null-safe semi and anti joins: null keys match each other, as they do in `groupBy`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` whose join key has a match in `right_df`."""
    return _join(left_df, right_df, keys, "left_semi")


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` whose join key has no match in `right_df`."""
    return _join(left_df, right_df, keys, "left_anti")


def _join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys_df = right_df.select(
        *(F.col(key).alias(f"_other_{key}") for key in keys)
    )
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return left_df.join(right_keys_df, join_conditions, how)

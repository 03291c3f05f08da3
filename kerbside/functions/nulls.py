"""Null-safe predicates and aggregates."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return true if no column is null. Unlike `dropna`, this supports predicate pushdown."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def is_false_or_null(condition: Column) -> Column:
    """Return true if the condition evaluates to false or null."""
    return ~condition.eqNullSafe(True)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, treating null as false."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum the column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))

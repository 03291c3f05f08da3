"""Predicates and bounds for doubles, which may be null, NaN or infinite in any producer's data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Return true unless NaN or infinite; null for null input. Spark orders NaN above infinity."""
    return (F.col(column) > -math.inf) & (F.col(column) < math.inf)


def is_positive(column: str) -> Column:
    """Return true if the value is finite and greater than zero; null for null input."""
    return (F.col(column) > 0) & (F.col(column) < math.inf)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to [lower, upper], preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_to_hundredths(value: Column) -> Column:
    """Round to the nearest 0.01, avoiding the per-row decimal arithmetic of `round`."""
    return F.rint(value * 100) / 100

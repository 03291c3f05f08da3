"""Fit a tariff for each vehicle class by least-squares regression on typical trips."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.rides import is_in_typical_ranges
from kerbside.plans.silver import get_distinct_trips

MIN_TRIPS = 10

_VARIABLES = {"km": "distance_km", "min": "ride_duration_minutes", "price": "price"}
_VARIABLE_PAIRS = tuple(combinations_with_replacement(_VARIABLES, 2))
# Variances below this tolerance are floating-point noise, so the fit has no unique solution.
_EPSILON = 1e-10


def fit_tariffs(bronze_df: DataFrame, drivers_df: DataFrame) -> DataFrame:
    """Return `base_fare`, `per_km`, `per_minute` and `rmse` per class, or nulls if undetermined.

    The fit only needs sums of the variables and their pairwise products. These are pre-aggregated
    per driver before joining the drivers table, then all classes are solved in closed form.
    """
    terms = {
        "trips": F.lit(1),
        **{alias: F.col(name) for alias, name in _VARIABLES.items()},
    }
    terms |= {f"{a}_{b}": terms[a] * terms[b] for a, b in _VARIABLE_PAIRS}
    sums_df = (
        get_distinct_trips(bronze_df, "driver_id", *_VARIABLES.values())
        .filter(is_in_typical_ranges())
        .groupBy("driver_id")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .join(drivers_df.select("driver_id", "vehicle_class"), "driver_id", "left")
        .groupBy("vehicle_class")
        .agg(*(F.sum(name).alias(name) for name in terms))
    )
    return _solve_coefficients(sums_df)


def _solve_coefficients(sums_df: DataFrame) -> DataFrame:
    """Solve the regression with Cramer's rule on the distance, duration and price covariances."""

    def mean(name: str) -> Column:
        return F.col(name) / F.col("trips")

    covariances = {
        f"{a}_{b}": mean(f"{a}_{b}") - mean(a) * mean(b) for a, b in _VARIABLE_PAIRS
    }
    km_km, km_min, km_price, min_min, min_price, price_price = map(F.col, covariances)
    determinant = km_km * min_min - km_min * km_min
    has_unique_solution = determinant > _EPSILON * (km_km + min_min + _EPSILON)
    divisor = F.when((F.col("trips") >= MIN_TRIPS) & has_unique_solution, determinant)
    rates = {
        "per_km": (km_price * min_min - min_price * km_min) / divisor,
        "per_minute": (min_price * km_km - km_price * km_min) / divisor,
    }
    per_km, per_minute = map(F.col, rates)
    residual_var = price_price - per_km * km_price - per_minute * min_price
    return (
        sums_df.withColumns(covariances)
        .withColumns(rates)
        .select(
            "vehicle_class",
            "trips",
            (mean("price") - per_km * mean("km") - per_minute * mean("min")).alias(
                "base_fare"
            ),
            per_km,
            per_minute,
            F.when(residual_var < _EPSILON, 0.0)
            .otherwise(F.sqrt(residual_var))
            .alias("rmse"),
        )
    )

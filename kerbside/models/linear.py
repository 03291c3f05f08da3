"""Linear models fitted with MLlib, stored as coefficient tables and scored as column expressions."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.sources.scratch import cached

_INTERCEPT = "intercept"
# Floating-point sums across partitions vary slightly between runs; round for reproducibility.
_DECIMALS = 6


def hour_features(hour: Column) -> dict[str, Column]:
    """One-hot encode the hour of day."""
    return {f"hour_{h:02d}": (hour == h).cast("double") for h in range(24)}


def fit(
    estimator: Estimator, train_df: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Fit the estimator against `label` and return one `coefficient` row per `feature`.

    Returns no rows if the training set is empty. Caches the input rows rather than the feature
    vectors, which are several times larger.
    """
    feature_vector = array_to_vector(F.array(*features.values())).alias("features")
    coefficients = {}
    with cached(train_df):
        if train_df.count():
            model = estimator.fit(train_df.select("*", feature_vector))
            coefficients = {
                _INTERCEPT: model.intercept,
                **dict(zip(features, model.coefficients)),
            }
    values = [round(float(value), _DECIMALS) for value in coefficients.values()]
    names = F.lit(list(coefficients)).cast("array<string>")
    coefficient_map = F.map_from_arrays(names, F.lit(values).cast("array<double>"))
    single_row_df = train_df.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(
        F.explode(coefficient_map).alias("feature", "coefficient")
    )


def score(coefficients_df: DataFrame, features: Mapping[str, Column]) -> Column:
    """Return the intercept plus the weighted sum of features, or null if there are no coefficients."""
    coefficients = dict(coefficients_df.collect())
    intercept = F.lit(coefficients.pop(_INTERCEPT, None)).cast("double")
    return sum(
        (features[name] * value for name, value in sorted(coefficients.items())),
        intercept,
    )

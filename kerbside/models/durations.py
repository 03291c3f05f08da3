"""Predict trip duration from distance and start hour.

Traffic has a multiplicative effect on duration, so the model is linear in log space. This also
keeps every prediction positive.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import clamp, is_positive, round_to_hundredths
from kerbside.functions.times import hour_of_day
from kerbside.models import linear
from kerbside.models.base import StoredModel
from kerbside.plans.silver import get_distinct_trips

PLAUSIBLE_KM = (0.1, 200)
PLAUSIBLE_KM_PER_HOUR = (3, 130)

# Down-weight trips with implausible speeds so they only affect the fit if there is no other data.
_IMPLAUSIBLE_WEIGHT = 1e-6


class DurationModel(StoredModel):
    """Predicts trip duration in minutes. Persisted as a table of coefficients."""

    def examples(self, bronze_df: DataFrame) -> DataFrame:
        """Return distinct completed trips with a positive distance, labelled with `actual_minutes`."""
        return (
            get_distinct_trips(
                bronze_df,
                "ride_id",
                "start_time_ts",
                "distance_km",
                "ride_duration_minutes",
            )
            .filter(is_positive("distance_km"))
            .withColumnRenamed("ride_duration_minutes", "actual_minutes")
        )

    def fit(self, examples_df: DataFrame) -> None:
        """Fit on weighted means per distance and hour, which is equivalent to fitting on every trip."""
        speed_kmh = F.col("distance_km") / F.col("actual_minutes") * 60
        weight = F.when(speed_kmh.between(*PLAUSIBLE_KM_PER_HOUR), 1.0).otherwise(
            _IMPLAUSIBLE_WEIGHT
        )
        agg_df = examples_df.groupBy(
            _clamped_distance_km().alias("km"),
            hour_of_day("start_time_ts").alias("hour"),
        ).agg(
            (F.sum(weight * F.log("actual_minutes")) / F.sum(weight)).alias("label"),
            F.sum(weight).alias("weight"),
        )
        estimator = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
        coefficients_df = linear.fit(
            estimator, agg_df, _features(F.col("km"), F.col("hour"))
        )
        self.table("coefficients").overwrite(coefficients_df)

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add `predicted_minutes`, using only `distance_km` and `start_time_ts`."""
        features = _features(_clamped_distance_km(), hour_of_day("start_time_ts"))
        log_minutes = linear.score(self.table("coefficients").read(), features)
        return examples_df.withColumn(
            "predicted_minutes", F.exp(clamp(log_minutes, -20, 20))
        )


def _clamped_distance_km() -> Column:
    return round_to_hundredths(clamp(F.col("distance_km"), *PLAUSIBLE_KM))


def _features(km: Column, hour: Column) -> dict[str, Column]:
    return {
        "log_km": F.log(km),
        "log_km_squared": F.log(km) ** 2,
        **linear.hour_features(hour),
    }

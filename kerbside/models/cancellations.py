"""Predict a ride's cancellation probability from features available at request time.

Uses logistic regression on the quote, the hour of day, and the passenger's and driver's
cancellation rates on their other rides.
"""

from functools import reduce

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.nulls import all_not_null
from kerbside.functions.numbers import clamp, is_positive
from kerbside.functions.rides import has_status
from kerbside.functions.times import hour_of_day
from kerbside.models import linear
from kerbside.models.base import StoredModel
from kerbside.operators.skew import HotKeys
from kerbside.plans.silver import enrich

# Per quote column: (default for missing or invalid values, upper bound).
_QUOTE_SCALES = {
    "price": (20, 80),
    "distance_km": (6, 25),
    "ride_duration_minutes": (14, 60),
}
_ACCOUNT_COLUMNS = ("passenger_id", "driver_id")
# Smooth each account's rate with this many average rides, so short histories carry little weight.
_PRIOR_RIDES = 20


class CancellationModel(StoredModel):
    """Predicts cancellation risk. Persisted as tables of account statistics and coefficients."""

    def examples(self, bronze_df: DataFrame) -> DataFrame:
        """Return each ride's first request, labelled with whether it ever `was_cancelled`."""
        is_request = has_status("requested") & all_not_null("created_at_ts")
        request = F.struct(
            F.col("created_at_ts").alias("requested_at"),
            *_QUOTE_SCALES,
            *_ACCOUNT_COLUMNS,
        )
        return (
            enrich(bronze_df)
            .filter(all_not_null("ride_id") & has_status("requested", "cancelled"))
            .groupBy("ride_id")
            .agg(
                F.min(F.when(is_request, request)).alias("request"),
                F.bool_or(has_status("cancelled")).alias("was_cancelled"),
            )
            .filter(all_not_null("request"))
            .select("ride_id", "request.*", "was_cancelled")
        )

    def fit(self, examples_df: DataFrame) -> None:
        """Count rides and cancellations per account, then fit the logistic regression."""
        role_stats_dfs = (
            examples_df.filter(all_not_null(account_col))
            .groupBy(
                F.lit(account_col).alias("role"), F.col(account_col).alias("account_id")
            )
            .agg(
                F.count("*").alias("rides"),
                F.count_if("was_cancelled").alias("cancelled"),
            )
            for account_col in _ACCOUNT_COLUMNS
        )
        self.table("records").overwrite(reduce(DataFrame.union, role_stats_dfs))

        label = F.col("was_cancelled").cast("double")
        train_df = self._with_records(examples_df).withColumn("label", label)
        # Leave-one-out: exclude each ride from its own accounts' counts to avoid target leakage.
        for account_col in _ACCOUNT_COLUMNS:
            train_df = train_df.withColumns(
                {
                    f"{account_col}_rides": F.col(f"{account_col}_rides") - 1,
                    f"{account_col}_cancelled": F.col(f"{account_col}_cancelled")
                    - label,
                }
            )
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.001, tol=1e-3
        )
        coefficients_df = linear.fit(
            estimator, train_df.drop("ride_id", *_ACCOUNT_COLUMNS), _features()
        )
        self.table("coefficients").overwrite(coefficients_df)

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add the cancellation probability as `risk`, or null if the training set was empty."""
        log_odds = linear.score(self.table("coefficients").read(), _features())
        risk = 1 / (1 + F.exp(-log_odds))
        return self._with_records(examples_df).select(
            *examples_df.columns, risk.alias("risk")
        )

    def _with_records(self, rides_df: DataFrame) -> DataFrame:
        joined_df = rides_df
        stats_df = self.table("records").read()
        for account_col in _ACCOUNT_COLUMNS:
            role_stats_df = stats_df.filter(F.col("role") == account_col).drop("role")
            role_stats_df = role_stats_df.toDF(
                account_col, f"{account_col}_rides", f"{account_col}_cancelled"
            )
            joined_df = HotKeys.of(rides_df, account_col).join(
                joined_df, role_stats_df, account_col, "left"
            )
        return joined_df


def _features() -> dict[str, Column]:
    features = linear.hour_features(hour_of_day("requested_at"))
    for name, (default, cap) in _QUOTE_SCALES.items():
        features[name] = F.when(
            is_positive(name), clamp(F.col(name), 0, cap)
        ).otherwise(default)
    for account_col in _ACCOUNT_COLUMNS:
        smoothed_total = F.col(f"{account_col}_rides") + _PRIOR_RIDES
        for count_col in (f"{account_col}_rides", f"{account_col}_cancelled"):
            features[count_col] = F.coalesce(
                F.col(count_col) / smoothed_total, F.lit(0.0)
            )
    return features

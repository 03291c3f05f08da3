"""Ride anomaly scoring against fleet-wide and per-driver baselines.

Each signal is converted to a robust z-score around the fleet median, so the outliers being
detected do not skew the baseline. A driver's baseline is their mean z-score, so a premium car's
high fares are not flagged, but the same fare in a small car is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.nulls import all_not_null
from kerbside.functions.numbers import clamp, is_positive, round_to_hundredths
from kerbside.models.base import StoredModel
from kerbside.operators.skew import HotKeys
from kerbside.plans.current_rides import latest_per_ride
from kerbside.plans.silver import enrich

# Z-score assigned to impossible values, such as a negative price.
IMPOSSIBLE_SCORE = 10.0

_MEASURE_COLUMNS = {
    "price": "price",
    "distance": "distance_km",
    "duration": "ride_duration_minutes",
}
_RATIOS = {"fare_per_km": ("price", "distance"), "speed": ("distance", "duration")}
_SIGNALS = (*_MEASURE_COLUMNS, *_RATIOS)
_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.05
# Smooth each driver's baseline with this many average rides, so a few outliers cannot dominate it.
_PRIOR_RIDES = 10


class AnomalyModel(StoredModel):
    """Scores rides for anomalies. Persisted as tables of fleet and per-driver baselines."""

    def examples(self, bronze_df: DataFrame) -> DataFrame:
        """Return one row per ride ID, with the values from its latest event."""
        output_cols = ["ride_id", "driver_id", *_MEASURE_COLUMNS.values()]
        return latest_per_ride(
            enrich(bronze_df).select(*output_cols, "status", "created_at_ts")
        ).select(output_cols)

    def fit(self, examples_df: DataFrame) -> None:
        """Compute and store the fleet baselines, then each driver's smoothed mean z-scores."""
        self.table("norms").overwrite(_compute_baselines(examples_df))

        def smoothed_mean(z_score: Column) -> Column:
            return F.sum(clamp(z_score, -3, 3)) / (F.count(z_score) + _PRIOR_RIDES)

        baselines = (
            smoothed_mean(z_score).alias(f"{name}_habit")
            for name, z_score in self._from_fleet().items()
        )
        by_driver = examples_df.filter(all_not_null("driver_id")).groupBy("driver_id")
        self.table("habits").overwrite(by_driver.agg(*baselines))

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add `anomaly_score`, a ride's largest deviation, and `main_signal`, the signal behind it.

        Typical rides score below about 3. A ride whose signals are all null scores 0.
        """
        signal_scores = []
        for name, z_score in self._from_fleet().items():
            score = F.abs(z_score - F.coalesce(f"{name}_habit", F.lit(0.0)))
            if name in _MEASURE_COLUMNS:
                score = F.when(
                    ~is_positive(_MEASURE_COLUMNS[name]), IMPOSSIBLE_SCORE
                ).otherwise(score)
            signal_scores.append(
                F.struct(score.alias("size"), F.lit(name).alias("signal"))
            )
        hot_keys = HotKeys.of(examples_df, "driver_id")
        top_signal = F.col("largest")
        return (
            hot_keys.join(examples_df, self.table("habits").read(), "driver_id", "left")
            .withColumn("largest", F.greatest(*signal_scores))
            .select(
                *examples_df.columns,
                F.coalesce(F.round(top_signal["size"], 4), F.lit(0.0)).alias(
                    "anomaly_score"
                ),
                F.when(top_signal["size"].isNotNull(), top_signal["signal"]).alias(
                    "main_signal"
                ),
            )
        )

    def _from_fleet(self) -> dict[str, Column]:
        z_scores = dict.fromkeys(_SIGNALS, F.lit(None).cast("double"))
        log_cols = _log_signals()
        for name, median, spread in self.table("norms").read().collect():
            z_scores[name] = (log_cols[name] - median) / spread
        return z_scores


def _compute_baselines(rides_df: DataFrame) -> DataFrame:
    """Compute the `median` and `spread` of each log-transformed `signal`."""
    # Bin the log values in 1% steps so the histogram size does not grow with the ride count.
    binned_df = rides_df.select(
        *(round_to_hundredths(log).alias(name) for name, log in _log_signals().items())
    )
    unpivoted_df = binned_df.unpivot([], None, "signal", "log").filter(
        all_not_null("log")
    )
    histogram_df = unpivoted_df.groupBy("signal", "log").count()
    q1, median, q3 = (F.percentile("log", q, F.col("count")) for q in (0.25, 0.5, 0.75))
    spread = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD))
    return histogram_df.groupBy("signal").agg(
        median.alias("median"), spread.alias("spread")
    )


def _log_signals() -> dict[str, Column]:
    log_cols = {
        name: F.when(is_positive(column), F.log(column))
        for name, column in _MEASURE_COLUMNS.items()
    }
    return log_cols | {
        name: log_cols[numer] - log_cols[denom]
        for name, (numer, denom) in _RATIOS.items()
    }

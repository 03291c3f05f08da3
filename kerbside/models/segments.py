"""Driver segmentation using k-means on ride statistics, excluding outlier rides."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.nulls import all_not_null
from kerbside.functions.rides import is_in_typical_ranges
from kerbside.models.base import StoredModel
from kerbside.plans import gold
from kerbside.plans.silver import clean

FEATURES = (
    "avg_price",
    "avg_distance_km",
    "avg_ride_duration_minutes",
    "completion_rate",
)
MIN_RIDES = 5
NUM_SEGMENTS = 4

_MAX_KMEANS_ATTEMPTS = 10
# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_EPSILON = 1e-9


class SegmentModel(StoredModel):
    """Assigns drivers to segments. Persisted as a table of centroids and feature scales."""

    def examples(self, bronze_df: DataFrame) -> DataFrame:
        """Compute features for each driver with at least `MIN_RIDES` rides in the typical ranges."""
        typical_rides_df = clean(bronze_df).filter(
            all_not_null("driver_id") & is_in_typical_ranges()
        )
        drivers_df = gold.driver_stats().compute(typical_rides_df)
        return drivers_df.filter(F.col("total_rides") >= MIN_RIDES).select(
            "driver_id", *FEATURES
        )

    def fit(self, examples_df: DataFrame) -> None:
        """Cluster the standardised features. If all features are constant, use a single segment."""
        stddevs = examples_df.agg(*map(F.stddev_pop, FEATURES)).first()
        scales = {
            name: 1 / stddev if stddev and stddev > _EPSILON else 0.0
            for name, stddev in zip(FEATURES, stddevs)
        }
        if any(scales.values()):
            clustered_df = _cluster_drivers(examples_df, scales)
        else:
            clustered_df = examples_df.withColumn("prediction", F.lit(0))
        centroids_df = clustered_df.groupBy(
            (F.col("prediction") + 1).alias("segment")
        ).agg(
            F.count("*").alias("drivers"),
            *(F.avg(name).alias(name) for name in FEATURES),
            *(F.lit(scale).alias(f"{name}_scale") for name, scale in scales.items()),
        )
        self.table("means").overwrite(centroids_df)

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add the `segment` of the nearest centroid."""
        candidates = []
        for centroid in self.table("means").read().collect():
            diffs = (
                (F.col(name) - centroid[name]) * centroid[f"{name}_scale"]
                for name in FEATURES
            )
            squared_distance = sum(diff * diff for diff in diffs).alias("distance")
            candidates.append(
                F.struct(squared_distance, F.lit(centroid.segment).alias("segment"))
            )
        nearest_segment = (
            F.array_min(F.array(*candidates))["segment"]
            if candidates
            else F.lit(None).cast("int")
        )
        return examples_df.withColumn("segment", nearest_segment)


def _cluster_drivers(drivers_df: DataFrame, scales: dict[str, float]) -> DataFrame:
    """Run k-means, retrying with a different seed if any cluster is empty."""
    # Distances are translation-invariant, so features need scaling but not centring.
    feature_vector = array_to_vector(
        F.array(*(F.col(name) * scale for name, scale in scales.items()))
    )
    features_df = drivers_df.withColumn("features", feature_vector)
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        model = KMeans(k=NUM_SEGMENTS, seed=seed, maxIter=200, tol=2e-3).fit(
            features_df
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == NUM_SEGMENTS:
            break
    return model.transform(features_df)

"""Queries that train models on the input tables, persist them and score from the stored models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.times import utc_midnight
from kerbside.models import forecast, tariffs
from kerbside.models.anomalies import AnomalyModel
from kerbside.models.cancellations import CancellationModel
from kerbside.models.durations import DurationModel
from kerbside.models.segments import SegmentModel
from kerbside.sources.inputs import Inputs, read_input
from kerbside.sources.scratch import checkpoint, new_scratch_path
from kerbside.sources.tables import materialize

# Predictive models train on data before this date and score data from this date onward.
SCORING_START_DATE = date(2025, 3, 24)


def fare_model(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate the base fare, price per kilometre and price per minute for each vehicle class."""
    rides_df = read_input(spark, data, "bronze_rides")
    drivers_df = read_input(spark, data, "driver_pool")
    return materialize(tariffs.fit_tariffs(rides_df, drivers_df), "tariffs")


def ride_duration_prediction(
    spark: SparkSession, data: Inputs, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Train on trips before `scored_from` and return predicted and actual minutes for later trips."""
    model = DurationModel(spark, new_scratch_path(spark, "duration_model"))
    trips_df = model.examples(read_input(spark, data, "bronze_rides"))
    is_train = F.col("start_time_ts") < utc_midnight(F.lit(scored_from))
    model.fit(trips_df.filter(is_train))
    return model.predict(trips_df.filter(~is_train))


def cancellation_risk(
    spark: SparkSession, data: Inputs, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Train on requests before `scored_from` and predict cancellation risk for later requests."""
    model = CancellationModel(spark, new_scratch_path(spark, "cancellation_model"))
    rides_df = checkpoint(model.examples(read_input(spark, data, "bronze_rides")))
    is_train = F.col("requested_at") < utc_midnight(F.lit(scored_from))
    model.fit(rides_df.filter(is_train))
    scored_df = model.predict(rides_df.filter(~is_train))
    return scored_df.select("ride_id", "requested_at", "was_cancelled", "risk")


def driver_segments(spark: SparkSession, data: Inputs) -> DataFrame:
    """Cluster drivers into four segments by mean price, distance, duration and completion rate."""
    model = SegmentModel(spark, new_scratch_path(spark, "segment_model"))
    drivers_df = checkpoint(model.examples(read_input(spark, data, "bronze_rides")))
    model.fit(drivers_df)
    return model.predict(drivers_df)


def hourly_demand_forecast(
    spark: SparkSession,
    data: Inputs,
    first_day: date = SCORING_START_DATE,
    half_life_weeks: float = forecast.HALF_LIFE_WEEKS,
) -> DataFrame:
    """Forecast a week of hourly ride counts from earlier weeks and return them with the actuals."""
    rides_df = read_input(spark, data, "bronze_rides")
    return materialize(
        forecast.forecast_week(rides_df, first_day, half_life_weeks), "demand_forecast"
    )


def ride_anomaly_scores(spark: SparkSession, data: Inputs) -> DataFrame:
    """Score each ride by its deviation from the fleet and driver baselines."""
    model = AnomalyModel(spark, new_scratch_path(spark, "anomaly_model"))
    rides_df = checkpoint(model.examples(read_input(spark, data, "bronze_rides")))
    model.fit(rides_df)
    return model.predict(rides_df)

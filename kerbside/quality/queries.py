"""Entry points that run the data quality checks on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.lake import Lake
from kerbside.plans.refresh import refresh, require_success
from kerbside.quality import bronze, drift, incidents, reconciliation, rides, topic
from kerbside.sources.inputs import Inputs, input_table, read_input
from kerbside.sources.scratch import new_scratch_path


def bronze_column_profile(spark: SparkSession, data: Inputs) -> DataFrame:
    """Profile the null count, distinct count, skew and max string length of each bronze column."""
    return bronze.column_profile(read_input(spark, data, "bronze_rides"))


def bronze_quality_daily(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count the bronze rows violating each quality rule per day."""
    return bronze.daily_rule_violations(read_input(spark, data, "bronze_rides"))


def driver_pool_coverage(spark: SparkSession, data: Inputs) -> DataFrame:
    """Check the driver IDs in ride events against the pool of registered drivers."""
    events = read_input(spark, data, "bronze_rides")
    return bronze.driver_coverage(events, read_input(spark, data, "driver_pool"))


def driver_id_repairs(spark: SparkSession, data: Inputs) -> DataFrame:
    """Map malformed driver IDs to registered IDs, with totals for the misattributed rides."""
    events = read_input(spark, data, "bronze_rides")
    return bronze.driver_id_repairs(events, read_input(spark, data, "driver_pool"))


def feed_incidents(
    spark: SparkSession, data: Inputs, false_alarm: float = incidents.FALSE_ALARM_RATE
) -> DataFrame:
    """Detect feed outages and periods with missing statuses or prices."""
    return incidents.feed_incidents(
        read_input(spark, data, "bronze_rides"), false_alarm
    )


def trip_distribution_drift(
    spark: SparkSession, data: Inputs, critical_value: float = drift.CRITICAL_VALUE
) -> DataFrame:
    """Measure week-over-week drift in the fare, distance and duration distributions."""
    return drift.weekly_drift(read_input(spark, data, "bronze_rides"), critical_value)


def ride_lifecycle_faults(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find rides with out-of-order events, conflicting outcomes or conflicting IDs."""
    return rides.find_lifecycle_violations(read_input(spark, data, "bronze_rides"))


def payload_schema_drift(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compare the keys and JSON types sent by producers with the declared schema."""
    return topic.schema_drift(read_input(spark, data, "ride_messages", spread=True))


def topic_offset_audit(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report each partition's offset range, missing offsets and consumer lag."""
    messages = read_input(spark, data, "ride_messages")
    return topic.offset_audit(messages, read_input(spark, data, "offset_commits"))


def ingest_delay_hourly(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report the delay from event creation to publication on the topic, per publish hour."""
    return topic.hourly_delays(read_input(spark, data, "ride_messages", spread=True))


def layer_reconciliation(spark: SparkSession, data: Inputs) -> DataFrame:
    """Refresh silver and gold, then reconcile the stored layers by date."""
    events = input_table(spark, data, "bronze_rides", spread=True)
    lake = Lake.at(spark, new_scratch_path(spark, "lake"), bronze=events)
    require_success(refresh(lake))
    return reconciliation.reconcile(lake)

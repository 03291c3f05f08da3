"""Lifecycle checks for rides whose events are individually valid but mutually inconsistent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.nulls import true_condition_names, all_not_null
from kerbside.functions.rides import has_status, normalize_id_or_null
from kerbside.functions.times import plausible_time_or_null


def find_lifecycle_violations(bronze: DataFrame) -> DataFrame:
    """Return one row per ride and `fault`, with the ride's first and last event timestamps.

    A missing stage is not a violation, since some producers report only the final status. Blank IDs
    and IDs that match after normalization do not conflict. Events without a plausible timestamp are
    excluded from ordering checks. All checks use min/max aggregates to avoid sorting events.
    """
    event_ts = plausible_time_or_null("created_at_ts")

    def first_ts(*statuses: str) -> Column:
        return F.min(F.when(has_status(*statuses), event_ts))

    def has_event(status: str) -> Column:
        return F.some(has_status(status))

    def has_multiple_ids(id_column: str) -> Column:
        return F.min(normalize_id_or_null(id_column)) != F.max(
            normalize_id_or_null(id_column)
        )

    violations = {
        "completed_and_cancelled": has_event("completed") & has_event("cancelled"),
        "answered_before_request": first_ts("accepted", "completed", "cancelled")
        < first_ts("requested"),
        "completed_before_acceptance": first_ts("completed") < first_ts("accepted"),
        "several_drivers": has_multiple_ids("driver_id"),
        "several_passengers": has_multiple_ids("passenger_id"),
    }
    return (
        bronze.filter(all_not_null("ride_id"))
        .groupBy("ride_id")
        .agg(
            true_condition_names(violations).alias("faults"),
            F.min(event_ts).alias("first_event_ts"),
            F.max(event_ts).alias("last_event_ts"),
        )
        .select(
            "ride_id",
            F.explode("faults").alias("fault"),
            "first_event_ts",
            "last_event_ts",
        )
    )

"""Ride lifecycle reports, from request to completion. Each report takes the bronze DataFrame.

A faulty producer can reuse one ride id for a large share of all events; such hot keys are split.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.nulls import is_false_or_null, all_not_null
from kerbside.functions.rides import STATUSES, has_status, stage, status_from_stage
from kerbside.functions.times import seconds_between, utc_date
from kerbside.operators.scans import (
    Timeline,
    apply_per_timeline,
    first_after,
    last_before,
    sum_before,
)


def status_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one versioned row per ride status change.

    Supports point-in-time queries of ride status. The current version has a null `valid_to`.
    """

    def build_versions(events: DataFrame, timeline: Timeline) -> DataFrame:
        events = timeline.scan(events, previous=last_before(F.col("stage")))
        changes = events.filter(is_false_or_null(F.col("stage") == F.col("previous")))
        return timeline.scan(
            changes, earlier=sum_before(F.lit(1)), until=first_after(F.col("at"))
        )

    return _apply_per_ride(bronze, build_versions).select(
        "ride_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        status_from_stage(F.col("stage")).alias("status"),
        F.col("at").alias("valid_from"),
        F.col("until").alias("valid_to"),
        F.col("until").isNull().alias("is_current"),
    )


def transitions(bronze: DataFrame) -> DataFrame:
    """Compute the frequency and average elapsed time of each status transition.

    Invalid transitions, such as completed to requested, are counted like any other.
    """

    def find_transitions(events: DataFrame, timeline: Timeline) -> DataFrame:
        lag_scans = {
            "previous": last_before(F.col("stage")),
            "since": last_before(F.col("at")),
        }
        return timeline.scan(events, **lag_scans).filter(all_not_null("previous"))

    outgoing_total = F.sum("transitions").over(Window.partitionBy("previous"))
    return (
        _apply_per_ride(bronze, find_transitions)
        .groupBy("previous", "stage")
        .agg(
            F.count("*").alias("transitions"),
            F.avg(seconds_between("since", "at")).alias("wait"),
        )
        .select(
            status_from_stage(F.col("previous")).alias("from_status"),
            status_from_stage(F.col("stage")).alias("to_status"),
            "transitions",
            (F.col("transitions") / outgoing_total).alias("transition_share"),
            F.col("wait").alias("avg_seconds"),
        )
    )


def funnel(bronze: DataFrame) -> DataFrame:
    """Count requested, accepted, completed and cancelled rides per request date.

    Shows the drop-off at each stage. Order matters: acceptances and cancellations count only at
    or after the first request, and completions only at or after that acceptance, on any date.
    """
    event_ts = F.col("at")

    def aggregate_milestones(events: DataFrame, timeline: Timeline) -> DataFrame:
        events = timeline.scan(
            events, requests=sum_before(_has_status("requested").cast("int"))
        )
        return events.groupBy("ride_id").agg(
            F.min(F.when(_has_status("requested"), event_ts)).alias("requested_at"),
            F.min(
                F.when(_has_status("accepted") & (F.col("requests") > 0), event_ts)
            ).alias("accepted_at"),
            F.max(F.when(_has_status("completed"), event_ts)).alias("completed_at"),
            F.max(F.when(_has_status("cancelled"), event_ts)).alias("cancelled_at"),
        )

    return (
        _apply_per_ride(bronze, aggregate_milestones)
        .filter(all_not_null("requested_at"))
        .groupBy(utc_date("requested_at").alias("request_date"))
        .agg(
            F.count("*").alias("requested_rides"),
            F.count("accepted_at").alias("accepted_rides"),
            F.count_if(F.col("completed_at") >= F.col("accepted_at")).alias(
                "completed_rides"
            ),
            F.count_if(F.col("cancelled_at") >= F.col("requested_at")).alias(
                "cancelled_rides"
            ),
            F.avg(seconds_between("requested_at", "accepted_at")).alias(
                "avg_wait_seconds"
            ),
        )
    )


def _apply_per_ride(
    bronze: DataFrame, transform: Callable[[DataFrame, Timeline], DataFrame]
) -> DataFrame:
    """Apply `transform` to each ride's deduplicated events (`ride_id`, `at`, `stage`)."""
    events = (
        bronze.filter(all_not_null("ride_id", "created_at_ts"))
        .filter(has_status(*STATUSES))
        .select("ride_id", F.col("created_at_ts").alias("at"), stage().alias("stage"))
    )
    return apply_per_timeline(
        events,
        "ride_id",
        ["at", "stage"],
        lambda df, timeline: transform(df.distinct(), timeline),
    )


def _has_status(status: str) -> Column:
    return F.col("stage") == STATUSES.index(status) + 1

"""Tests for per-ride reports and feed incident detection, using synthetic rides."""

from datetime import UTC, date

import pytest
from pyspark.sql import functions as F

from kerbside.expected_sql import load_statements
from kerbside.quality import incidents, queries, rides
from kerbside.reports import billing
from kerbside.sources.inputs import read_input
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples
from tests.made_up import (
    at,
    make_bronze_df,
    bronze_row,
    make_event,
    make_input_df,
    write_data_dir,
)

CLOCK_RESET_TIMESTAMP = "1970-01-01T00:03:00"


def _compute_payouts(spark, events: list[dict]):
    drivers_df = make_input_df(spark, "driver_pool", [{"driver_id": "d1"}])
    return billing.weekly_payouts(
        billing.ride_facts(make_bronze_df(spark, events)), drivers_df
    )


def test_ride_facts_use_latest_non_null_fare(spark):
    events = [
        make_event(0, status="requested", price=18.0, driver_id=None),
        make_event(1, status="requested", price=19.0, driver_id=None),
        make_event(2, status="accepted"),
        *[make_event(12, price=20.0)] * 2,
        make_event(500, price=17.5),
        make_event(600, price=None, driver_id=None),
    ]
    facts_df = billing.ride_facts(make_bronze_df(spark, events))
    status_times = (at(0), at(2), None, at(12))
    assert_same_rows(
        facts_df, [("r1", "p1", "d1", *status_times, "completed", 18.0, 17.5, 5.0)]
    )


def test_completed_rides_are_paid_once_and_suspicious_fares_are_held(spark):
    events = [
        *[make_event(ride_id="re-sent", price=10.01)] * 3,
        make_event(ride_id="plain", price=20.03),
        make_event(ride_id="slipped decimal", price=2003.0),
        make_event(ride_id="unpriced", price=None),
        make_event(0, ride_id="refunded"),
        make_event(1, ride_id="refunded", status="cancelled"),
        make_event(ride_id="under way", status="accepted"),
    ]
    assert_same_rows(
        _compute_payouts(spark, events),
        [("d1", date(2025, 3, 3), 2, 2, 3004, 600, 2404)],
    )


def test_rides_without_valid_timestamp_or_known_driver_are_held(spark):
    events = [
        make_event(ride_id="padded", driver_id=" D1 "),
        make_event(ride_id="dated by its copy"),
        make_event(ride_id="dated by its copy", created_at=CLOCK_RESET_TIMESTAMP),
        make_event(ride_id="untimed", created_at=None),
        make_event(ride_id="reset clock", created_at=CLOCK_RESET_TIMESTAMP),
        make_event(ride_id="blank driver", driver_id=" "),
        make_event(ride_id="no driver", driver_id=None),
        make_event(ride_id="stranger", driver_id="d9"),
    ]
    week = date(2025, 3, 3)
    held_rows = [("d1", None, 0, 2), (None, week, 0, 2), ("d9", week, 0, 1)]
    expected = [
        ("d1", week, 2, 0, 4000, 800, 3200),
        *((*row, 0, 0, 0) for row in held_rows),
    ]
    assert_same_rows(_compute_payouts(spark, events), expected)


def test_billing_accounts_for_every_ride_in_bronze(spark, large_sample_dir):
    bronze_df = read_input(spark, large_sample_dir, "bronze_rides")
    events = to_tuples(
        bronze_df.filter("ride_id IS NOT NULL").select("ride_id", "status")
    )
    completed_ids, cancelled_ids = (
        {ride_id for ride_id, status in events if status == target}
        for target in ("completed", "cancelled")
    )
    facts_df = billing.ride_facts(bronze_df)
    outcomes = to_tuples(facts_df.select("ride_id", "outcome"))
    assert sorted(ride_id for ride_id, _ in outcomes) == sorted(
        {ride_id for ride_id, _ in events}
    )
    billed_ids = {ride_id for ride_id, outcome in outcomes if outcome == "completed"}
    assert completed_ids - cancelled_ids <= billed_ids <= completed_ids
    payouts_df = billing.weekly_payouts(
        facts_df, read_input(spark, large_sample_dir, "driver_pool")
    )
    assert payouts_df.selectExpr("sum(paid_rides + held_rides)").first()[0] == len(
        billed_ids
    )


def test_id_case_and_whitespace_variants_are_not_violations(spark):
    events = [
        *(
            make_event(ride_id="spelt", driver_id=raw_id, passenger_id=raw_id)
            for raw_id in ("a", " A ", "", None)
        ),
        make_event(
            ride_id="spelt", status="requested", driver_id=None, passenger_id=None
        ),
        make_event(
            ride_id="spelt",
            created_at=CLOCK_RESET_TIMESTAMP,
            driver_id=None,
            passenger_id=None,
        ),
        *(make_event(ride_id="handed over", driver_id=driver_id) for driver_id in "ab"),
    ]
    violations_df = rides.find_lifecycle_violations(
        make_bronze_df(spark, events)
    ).select("ride_id", "fault")
    assert_same_rows(violations_df, [("handed over", "several_drivers")])


def _find_event_gaps(bronze_df) -> set[tuple]:
    gaps_df = incidents.feed_incidents(bronze_df).filter(F.col("incident") == "silent")
    return set(to_tuples(gaps_df.select("started_at", "ended_at")))


@pytest.mark.parametrize(
    ("first_hour", "hours"),
    [(7 * 24 + 9, 6 * 24), (27 * 24 + 8, 6), (27 * 24 + 18, 6), (60, 23 * 24)],
)
def test_outage_of_any_length_is_one_incident(
    spark, large_sample_dir, first_hour, hours
):
    bronze_df = read_input(spark, large_sample_dir, "bronze_rides")
    outage = (at(60 * first_hour), at(60 * (first_hour + hours)))
    start, end = (F.lit(timestamp.replace(tzinfo=UTC)) for timestamp in outage)
    with_outage_df = bronze_df.filter(
        (F.col("created_at_ts") < start) | (F.col("created_at_ts") >= end)
    )
    assert _find_event_gaps(with_outage_df) == _find_event_gaps(bronze_df) | {outage}


def test_low_traffic_causes_no_false_positives(spark, data_root):
    for scale_factor in ("sf0.001", "sf0.01"):
        gaps = _find_event_gaps(
            read_input(spark, str(data_root / scale_factor), "bronze_rides")
        )
        assert [start.date() for start, _ in gaps] in ([], [date(2025, 3, 4)])


def test_detects_outage_but_ignores_off_hours_and_outlier_dates(spark, tmp_path):
    outage_hours = {3 * 24 + 9, 3 * 24 + 10}
    null_price_hour = 24 + 8
    busy_hours = {
        day * 24 + hour for day in range(7) for hour in range(8, 12)
    } - outage_hours
    events = [
        make_event(hour * 60, price=None if hour == null_price_hour else 9.0)
        for hour in busy_hours
    ] * 6
    outlier_event = make_event(created_at="1970-01-01T00:00:00")
    input_dir = write_data_dir(
        tmp_path, bronze_rides=map(bronze_row, [*events, outlier_event])
    )
    incidents_df = queries.feed_incidents(spark, input_dir)
    assert_same_rows(
        incidents_df,
        [
            ("silent", at(81 * 60), at(83 * 60), 0, 12.0),
            ("no_price", at(32 * 60), at(33 * 60), 6, 6.0),
        ],
    )
    assert_matches_sql(incidents_df, load_statements()["feed_incidents"], input_dir)

"""Tests for the business rules of silver and the three gold tables, using synthetic events."""

import math
from datetime import date

from kerbside.plans import gold, inspection, silver
from kerbside.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows, to_tuples
from tests.made_up import at, make_bronze_df, make_event


def _make_ride_between(ride_id: str, start: str | None, end: str | None) -> dict:
    start_time, end_time = (time and f"2025-03-03T{time}" for time in (start, end))
    return make_event(ride_id=ride_id, start_time=start_time, end_time=end_time)


def _compute_gold(spark, table_name: str, events: list[dict]):
    return gold.TABLES[table_name]().compute(
        silver.clean(make_bronze_df(spark, events))
    )


def test_durations_use_whole_seconds_and_must_be_positive(spark):
    events = [
        _make_ride_between("crossing", "10:00:00.9", "10:01:00.1"),
        _make_ride_between("barely", "10:00:00.9", "10:00:01.0"),
        _make_ride_between("same second", "10:00:00.0", "10:00:00.9"),
        _make_ride_between("backwards", "10:05:00", "10:00:00"),
        _make_ride_between("open", "10:00:00", None),
        _make_ride_between("blank", None, None),
    ]
    bronze_df = make_bronze_df(spark, events)
    valid_df = silver.clean(bronze_df).select("ride_id", "ride_duration_minutes")
    assert_same_rows(valid_df, [("crossing", 1.0), ("barely", 1 / 60)])
    assert_same_rows(
        silver.get_rejected_rows(bronze_df).select(
            "ride_id", "ride_duration_minutes", "reason"
        ),
        [
            ("same second", 0.0, "zero_duration"),
            ("backwards", -5.0, "negative_duration"),
            ("open", None, "no_end"),
            ("blank", None, "no_start"),
        ],
    )


def test_only_prices_above_thirty_are_bucketed_as_high(spark):
    expected_buckets = {
        30.0: "normal",
        30.01: "high",
        None: "normal",
        math.nan: "high",
        -50.0: "normal",
    }
    silver_df = silver.clean(
        make_bronze_df(spark, (make_event(price=price) for price in expected_buckets))
    )
    assert_same_rows(
        silver_df.select("price", "price_bucket"), expected_buckets.items()
    )


def test_trip_deduplication_removes_only_exact_duplicates(spark):
    events = [
        *[make_event()] * 3,
        make_event(ride_id=None, passenger_id="x"),
        make_event(ride_id="x", passenger_id=None),
        make_event(ride_id="ab", passenger_id="c"),
        make_event(ride_id="a", passenger_id="bc"),
        make_event(created_at=f"{at(0).isoformat()}Z"),
        *[make_event(distance_km=math.nan)] * 2,
        make_event(distance_km=0.0),
        make_event(distance_km=-0.0),
        make_event(status="cancelled"),
    ]
    assert_same_rows(
        silver.get_distinct_trips(make_bronze_df(spark, events), "price"), [(20.0,)] * 8
    )


def test_hourly_revenue_counts_all_events_by_creation_hour(spark):
    events = [
        *[make_event(0)] * 2,
        make_event(59, status="cancelled", price=5.0),
        make_event(300, status="requested", price=None, created_at=at(1).isoformat()),
        make_event(60, status="Completed"),
        make_event(120, status=None, price=None),
        make_event(0, created_at="n/a"),
    ]
    assert_same_rows(
        _compute_gold(spark, "hourly_revenue", events),
        [
            (at(0), 4, 45.0, 15.0, 2, 1),
            (at(60), 1, 20.0, 20.0, 0, 0),
            (at(120), 1, None, None, None, None),
            (None, 1, 20.0, 20.0, 1, 0),
        ],
    )


def test_driver_stats_count_null_status_as_not_completed(spark):
    events = [
        make_event(minutes=10),
        make_event(minutes=20, status="cancelled", price=10.0, distance_km=None),
        *[make_event(driver_id=None, status=None)] * 2,
    ]
    assert_same_rows(
        _compute_gold(spark, "driver_stats", events),
        [
            ("d1", 2, 30.0, 15.0, 5.0, 15.0, 1, 0.5),
            (None, 2, 40.0, 20.0, 5.0, 10.0, 0, 0.0),
        ],
    )


def test_daily_table_is_shown_untruncated_and_sorted_nulls_first(
    spark, tmp_path, capsys
):
    long_status = "Z" * 50
    events = [
        make_event(1440),
        make_event(),
        make_event(status=long_status),
        make_event(status=None),
    ]
    silver_df = silver.clean(
        make_bronze_df(spark, [*events, make_event(created_at=None)])
    )
    table = VersionedTable(spark, str(tmp_path))
    daily_df = gold.rebuild_and_show("ride_status_daily", silver_df, table)
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    assert [row[:2] for row in to_tuples(daily_df)] == [
        (None, "completed"),
        (monday, None),
        (monday, long_status),
        (monday, "completed"),
        (tuesday, "completed"),
    ]
    assert long_status in capsys.readouterr().out


def test_inspection_prints_schema_and_gives_duplicates_distinct_row_numbers(
    spark, capsys
):
    bronze_df = make_bronze_df(
        spark, [make_event(5), make_event(5), make_event(9), make_event(1), {}]
    )
    latest_df = inspection.show_latest(bronze_df, 3)
    assert_same_rows(
        latest_df["position", "created_at_ts"], [(1, at(9)), (2, at(5)), (3, at(5))]
    )
    assert "created_at_ts: timestamp (nullable = true)" in capsys.readouterr().out
    assert inspection.show_latest(bronze_df, 5).count() == 5

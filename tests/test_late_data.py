"""Tests for the scope and idempotency of incremental loads, backfills, strict loads and erasure."""

from pathlib import Path

import pyarrow.parquet as pq

from kerbside.plans import (
    current_rides,
    erasure,
    incremental,
    loading,
    refresh,
    snapshot_diff,
)
from kerbside.plans.lake import Lake
from kerbside.sources.versioned import Batch, VersionedTable
from tests.comparison import assert_same_rows, to_tuples
from tests.made_up import at, make_bronze_df, make_event, make_input_df, make_message


def test_incremental_load_is_idempotent(spark, tmp_path):
    history_df = make_bronze_df(spark, [make_event(0, price=10.0), make_event(60)])
    increment_df = make_input_df(
        spark, "ride_messages", [make_message(make_event(1, price=40.0), minute=9_000)]
    )
    for _ in range(2):
        silver = VersionedTable(spark, f"{tmp_path}/silver")
        job = incremental.IncrementalRevenue(silver, f"{tmp_path}/hourly")
        job.start_from(history_df)
        job.apply(increment_df, Batch("topic", 0))
    hourly_df = job.read().select("event_hour", "total_rides", "avg_price", "new_rides")
    assert_same_rows(hourly_df, [(at(0), 2, 25.0, 1), (at(60), 1, 20.0, 0)])
    assert silver.read().count() == 3


def test_backfill_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    history_df = make_bronze_df(
        spark, [make_event(0), make_event(0, status="cancelled"), make_event(1440)]
    )
    daily_table = incremental.build_daily_by_date(history_df, str(tmp_path))
    unaffected_files = daily_table.read(dates=["2025-03-04"]).inputFiles()
    for _ in range(2):
        incremental.backfill_daily(
            daily_table, make_bronze_df(spark, [make_event(price=40.0)]), Batch("late")
        )
    assert daily_table.read(dates=["2025-03-04"]).inputFiles() == unaffected_files
    assert_same_rows(
        daily_table.read().select("status", "total_rides", "avg_price", "rewritten"),
        [
            ("completed", 2, 30.0, True),
            ("cancelled", 1, 20.0, True),
            ("completed", 1, 20.0, False),
        ],
    )


def test_upsert_updates_ride_only_when_strictly_newer(spark, tmp_path):
    existing_events = [
        make_event(5, ride_id=ride_id) for ride_id in ("later", "tied", "older")
    ]
    update_minutes = {"later": 6, "tied": 5, "older": 4, "lost": 0}
    updates = [
        make_event(minute, ride_id=ride_id, price=None)
        for ride_id, minute in update_minutes.items()
    ]
    rides_table = current_rides.build(
        make_bronze_df(spark, existing_events), str(tmp_path)
    )
    for _ in range(2):
        current_rides.merge(rides_table, make_bronze_df(spark, updates))
        assert_same_rows(
            rides_table.read().select("ride_id", "price", "outcome"),
            [
                ("later", None, "updated"),
                ("tied", 20.0, "kept"),
                ("older", 20.0, "kept"),
                ("lost", None, "inserted"),
            ],
        )


def test_strict_load_is_atomic(spark, tmp_path):
    bronze = VersionedTable(spark, str(tmp_path))
    valid_events = [make_event(), make_event(end_time=None)]
    invalid_batch_df = make_input_df(
        spark, "ride_backfill", [*valid_events, make_event(created_at="2025-02-30")]
    )
    loading.validate_and_load(invalid_batch_df, bronze, Batch("batch"))
    assert not bronze.exists()
    for _ in range(2):
        loading.validate_and_load(
            make_input_df(spark, "ride_backfill", valid_events), bronze, Batch("batch")
        )
    assert_same_rows(bronze.read(), to_tuples(make_bronze_df(spark, valid_events)))


def test_erasure_covers_all_layers_and_is_idempotent(spark, tmp_path):
    events = [
        make_event(passenger_id="p1", driver_id="gone"),
        make_event(passenger_id=" P1 ", end_time=None),
        make_event(passenger_id="p2"),
        make_event(passenger_id=None),
    ]
    passenger_rows = [
        {"passenger_id": "p1", "erasure_requested_at": at(0)},
        {"passenger_id": "p2"},
        {"passenger_id": "p3", "erasure_requested_at": at(0)},
    ]
    passengers_df = make_input_df(spark, "passenger_pool", passenger_rows)
    lake = Lake.at(spark, str(tmp_path))
    lake.bronze.append(make_bronze_df(spark, events))
    refresh.require_success(refresh.refresh(lake))

    assert_same_rows(
        erasure.erase_passengers(lake, passengers_df),
        [("p1", 2, 1, 0), ("p3", 0, 0, 0)],
    )
    assert_same_rows(lake.bronze.read(), to_tuples(make_bronze_df(spark, events[2:])))
    assert {ride_count for *_, ride_count in to_tuples(lake.sizes())} == {2}
    changes_df = snapshot_diff.changed_drivers(
        lake.gold["driver_stats"], before=1, after=2
    )
    assert_same_rows(
        changes_df.select("driver_id", "change_type"), [("gone", "removed")]
    )
    for table in (lake.bronze, lake.silver):
        for file in Path(table.path).rglob("*.parquet"):
            assert set(pq.read_table(file)["passenger_id"].to_pylist()) <= {"p2", None}

    assert_same_rows(
        erasure.erase_passengers(lake, passengers_df),
        [("p1", 0, 0, 0), ("p3", 0, 0, 0)],
    )

"""Tests for decoding messages to bronze rows and re-encoding them. All payloads are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from kerbside.functions.payloads import MESSAGE_KEYS
from kerbside.functions.rides import STATUSES, is_in_typical_ranges
from kerbside.functions.times import parse_time
from kerbside.plans import bronze, local_time, queries, silver, synthetic
from kerbside.schemas import BRONZE_SCHEMA, TRIP_EVENT_SCHEMA
from kerbside.session import session_settings
from kerbside.sources.inputs import read_input
from tests.comparison import assert_same_rows, to_dicts, to_tuples
from tests.made_up import (
    make_bronze_df,
    make_event,
    make_input_df,
    make_message,
    write_data_dir,
)

# Each case is (payload, expected decoded fields, expected quarantine reason).
PAYLOAD_CASES = [
    (None, {}, "empty"),
    (b"", {}, "empty"),
    (b"  ", {}, "not_object"),
    (b"not json", {}, "not_object"),
    (b"\xff\xfe\x00", {}, "not_object"),
    (b"42", {}, "not_object"),
    (b"null", {}, "not_object"),
    (b'[{"ride_id": "a"}]', {}, "not_object"),
    (b'{"ride_id": "a", "price": 1', {}, "not_object"),
    (b'{"ride_id": "a", "price": "x", "status": ', {}, "not_object"),
    (b"{'ride_id': 'a'}", {}, "not_object"),
    (b'{"ride_id": "a",}', {}, "not_object"),
    (b'{"ride_id": "a", "price": NaN}', {}, "not_object"),
    (b'{"ride_id": "a", "route": ' + b"[" * 5_000, {}, "not_object"),
    (b"{}", {}, None),
    (b'\n {"ride_id": "a"} and more', {"ride_id": "a"}, None),
    (b'{"ride_id": 5, "price": 30, "tip": 1}', {"ride_id": "5", "price": 30.0}, None),
    (b'{"ride_id": " A ", "Price": 3, "status": null}', {"ride_id": " A "}, None),
    (
        b'{"status": true, "distance_km": 1e1}',
        {"status": "true", "distance_km": 10.0},
        None,
    ),
    (b'{"ride_id": "a", "misfit": "sent"}', {"ride_id": "a"}, None),
    (b'{"ride_id": "a", "price": "12.5"}', {"ride_id": "a"}, "wrong_type"),
    (b'{"price": "NaN", "ride_id": "a"}', {"ride_id": "a"}, "wrong_type"),
    (b'{"price": "", "ride_id": "a"}', {"ride_id": "a"}, "wrong_type"),
    (b'{"distance_km": {"price": 2}, "ride_id": "a"}', {"ride_id": "a"}, "wrong_type"),
    (b'{"price": [2], "created_at": "n/a"}', {"created_at": "n/a"}, "wrong_type"),
    (b'{"end_time": 1743859747}', {"end_time": "1743859747"}, "bad_time"),
]

TIMESTAMP_CASES = {
    "2025-03-03T10:00:39.315179": datetime(2025, 3, 3, 10, 0, 39, 315179),
    "2025-03-03T10:00:39.315179999": datetime(2025, 3, 3, 10, 0, 39, 315179),
    "2025-03-03 10:00:39": datetime(2025, 3, 3, 10, 0, 39),
    "\t2025-03-03T10:00 \n": datetime(2025, 3, 3, 10),
    "2025-03-03T10:00:00Z": datetime(2025, 3, 3, 10),
    "2025-03-03T10:00:00.5+02:00": datetime(2025, 3, 3, 8, 0, 0, 500000),
    "2025-03-03T10:00-0530": datetime(2025, 3, 3, 15, 30),
    "2025-03-03": datetime(2025, 3, 3),
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    "1969-12-31T23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500000),
    **dict.fromkeys(["", "n/a", "now", "2025", "10:00", "03/03/2025 10:00", None]),
    **dict.fromkeys(
        ["2025-02-30T10:00:00", "2025-03-03T25:00:00", "2025-03-03T10:00:00 CET"]
    ),
}


def _make_messages_df(spark):
    messages = (
        make_message(payload, offset)
        for offset, (payload, _, _) in enumerate(PAYLOAD_CASES)
    )
    return make_input_df(spark, "ride_messages", messages)


def _parse_timestamps(spark, texts, zone="UTC") -> dict:
    df = make_input_df(spark, "ride_backfill", ({"created_at": text} for text in texts))
    return dict(
        to_tuples(df.select("created_at", parse_time(F.col("created_at"), zone)))
    )


def test_decode_returns_one_row_per_message_with_parseable_fields(spark):
    decoded_df = bronze.decode(_make_messages_df(spark), keep=["message_offset"])
    assert (
        decoded_df.drop("message_offset").dtypes
        == make_input_df(spark, "bronze_rides", []).dtypes
    )
    expected = [
        (offset, *map(fields.get, BRONZE_SCHEMA.names))
        for offset, (_, fields, _) in enumerate(PAYLOAD_CASES)
    ]
    assert_same_rows(decoded_df, expected)


def test_invalid_messages_keep_raw_payload_and_report_first_error(spark):
    decoded_df = bronze.decode_with_errors(
        _make_messages_df(spark), keep=["message_offset"]
    )
    expected = [
        (offset, reason, payload if reason else None)
        for offset, (payload, _, reason) in enumerate(PAYLOAD_CASES)
    ]
    assert_same_rows(
        decoded_df.select("message_offset", "reason", "message_value"), expected
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_timestamp_parsing_is_independent_of_session_time_zone(spark, session_zone):
    rng = random.Random(1)
    expected = dict(TIMESTAMP_CASES)
    for _ in range(300):
        timestamp = datetime(1950, 1, 1) + timedelta(
            microseconds=rng.randrange(4 * 10**15)
        )
        zone = timezone(timedelta(minutes=15 * rng.randint(-48, 56)))
        expected[timestamp.isoformat(rng.choice("T "))] = timestamp
        expected[timestamp.replace(tzinfo=UTC).astimezone(zone).isoformat()] = timestamp
    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert _parse_timestamps(spark, expected) == expected


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Berlin"])
def test_parses_local_times_across_dst_transitions(spark, session_zone):
    expected = {
        "2025-03-09T01:50:00": datetime(2025, 3, 9, 6, 50),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 7, 30),
        "2025-11-02T01:30:00": datetime(2025, 11, 2, 5, 30),
        "2025-11-02T01:30:00Z": datetime(2025, 11, 2, 1, 30),
    }
    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert _parse_timestamps(spark, expected, "America/New_York") == expected


def test_hourly_revenue_handles_half_hour_utc_offset(spark):
    hourly_df = local_time.hourly_revenue(
        make_bronze_df(spark, [make_event(610)]), "Asia/Kolkata"
    )
    assert_same_rows(
        hourly_df, [(datetime(2025, 3, 3, 4, 30), "2025-03-03 10:00", 1, 20.0, 10.0)]
    )


def test_stored_events_round_trip_through_replay(spark, sample_dir):
    stored_df = read_input(spark, sample_dir, "bronze_rides").select(
        TRIP_EVENT_SCHEMA.names
    )
    replayed_df = queries.ride_message_encode(spark, sample_dir)
    assert_same_rows(replayed_df.drop("message_json"), to_tuples(stored_df))


def test_replayed_message_is_single_line_json_in_producer_key_order(spark, tmp_path):
    edge_case = make_event(
        ride_id=' "a\\b"\n\t\x00', status="完了\U0001f695", price=-1e-7, end_time="n/a"
    )
    input_dir = write_data_dir(tmp_path, bronze_rides=[edge_case, edge_case, {}])
    payloads = [
        row["message_json"]
        for row in to_dicts(queries.ride_message_encode(spark, input_dir))
    ]
    decoded = [json.loads(payload) for payload in sorted(payloads)]
    assert decoded == [edge_case, edge_case, dict.fromkeys(edge_case)]
    assert all(tuple(fields) == MESSAGE_KEYS for fields in decoded)
    assert not any("\n" in payload for payload in payloads)


def test_synthetic_events_are_typical_trips_with_registered_ids(spark, data_dir):
    def collect_ids(table, column):
        return {
            row[0]
            for row in to_tuples(read_input(spark, data_dir, table).select(column))
        }

    synthetic_df = queries.synthesize_trip_events(spark, data_dir)
    events = to_dicts(
        silver.clean(bronze.with_timestamps(synthetic_df)).filter(
            is_in_typical_ranges()
        )
    )
    passenger_ids = collect_ids("passenger_pool", "passenger_id")
    assert (
        len({row["ride_id"] for row in events}) == len(events) == 3 * len(passenger_ids)
    )
    assert {row["passenger_id"] for row in events} == passenger_ids
    assert {row["driver_id"] for row in events} == collect_ids(
        "driver_pool", "driver_id"
    )
    assert {row["status"] for row in events} <= set(STATUSES)
    creation_delays = [row["created_at_ts"] - row["start_time_ts"] for row in events]
    assert all(
        timedelta(minutes=1) <= delay <= timedelta(hours=1) for delay in creation_delays
    )


def test_synthetic_events_depend_on_seed_not_partitioning(spark):
    pools = [
        synthetic.generate_id_pool(spark, column)
        for column in ("driver_id", "passenger_id")
    ]

    def generate_events(num_partitions, seed):
        repartitioned_pools = (pool.repartition(num_partitions) for pool in pools)
        start = datetime(2025, 1, 1, tzinfo=UTC)
        return set(
            to_tuples(
                synthetic.generate_trip_events(*repartitioned_pools, start, seed=seed)
            )
        )

    baseline = generate_events(1, seed=0)
    assert baseline == generate_events(5, seed=0)
    assert baseline.isdisjoint(generate_events(1, seed=1))

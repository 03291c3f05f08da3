"""Archiving, repairing, publishing and retention, with made-up crashes between their writes."""

import json
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from kerbside.plans import erasure, flow, incremental, publishing, refresh, repairs
from kerbside.plans.bronze import decode_with_errors
from kerbside.plans.lake import Lake
from kerbside.plans.queries import publish_open_tables
from kerbside.quality.reconciliation import reconcile
from kerbside.schemas import BRONZE_SCHEMA, POSITION_COLUMNS
from kerbside.sources.inputs import read_input
from kerbside.sources.versioned import Batch, VersionedTable
from tests.comparison import assert_same_rows, to_tuples
from tests.made_up import at, make_bronze_df, make_event, make_input_df, make_message

TUESDAY = date(2025, 3, 4)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return a lake with one Monday event, one Tuesday event and one with a null timestamp."""
    lake = Lake.at(spark, str(tmp_path / "lake"))
    events = [
        make_event(0, passenger_id="p2", price=50.0),
        make_event(1440),
        make_event(created_at=None),
    ]
    incremental.add_events(lake, make_bronze_df(spark, events), Batch("history"))
    return lake


@pytest.fixture
def crash(monkeypatch) -> Callable[[int, Callable], None]:
    """Return a helper that runs a job and simulates a crash after a given number of writes."""

    def crash_after(num_writes: int, job: Callable) -> None:
        original_publish = VersionedTable._publish
        countdown = iter(range(num_writes - 1, -1, -1))

        def publish_and_crash(*args, **kwargs):
            original_publish(*args, **kwargs)
            if not next(countdown):
                raise OSError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made-up crash"
        ):
            patch.setattr(VersionedTable, "_publish", publish_and_crash)
            job()

    return crash_after


def _count_rides(lake: Lake) -> list[int]:
    """Return the ride counts for silver and each gold table."""
    return [ride_count for *_, ride_count in to_tuples(lake.sizes())]


def _make_erasure_requests(spark, passenger_id: str):
    return make_input_df(
        spark,
        "passenger_pool",
        [{"passenger_id": passenger_id, "erasure_requested_at": at(0)}],
    )


def test_batch_retry_is_idempotent_after_intervening_refresh(spark, lake, crash):
    def add_late_batch() -> None:
        incremental.add_events(
            lake, make_bronze_df(spark, [make_event(5)]), Batch("late")
        )

    crash(1, add_late_batch)
    refresh.require_success(refresh.refresh(lake))
    add_late_batch()
    assert _count_rides(lake) == [4] * 4


def test_refreshing_reopened_lake_retains_three_snapshots(spark, lake, tmp_path):
    for _ in range(10):
        refresh.require_success(refresh.refresh(Lake.at(spark, str(tmp_path / "lake"))))
    snapshot_counts = [
        len(list(Path(table.path).glob("rows-*"))) for table in lake.derived.values()
    ]
    assert snapshot_counts == [3] * 4


def test_erasure_reports_rows_in_files_it_cannot_delete(spark, lake, new_run):
    files = [
        *Path(lake.bronze.path).rglob("*.parquet"),
        *Path(lake.silver.path).rglob("*.parquet"),
    ]
    new_run()
    assert_same_rows(
        erasure.erase_passengers(lake, _make_erasure_requests(spark, "p2")),
        [("p2", 1, 1, 2)],
    )
    assert all(file.exists() for file in files)
    assert set(erasure.list_obsolete_paths(lake)) == {
        str(file.parent) for file in files
    }


def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    spark, lake, crash, monkeypatch
):
    crash(7, lambda: flow.archive_before(lake, TUESDAY))
    lake.bronze.append(make_bronze_df(spark, [make_event(5)]))
    refresh.require_success(refresh.refresh(lake))
    assert _count_rides(lake) == [4] * 4
    for _ in range(2):
        refresh.require_success(flow.archive_before(lake, TUESDAY))
    tables = (lake.bronze, lake.archive.events(1), lake.archive.events(2))
    assert [table.read().count() for table in tables] == [2, 2, 0]
    assert set(to_tuples(reconcile(lake).select("balanced"))) == {(True,)}

    monkeypatch.delattr(type(lake.archive), "events")
    refresh.require_success(refresh.refresh(lake, refresh.RetryPolicy(retries=0)))
    assert _count_rides(lake) == [2, 4, 4, 4]


def test_erasure_on_reopened_lake_covers_all_files_including_archive(
    spark, lake, tmp_path
):
    refresh.require_success(flow.archive_before(lake, TUESDAY))
    reopened = Lake.at(spark, str(tmp_path / "lake"))
    assert_same_rows(
        erasure.erase_passengers(reopened, _make_erasure_requests(spark, "p2")),
        [("p2", 1, 0, 0)],
    )
    assert _count_rides(lake) == [2] * 4
    stored_rows = (
        row
        for file in tmp_path.rglob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    )
    assert "p2" not in {row.get("passenger_id") for row in stored_rows}


def test_interrupted_replay_moves_repairable_messages_exactly_once(
    spark, tmp_path, crash
):
    def make_quarantine_df(first_offset: int, *payloads):
        encoded_payloads = (json.dumps(payload).encode() for payload in payloads)
        messages_df = make_input_df(
            spark,
            "ride_messages",
            [
                make_message(value, n)
                for n, value in enumerate(encoded_payloads, first_offset)
            ],
        )
        return decode_with_errors(messages_df, POSITION_COLUMNS).drop(
            *BRONZE_SCHEMA.names
        )

    # Malformed payloads: four can be repaired unambiguously, the rest cannot.
    repairable = [
        [make_event(price="20")],
        make_event(price={"amount": 2e1}),
        make_event(distance_km="5.0 km"),
    ]
    repairable.append(make_event(created_at=1_740_960_000_000))
    unrepairable = [
        [make_event(), make_event()],
        [json.dumps(make_event())],
        make_event(price={"amount": "20"}),
        make_event(price="20 km"),
    ]
    unrepairable += [
        make_event(price="2e1"),
        make_event(price="20", end_time="soon"),
        make_event(created_at="1740960000000"),
    ]
    bronze, quarantine = (VersionedTable(spark, str(tmp_path / name)) for name in "bq")
    quarantine.append(make_quarantine_df(0, *repairable, *unrepairable))
    crash(2, lambda: repairs.replay(quarantine, bronze))
    quarantine.append(make_quarantine_df(99, repairable[0]))
    for _ in range(2):
        repairs.replay(quarantine, bronze)
    repaired_df = bronze.read().select(
        "message_offset", "price", "distance_km", "created_at_ts"
    )
    assert_same_rows(
        repaired_df, [(offset, 20.0, 5.0, at(0)) for offset in (0, 1, 2, 3, 99)]
    )
    assert_same_rows(quarantine.read(), to_tuples(make_quarantine_df(4, *unrepairable)))


def test_failed_publish_keeps_previous_version_readable(spark, lake, tmp_path):
    def count_published_rows() -> list[int]:
        return [len(pq.read_table(root / path)) for path in publishing.TABLE_PATHS]

    root = tmp_path / "open"
    publishing.publish(lake, str(root))
    incremental.add_events(lake, make_bronze_df(spark, [make_event(60)]), Batch("late"))
    publishing.publish(lake, str(root))
    assert count_published_rows() == [4, 4, 4, 1, 3]

    incremental.add_events(
        lake, make_bronze_df(spark, [make_event(120)]), Batch("later")
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="DATA_SOURCE_NOT_FOUND"
    ):
        publishing.publish(lake, str(root), "delta")
    for file in Path(lake.gold["driver_stats"].path).rglob("*.parquet"):
        file.write_text("made-up damage")
    with pytest.raises((PySparkException, Py4JJavaError)):
        publishing.publish(lake, str(root))
    assert count_published_rows() == [4, 4, 4, 1, 3]


def test_published_tables_have_only_declared_columns(spark, sample_dir):
    column_stats = publish_open_tables(spark, sample_dir).toPandas()
    column_counts = column_stats.groupby("table_path").position.max()
    assert [column_counts[path] for path in publishing.TABLE_PATHS] == [12, 14, 6, 8, 6]
    input_rows = [
        row
        for name in ("bronze_rides", "ride_backfill")
        for row in read_input(spark, sample_dir, name).collect()
    ]
    price_stats = column_stats.set_index(["table_path", "column_name"]).loc[
        "bronze/rides", "price"
    ]
    assert price_stats.tolist() == [
        6,
        "double",
        len(input_rows),
        sum(row.price is None for row in input_rows),
    ]

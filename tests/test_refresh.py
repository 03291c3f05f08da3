"""The refresh, with made-up failures of single tasks."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kerbside.plans import flow, refresh
from kerbside.plans.lake import Lake
from kerbside.quality.reconciliation import reconcile
from kerbside.sources.topics import FolderTopic
from kerbside.sources.versioned import VersionedTable
from kerbside.streaming.ingest import ingest
from kerbside.streaming.runs import StreamRun
from tests.comparison import assert_same_rows, to_tuples
from tests.made_up import make_bronze_df, deliver, make_event, make_message

IMMEDIATE_RETRY = refresh.RetryPolicy(wait=timedelta(0))


class FlakyTable(VersionedTable):
    """A table whose next `failures` overwrites fail inside the Spark job."""

    def __init__(self, table: VersionedTable, failures: int):
        super().__init__(table.spark, table.path)
        self.failures = failures

    def overwrite(self, rows, **options):
        self.failures -= 1
        failing_df = rows.filter(F.raise_error("made-up failure").cast("boolean"))
        super().overwrite(failing_df if self.failures >= 0 else rows, **options)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return a lake refreshed with one event, plus a second, unprocessed event in bronze."""
    lake = Lake.at(spark, str(tmp_path))
    lake.bronze.append(make_bronze_df(spark, [make_event()]))
    refresh.require_success(refresh.refresh(lake, IMMEDIATE_RETRY))
    lake.bronze.append(make_bronze_df(spark, [make_event(1440)]))
    return lake


def _count_rides(lake: Lake) -> dict[str, int]:
    return dict(to_tuples(lake.sizes().drop("row_count")))


def _summarize_attempts(outcomes) -> list[tuple]:
    return [(outcome.attempts, outcome.succeeded) for outcome in outcomes]


def test_failed_gold_table_keeps_snapshot_and_does_not_block_others(lake):
    flaky_lake = replace(
        lake,
        silver=FlakyTable(lake.silver, failures=1),
        gold={
            **lake.gold,
            "driver_stats": FlakyTable(lake.gold["driver_stats"], failures=2),
        },
    )
    outcomes = refresh.refresh(flaky_lake, IMMEDIATE_RETRY)
    assert _summarize_attempts(outcomes) == [
        (2, True),
        (1, True),
        (2, False),
        (1, True),
    ]
    assert _count_rides(lake) == dict.fromkeys(lake.derived, 2) | {"driver_stats": 1}
    with pytest.raises(refresh.RefreshError, match="not refreshed: driver_stats"):
        refresh.require_success(outcomes)


def test_silver_failure_skips_gold_and_fails_reconciliation(lake):
    outcomes = refresh.refresh(
        replace(lake, silver=FlakyTable(lake.silver, failures=2)), IMMEDIATE_RETRY
    )
    assert _summarize_attempts(outcomes) == [
        (2, False),
        (0, False),
        (0, False),
        (0, False),
    ]
    assert [table.current().number for table in lake.derived.values()] == [1, 1, 1, 1]
    reconciliation_df = reconcile(lake).select("bronze_rows", "silver_rows", "balanced")
    assert_same_rows(reconciliation_df, [(1, 1, True), (1, 0, False)])


def test_task_is_retried_once_after_two_minutes_by_default(monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(refresh.time, "sleep", sleep_calls.append)
    outcome = refresh.RetryPolicy().run("any", lambda: 1 / 0)
    assert (outcome.attempts, sleep_calls) == (2, [120])
    assert isinstance(outcome.error, ZeroDivisionError)


def test_reader_has_snapshot_isolation_across_refreshes(lake):
    snapshot_df = lake.silver.read()
    refreshes = refresh.refresh_periodically(
        lake, every=timedelta(0), retry=IMMEDIATE_RETRY
    )
    for _ in range(2):
        refresh.require_success(next(refreshes))
    assert (snapshot_df.count(), lake.silver.read().count()) == (1, 2)


def test_end_to_end_pipeline_ingests_only_new_messages(spark, tmp_path):
    def catch_up() -> set[int]:
        lake = Lake.at(spark, str(tmp_path / "lake"))
        messages_df = FolderTopic(str(tmp_path / "topic")).read_stream(spark)
        refresh.require_success(flow.catch_up(messages_df, lake, IMMEDIATE_RETRY))
        return set(_count_rides(lake).values())

    deliver(
        tmp_path / "topic",
        [make_message(make_event()), make_message(b"made-up junk", 1)],
    )
    assert catch_up() == catch_up() == {1}
    deliver(tmp_path / "topic", [make_message(make_event(), 2)])
    assert catch_up() == {2}


def test_refresh_while_streaming_processes_last_batch_then_raises_stream_error(
    spark, tmp_path
):
    lake = Lake.at(spark, str(tmp_path / "lake"))
    topic = tmp_path / "topic"
    deliver(topic, [make_message(make_event())])
    messages_df = FolderTopic(str(topic)).read_stream(spark)
    stream = ingest(messages_df, lake.bronze, StreamRun(lake.checkpoint))
    refreshes = flow.refresh_while_streaming(
        stream, lake, timedelta(0), IMMEDIATE_RETRY
    )
    try:
        stream.processAllAvailable()
        refresh.require_success(next(refreshes))
        assert set(_count_rides(lake).values()) == {1}

        deliver(topic, [make_message(make_event(), 1)])
        stream.processAllAvailable()
        (topic / "broken.parquet").write_text("made-up junk instead of Parquet")
        with pytest.raises(StreamingQueryException):
            list(refreshes)
        assert set(_count_rides(lake).values()) == {2}
    finally:
        stream.stop()

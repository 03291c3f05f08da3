"""Streaming results match batch results regardless of micro-batch boundaries and failures."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.expected_sql import load_statements
from kerbside.operators.slots import build_slot_filter
from kerbside.schemas import BRONZE_SCHEMA
from kerbside.session import session_settings
from kerbside.sources.inputs import input_table
from kerbside.sources.tables import (
    ParquetTable,
    Table,
    UnsupportedTableError,
    open_table,
)
from kerbside.sources.topics import FolderTopic
from kerbside.sources.versioned import (
    MAX_FOLDERS,
    RETENTION_SECONDS_KEY,
    VersionedTable,
)
from kerbside.streaming import (
    alerts,
    deduplication,
    ingest,
    matching,
    ride_state,
    sessions,
    summaries,
)
from kerbside.streaming.runs import StreamRun
from tests import made_up
from tests.comparison import assert_same_rows, to_tuples
from tests.made_up import at, make_event, make_message


@dataclass
class StreamingJobHarness:
    """The topic, tables and checkpoint of one job. No state is kept in memory between runs."""

    spark: SparkSession
    folder: Path
    data_dir: str
    reader_options: dict[str, str] = field(default_factory=dict)

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(str(self.folder / "topic"), options=self.reader_options)

    @property
    def messages(self) -> DataFrame:
        return self.topic.read_stream(self.spark)

    @property
    def run(self) -> StreamRun:
        return StreamRun(str(self.folder / "checkpoint"), until_caught_up=True)

    @property
    def result(self) -> str:
        return str(self.folder / "result")

    def table(self, name: str = "result") -> Table:
        return open_table(self.spark, str(self.folder / name))

    def given(self, name: str) -> Table:
        return input_table(self.spark, self.data_dir, name)

    def deliver(self, messages: list[dict]) -> None:
        made_up.deliver(self.folder / "topic", messages)

    def after(self, job: str, *messages: dict) -> DataFrame:
        """Publish the messages, run the job until it has caught up, and read its output table."""
        self.deliver(list(messages))
        JOBS[job](self).awaitTermination()
        return self.table().read()


JOBS: dict[str, Callable[[StreamingJobHarness], StreamingQuery]] = {
    "bronze_ingest": lambda s: ingest.ingest(s.messages, s.table(), s.run),
    "ingest_quarantine": lambda s: ingest.ingest_with_quarantine(
        s.messages, s.table("side"), s.table(), s.run
    ),
    "bronze_recover_from_offsets": lambda s: ingest.ingest_from_commits(
        s.topic, s.given("offset_commits").read(), s.table(), s.run
    ),
    "stream_deduplicate": lambda s: deduplication.ingest_once(
        s.messages, s.result, s.run
    ),
    "stream_hourly_revenue": lambda s: summaries.hourly_revenue(
        s.messages, s.result, s.run
    ),
    "stream_driver_stats": lambda s: summaries.driver_stats(
        s.messages, s.given("bronze_rides").read(), s.result, s.run
    ),
    "stream_vehicle_status_daily": lambda s: summaries.vehicle_status_daily(
        s.messages, s.given("driver_pool"), s.result, s.run
    ),
    "stream_sliding_demand": lambda s: summaries.sliding_demand(
        s.messages, s.result, s.table("side"), s.run
    ),
    "stream_ride_state": lambda s: ride_state.track_rides(s.messages, s.result, s.run),
    "stream_passenger_sessions": lambda s: sessions.track_sessions(
        s.messages, s.result, s.run
    ),
    "stream_request_accept_match": lambda s: matching.match_requests(
        s.messages, s.result, s.run
    ),
    "stream_unanswered_requests": lambda s: alerts.watch_requests(
        s.messages, s.result, s.run
    ),
}


@pytest.fixture
def site(spark, tmp_path, awkward_dir) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path, awkward_dir)


def _make_status_message(
    status: str, minute: float, sent: float | None = None, **fields
) -> dict:
    return make_message(
        make_event(minute, status=status, **fields),
        minute=minute if sent is None else sent,
    )


def _crash_after_every_write(site: StreamingJobHarness, job: str, monkeypatch) -> None:
    """Inject a failure after every table commit, restarting the job until it succeeds."""
    original_publish = VersionedTable._publish

    def publish_and_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_publish", publish_and_crash)
        for crash_count in range(4):
            try:
                JOBS[job](site).awaitTermination()
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
            else:
                assert crash_count > 0
                return
    pytest.fail("a replayed batch keeps writing")


def test_alert_is_raised_after_timeout_and_retracted_by_late_arriving_response(site):
    job = "stream_unanswered_requests"
    expected_alerts = [("r1", at(0), at(10))]
    assert_same_rows(
        site.after(
            job, _make_status_message("requested", 0), make_message(None, minute=10)
        ),
        [],
    )
    assert_same_rows(site.after(job, make_message(None, minute=11)), expected_alerts)
    assert_same_rows(
        site.after(job, _make_status_message("accepted", 12)), expected_alerts
    )
    assert_same_rows(
        site.after(job, _make_status_message("cancelled", 10, sent=5_000)), []
    )


def test_late_event_merges_sessions_across_midnight(site):
    def run_sessionization(*messages):
        sessions_df = site.after("stream_passenger_sessions", *messages)
        return sessions_df.select("session_start", "session_end", "messages")

    unmerged_df = run_sessionization(
        _make_status_message("requested", -30), _make_status_message("requested", 30)
    )
    assert_same_rows(unmerged_df, [(at(-30), at(-30), 1), (at(30), at(30), 1)])
    assert_same_rows(
        run_sessionization(_make_status_message("completed", 0, sent=9_000)),
        [(at(-30), at(30), 3)],
    )

    contiguous_messages = [
        _make_status_message("requested", minute) for minute in range(60, 6_001, 30)
    ]
    run_sessionization(*contiguous_messages)
    assert_same_rows(
        run_sessionization(_make_status_message("requested", 6_030)),
        [(at(-30), at(6_030), 203)],
    )


def test_acceptance_matches_late_request_from_previous_day(site):
    job = "stream_request_accept_match"
    assert_same_rows(
        site.after(
            job,
            _make_status_message("accepted", 5),
            _make_status_message("accepted", 6),
        ),
        [],
    )
    matches_df = site.after(
        job,
        _make_status_message("requested", -5, sent=9_000),
        _make_status_message("accepted", 5),
    )
    assert_same_rows(matches_df, [("r1", at(-5), at(5), "d1", 600.0)])


def test_requests_with_out_of_range_or_null_event_time_are_quarantined(site):
    on_time, late, early = (
        _make_status_message("requested", 0, sent=minute) for minute in (10, 11, -11)
    )
    null_event_time = _make_status_message("requested", 0, created_at=None)
    windows_df = site.after(
        "stream_sliding_demand", on_time, late, early, null_event_time
    )
    assert_same_rows(
        windows_df["window_start", "requests"], [(at(m), 1) for m in (-10, -5, 0)]
    )
    quarantined_df = site.table("side").read().select("message_ts")
    assert_same_rows(quarantined_df, [(at(11),), (at(-11),), (at(0),)])


def test_silver_streams_from_plain_parquet_while_ingest_is_running(spark, site):
    bronze, silver = (
        ParquetTable(spark, f"{site.folder}/{name}", BRONZE_SCHEMA) for name in "ab"
    )
    site.deliver([_make_status_message("requested", 0)])
    ingest_query = ingest.ingest(
        site.messages, bronze, StreamRun(f"{site.folder}/ingest")
    )
    try:
        for expected_count in (1, 2):
            ingest_query.processAllAvailable()
            ingest.stream_to_silver(
                bronze.read_stream(), silver, site.run
            ).awaitTermination()
            assert silver.read().count() == expected_count
            site.deliver(
                [_make_status_message("completed", 9), make_message(b"made-up junk")]
            )
    finally:
        ingest_query.stop()


def test_ingest_with_new_checkpoint_appends_to_existing_table(site):
    site.after("bronze_ingest", _make_status_message("requested", 0))
    new_run = StreamRun(f"{site.folder}/other", until_caught_up=True)
    ingest.ingest(site.messages, site.table(), new_run).awaitTermination()
    assert site.table().read().count() == 2


def test_recovery_resumes_partial_ingest_from_committed_offsets(spark, site):
    messages = [
        make_message(make_event(ride_id=f"r{offset}"), offset) for offset in range(7)
    ]
    site.after("bronze_ingest", *messages[:3])
    site.deliver(messages[3:])
    commits_df = made_up.make_input_df(
        spark, "offset_commits", [{"partition_id": 0, "last_offset": 2}]
    )
    for _ in range(2):
        new_run = StreamRun(f"{site.folder}/other", until_caught_up=True)
        ingest.ingest_from_commits(
            site.topic, commits_df, site.table(), new_run
        ).awaitTermination()
    expected = [(f"r{offset}", offset if offset > 2 else None) for offset in range(7)]
    assert_same_rows(site.table().read().select("ride_id", "message_offset"), expected)


def test_plain_parquet_rejects_checkpoint_that_would_cause_data_loss(spark, site):
    streaming_table, batch_table = (
        ParquetTable(spark, f"{site.folder}/{name}", BRONZE_SCHEMA) for name in "ab"
    )
    site.deliver([_make_status_message("requested", 0)])
    ingest.ingest(site.messages, streaming_table, site.run).awaitTermination()
    streaming_table.read().write.parquet(batch_table.path)
    new_run = StreamRun(f"{site.folder}/other", until_caught_up=True)
    for table in (streaming_table, batch_table):
        with pytest.raises(UnsupportedTableError, match="checkpoint"):
            ingest.ingest(site.messages, table, new_run)
        with pytest.raises(UnsupportedTableError, match="checkpoint"):
            ingest.ingest_from_commits(
                site.topic, site.given("offset_commits").read(), table, new_run
            )


def test_folder_and_version_counts_stay_bounded_over_100_batches(
    spark, tmp_path, awkward_dir
):
    def run_and_verify_job(job: str, expected_counts: dict[str, int]) -> None:
        site = StreamingJobHarness(
            spark, tmp_path / job, awkward_dir, {"maxFilesPerTrigger": "1"}
        )
        site.folder.mkdir()
        for _ in range(100):
            site.deliver(
                [
                    _make_status_message("requested", 0, sent=60),
                    make_message(b"made-up junk"),
                ]
            )
        JOBS[job](site).awaitTermination()
        for name, expected_count in expected_counts.items():
            assert site.table(name).current().number > 100
            assert site.table(name).read().count() == expected_count
            assert len(list(site.folder.glob(f"{name}/rows-*"))) <= MAX_FOLDERS
            assert len(list(site.folder.glob(f"{name}/_versions/*.json"))) == 1

    expected_counts_by_job = {
        "bronze_ingest": {"result": 200},
        "ingest_quarantine": {"result": 100, "side": 100},
        "stream_sliding_demand": {"side": 100},
    }
    with session_settings(
        spark, {RETENTION_SECONDS_KEY: "0"}
    ), ThreadPoolExecutor() as pool:
        list(
            pool.map(
                run_and_verify_job,
                expected_counts_by_job,
                expected_counts_by_job.values(),
            )
        )


@pytest.mark.parametrize(
    "job",
    ["stream_deduplicate", "stream_passenger_sessions", "stream_request_accept_match"],
)
def test_many_distinct_dates_do_not_increase_file_count(site, job):
    site.after(
        job, *(_make_status_message("requested", -1440 * day) for day in range(1_500))
    )
    assert len(list(site.folder.rglob("part-*.parquet"))) <= 4


def test_slot_filter_reads_only_rows_near_batch_slots(spark, site):
    site.table().append(spark.range(100_000).toDF("slot"))
    batch_df = spark.range(50_000, 50_010).union(spark.range(7, 8)).toDF("slot")
    filtered_df = site.table().read_where(build_slot_filter(batch_df, reach=1))
    assert filtered_df.count() == 15
    assert (
        "GreaterThanOrEqual(slot,6)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    sparse_df = spark.range(0, 100_000, 3).toDF("slot")
    assert sparse_df.filter(build_slot_filter(sparse_df)).count() == sparse_df.count()


def test_matching_distributes_skewed_ride_across_tasks(site, as_if_large):
    messages = [
        _make_status_message(status, second / 60)
        for status in ("requested", "accepted")
        for second in range(40)
    ]
    matches_df = site.after("stream_request_accept_match", *messages)
    rows_per_task = [
        count for _, count in to_tuples(matches_df.groupBy(F.input_file_name()).count())
    ]
    assert sum(rows_per_task) == 40 * 41 // 2 and len(rows_per_task) >= 4


@pytest.mark.parametrize("job", ["stream_ride_state", "stream_hourly_revenue"])
def test_small_batch_writes_single_file(site, job):
    messages = [
        _make_status_message("requested", 60 * i, ride_id=f"r{i}") for i in range(50)
    ]
    assert len(site.after(job, *messages).inputFiles()) == 1


@pytest.mark.parametrize("job", ["stream_ride_state", "stream_unanswered_requests"])
def test_ride_tracking_uses_no_stateful_operators(site, job):
    site.deliver(
        [_make_status_message("requested", 0, ride_id=f"r{i}") for i in range(5)]
    )
    query = JOBS[job](site)
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []

"""End-to-end CLI tests that run operator workflows on synthetic data."""

import re
import shlex
from pathlib import Path

import pytest

from kerbside import cli
from kerbside.catalog import QUERIES
from kerbside.plans.lake import Lake
from kerbside.sources.tables import open_table
from tests.comparison import to_tuples
from tests.made_up import (
    at,
    bronze_row,
    deliver,
    make_event,
    make_message,
    write_data_dir,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands @ to `tmp_path`, checks the exit code and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name, **kwargs: spark)
    write_data_dir(
        tmp_path,
        bronze_rides=map(
            bronze_row, [make_event(), make_event(), make_event(end_time=None)]
        ),
        ride_backfill=[make_event(5, driver_id="d2", passenger_id="p2")],
        offset_commits=[{"partition_id": 0, "last_offset": 0}],
        driver_pool=[{"driver_id": "d1", "vehicle_class": "van"}],
        passenger_pool=[{"passenger_id": "p2", "erasure_requested_at": at(0)}],
    )
    deliver(
        tmp_path / "topic",
        [
            make_message(make_event(status="requested")),
            make_message(b"made-up junk", 1),
        ],
    )

    def run_command(command: str, exit_code: int = 0) -> str:
        argv = [arg.replace("@", str(tmp_path)) for arg in shlex.split(command)]
        assert cli.main(argv) == exit_code
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def rows_in(spark, tmp_path):
    return lambda name: open_table(spark, str(tmp_path / name)).read().count()


def test_pipeline_runs_from_synthetic_events_to_report(run):
    run("generate --topic @/demo")
    assert "driver_stats: refreshed" in run("run --topic @/demo --root @/lake")
    assert "200 rows" in run("inspect @/lake/gold/driver_stats --rows 2")
    report = run("query revenue_rollup --input bronze_rides=@/lake/bronze/rides")
    assert "|total|NULL" in report and "|3000" in report


def test_lake_maintenance_commands(run, rows_in):
    run("run --topic @/topic --root @/lake")
    run("load --events @/ride_backfill.parquet --bronze @/lake/bronze/rides")
    run("reconcile --root @/lake", exit_code=1)
    run("refresh --root @/lake")
    assert "every day balances" in run("reconcile --root @/lake")
    assert "added" in run("diff-drivers @/lake/gold/driver_stats 1 2")
    run("compact @/lake/bronze/rides")
    assert len(run("unused @/lake/bronze/rides --older-than 0").splitlines()) == 2
    run("erase --root @/lake --passengers @/passenger_pool.parquet --report @/erased")
    assert (rows_in("lake/bronze/rides"), rows_in("erased")) == (2, 1)


def test_all_jobs_share_one_lake(run, spark, tmp_path):
    def run_and_count(command: str) -> list[int]:
        """Run a command and return ride counts for the silver, hourly, driver and daily tables."""
        run(command)
        return [
            ride_count
            for *_, ride_count in to_tuples(Lake.at(spark, f"{tmp_path}/lake").sizes())
        ]

    bronze_args = "--bronze @/lake/bronze/rides"
    silver_args = "--silver @/lake/silver/rides_clean"
    backfill_args = "--events @/ride_backfill.parquet"
    stream_args = "--topic @/more --until-caught-up --checkpoint"
    deliver(tmp_path / "more", [make_message(make_event(90), 5)])
    assert run_and_count("run --topic @/topic --root @/lake") == [1, 1, 1, 1]
    hourly_path = "@/lake/gold/hourly_revenue"
    daily_path = "@/lake/gold/ride_status_daily"
    assert run_and_count(
        f"add-hourly {bronze_args} {silver_args} --messages @/more --table {hourly_path}"
    ) == [2, 2, 1, 1]
    assert run_and_count(
        f"backfill-daily {bronze_args} {backfill_args} --table {daily_path}"
    ) == [2, 2, 1, 2]
    run(f"recover {stream_args} @/c1 {bronze_args} --commits @/offset_commits.parquet")
    run(f"load {backfill_args} {bronze_args}")
    assert run_and_count("refresh --root @/lake") == [3] * 4
    assert run_and_count("compact @/lake/bronze/rides") == [3] * 4
    assert run_and_count(f"live-lake {stream_args} @/c2 --root @/lake") == [4] * 4
    erase_command = (
        "erase --root @/lake --passengers @/passenger_pool.parquet --report @/e"
    )
    assert run_and_count(erase_command) == [3] * 4
    assert run_and_count("archive --root @/lake --before 2025-03-04") == [0, 3, 3, 3]
    assert "every day balances" in run("reconcile --root @/lake")
    run("publish --root @/lake --to @/open --format parquet")
    assert spark.read.parquet(f"{tmp_path}/open/gold/hourly_revenue").count() == 2


def test_rejects_unsupported_table_format(run):
    with pytest.raises(SystemExit, match="plain Parquet"):
        run(
            "live ride_state --topic @/topic --checkpoint @/c --table @/out --format parquet"
        )


def test_erase_fails_when_files_from_previous_runs_retain_rows(run, new_run):
    run("load --events @/ride_backfill.parquet --bronze @/lake/bronze/rides")
    run("refresh --root @/lake")
    new_run()
    output = run(
        "erase --root @/lake --passengers @/passenger_pool.parquet --report @/out",
        exit_code=1,
    )
    assert output.count("/rows-") == 2


def test_failed_refresh_returns_nonzero_exit_code(run):
    assert "rides_clean: NOT refreshed" in run(
        "refresh --root @/none --retry-wait 0", exit_code=1
    )


def test_missing_table_exits_with_error_message(run):
    with pytest.raises(
        SystemExit, match="kerbside inspect: no table has been written at"
    ):
        run("inspect @/none")


def test_builds_bronze_silver_and_gold_separately(run, rows_in):
    run("replay --bronze @/bronze_rides.parquet --topic @/again")
    run(
        "ingest --topic @/again --bronze @/b --checkpoint @/c --until-caught-up --format parquet"
    )
    run("silver --bronze @/b --silver @/s --rejects @/r")
    assert "completion_rate" in run("gold driver_stats --silver @/s --table @/g")
    assert [rows_in(name) for name in "bsrg"] == [3, 2, 1, 1]


STREAM_ARGS = "--topic @/topic --checkpoint @/c --until-caught-up"
HISTORY_ARGS = "--bronze @/bronze_rides.parquet"
EXPECTED_ROW_COUNTS = {
    f"ingest-validated {STREAM_ARGS} --bronze @/b --quarantine @/out": 1,
    f"recover {STREAM_ARGS} --commits @/offset_commits.parquet --bronze @/out": 1,
    f"live hourly_revenue {STREAM_ARGS} --table @/out": 1,
    f"live-silver {HISTORY_ARGS} --silver @/out --checkpoint @/c --until-caught-up": 2,
    f"live-drivers {STREAM_ARGS} --history @/bronze_rides.parquet --table @/out": 1,
    f"live-vehicles {STREAM_ARGS} --drivers @/driver_pool.parquet --table @/out": 1,
    f"live-demand {STREAM_ARGS} --table @/out --set-aside @/aside": 3,
    f"merge-rides {HISTORY_ARGS} --events @/ride_backfill.parquet --table @/out": 1,
    f"backfill-daily {HISTORY_ARGS} --events @/ride_backfill.parquet --table @/out": 1,
    f"add-hourly {HISTORY_ARGS} --messages @/topic --silver @/out --table @/hourly": 3,
    f"deduplicate {HISTORY_ARGS} --table @/out": 2,
    "query bronze_column_profile --data @ --table @/out": 12,
}


@pytest.mark.parametrize("line", EXPECTED_ROW_COUNTS, ids=lambda line: line.split()[0])
def test_command_writes_expected_row_count(run, rows_in, line):
    run(line)
    assert rows_in("out") == EXPECTED_ROW_COUNTS[line]


def test_score_uses_model_saved_by_train(run):
    run(f"train duration --model @/model {HISTORY_ARGS}")
    run(f"score duration --model @/model {HISTORY_ARGS} --table @/out")
    assert "predicted_minutes" in run("inspect @/out")


def test_query_accepts_command_line_parameters(run, spark, tmp_path):
    run("query hourly_revenue_in_zone --data @ --set zone=Asia/Tokyo --table @/out")
    hours_df = open_table(spark, f"{tmp_path}/out").read().select("event_hour")
    assert to_tuples(hours_df) == [(at(-9 * 60),)]
    assert "2025-03-10" in run(
        "query hourly_demand_forecast --data @ --set first_day=2025-03-10"
    )
    with pytest.raises(SystemExit, match="no parameter colour"):
        run("query revenue_rollup --data @ --set colour=red")


def test_queries_command_lists_every_query(run):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(QUERIES)


def test_documentation_lists_every_query():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", markdown, re.MULTILINE) == list(QUERIES)

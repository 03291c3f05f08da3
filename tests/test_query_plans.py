"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from kerbside.plans import bronze, current_rides, gold, silver
from kerbside.reports import billing, drivers, lifecycle, passengers
from kerbside.sources.inputs import read_input


@pytest.fixture
def events(spark, sample_dir) -> DataFrame:
    return read_input(spark, sample_dir, "bronze_rides")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def _find_operators(plan: str, name: str) -> list[str]:
    """Return the plan sections for operators with the given name, ordered from the scan upwards."""
    return [
        section
        for section in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {name}\b", section)
    ]


def test_messages_to_silver_has_no_shuffle_and_parses_json_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        silver.clean(bronze.decode(read_input(spark, sample_dir, "ride_messages")))
    )
    assert not _find_operators(plan, "Exchange")
    assert plan.count("from_json(StructField(ride_id") == 1
    assert "ReadSchema: struct<message_value:binary>" in plan


@pytest.mark.parametrize("name", gold.TABLES)
def test_gold_table_prunes_columns_and_shuffles_only_partial_aggregates(
    events, plan_of, name
):
    plan = plan_of(gold.TABLES[name]().compute(silver.clean(events)))
    (scan,) = _find_operators(plan, "Scan")
    assert "ride_id" not in scan and "passenger_id" not in scan
    assert len(_find_operators(plan, "Exchange")) == 1
    assert "partial_sum" in _find_operators(plan, "HashAggregate")[0]


def test_trip_deduplication_shuffles_no_string_columns(events, plan_of):
    plan = plan_of(silver.get_distinct_trips(events, "price"))
    (shuffle,) = _find_operators(plan, "Exchange")
    assert "Input [3]" in shuffle
    assert "EqualTo(status,completed)" in plan


@pytest.mark.parametrize(
    "report",
    [
        lifecycle.status_history,
        passengers.rebookings,
        drivers.overlapping_rides,
        billing.ride_facts,
    ],
)
def test_per_key_reports_shuffle_once_without_skew(events, plan_of, report):
    assert len(_find_operators(plan_of(report(events)), "Exchange")) == 1


@pytest.mark.parametrize("report", [current_rides.latest_per_ride, drivers.top_per_day])
def test_rank_limits_are_applied_before_the_shuffle(events, plan_of, report):
    assert "Partial" in _find_operators(plan_of(report(events)), "WindowGroupLimit")[0]


def test_silver_repartitions_only_to_parallelize_single_row_group(
    spark, large_sample_dir, tmp_path, plan_of
):
    def count_shuffles(input_dir: str) -> int:
        silver_df = silver.clean(
            read_input(spark, input_dir, "bronze_rides", spread=True)
        )
        return len(_find_operators(plan_of(silver_df), "Exchange"))

    read_input(spark, large_sample_dir, "bronze_rides").write.parquet(
        f"{tmp_path}/bronze_rides.parquet"
    )
    assert count_shuffles(str(tmp_path)) == 0
    assert count_shuffles(large_sample_dir) == (
        spark.sparkContext.defaultParallelism > 1
    )

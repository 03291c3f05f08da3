"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbside.catalog import QUERIES
from kerbside.expected_sql import load_statements
from tests.comparison import assert_matches_sql

STATEMENTS = load_statements()

HOT_KEY_SPLIT_QUERIES = [
    "driver_overlapping_rides",
    "driver_revenue_concentration",
    "fare_outliers",
    "fare_percentiles_by_distance",
    "fare_quote_accuracy",
    "ingest_delay_hourly",
    "passenger_erasure",
    "peak_concurrent_rides",
    "rebooking_after_cancellation",
    "ride_status_funnel",
    "ride_status_history",
    "ride_status_transitions",
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    """Check the datasets concurrently, each in its own session with a different time zone."""

    def check_dataset(input_dir: str, zone: str) -> None:
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", zone)
        assert_matches_sql(
            QUERIES[name](session, input_dir), STATEMENTS[name], input_dir
        )

    zones_by_dir = {
        sample_dir: "UTC",
        awkward_dir: "America/St_Johns",
        empty_dir: "Asia/Kathmandu",
    }
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, zones_by_dir, zones_by_dir.values()))


@pytest.mark.parametrize("name", HOT_KEY_SPLIT_QUERIES)
def test_hot_key_splitting_preserves_results(spark, awkward_dir, as_if_large, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)

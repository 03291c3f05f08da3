"""Compare the driver-passenger graph reports with brute-force reference implementations."""

from collections import Counter

import pytest

from kerbside.expected_sql import load_reference_sql
from kerbside.reports import queries
from tests import brute_force
from tests.comparison import assert_same_rows, to_tuples, run_sql


@pytest.fixture(autouse=True)
def split_the_hubs(request, data_dir, awkward_dir):
    """Force salted joins for the edge-case dataset, where a third of all rides share one ID."""
    if data_dir == awkward_dir:
        request.getfixturevalue("as_if_large")


def _load_ride_outcomes(data_dir: str) -> list[tuple[str, str, int]]:
    return [
        row[:3]
        for row in to_tuples(run_sql(load_reference_sql("ride_outcomes"), data_dir))
    ]


def _count_shared_rides(data_dir: str) -> Counter:
    return Counter(
        (("driver", driver), ("passenger", passenger))
        for driver, passenger, completed in _load_ride_outcomes(data_dir)
        if completed
    )


def test_repeat_pair_groups(spark, data_dir):
    edges = [
        pair
        for pair, ride_count in _count_shared_rides(data_dir).items()
        if ride_count >= 2
    ]
    expected = []
    for component in brute_force.components(edges):
        driver_ids = [account_id for role, account_id in component if role == "driver"]
        summary = (min(driver_ids), len(driver_ids), len(component) - len(driver_ids))
        expected += [(*account, *summary) for account in component]
    assert_same_rows(queries.repeat_pair_groups(spark, data_dir), expected)


def test_driver_network_rank(spark, data_dir):
    ranks = brute_force.page_rank(_count_shared_rides(data_dir), iterations=20)
    expected = [(*account, *metrics) for account, metrics in ranks.items()]
    assert_same_rows(queries.driver_network_rank(spark, data_dir), expected)


def test_adjusted_driver_completion(spark, data_dir):
    expected = brute_force.adjusted_rates(_load_ride_outcomes(data_dir), iterations=10)
    assert_same_rows(queries.adjusted_driver_completion(spark, data_dir), expected)

"""Check that sketch estimates stay within their stated error bounds of the exact results."""

import pytest

from kerbside.expected_sql import load_reference_sql
from kerbside.reports import queries
from tests.comparison import to_tuples, run_sql


def _pair_with_exact_results(
    approx_df, sql_name: str, data_dir: str
) -> list[tuple[tuple, tuple]]:
    """Pair approximate and exact metrics, using the first two columns as the join key."""
    exact_by_key = {
        row[:2]: row[2:]
        for row in to_tuples(run_sql(load_reference_sql(sql_name), data_dir))
    }
    pairs = [(row[2:], exact_by_key.pop(row[:2])) for row in to_tuples(approx_df)]
    assert not exact_by_key
    return pairs


def test_approx_active_users_are_within_five_percent(spark, data_dir):
    approx_df = queries.approx_active_users(spark, data_dir)
    for estimated, exact in _pair_with_exact_results(
        approx_df, "exact_active_users", data_dir
    ):
        assert estimated[0] == exact[0]
        assert estimated[1:] == pytest.approx(exact[1:], rel=0.05)


def test_approx_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    approx_df = queries.approx_ride_quantiles(spark, data_dir)
    for (count, *estimates), (values,) in _pair_with_exact_results(
        approx_df, "daily_measure_values", data_dir
    ):
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.005) * count
            )

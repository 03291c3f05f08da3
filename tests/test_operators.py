"""Compare the skew-resistant operators with plain Python on synthetic data with a hot key."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbside.operators import scans
from kerbside.operators.graphs import connected_components
from kerbside.operators.intervals import merge_intervals
from kerbside.operators.joins import semi_join, anti_join
from kerbside.operators.percentiles import percentile_of, rank_values
from kerbside.operators.skew import HotKeys
from tests import brute_force
from tests.comparison import assert_same_rows, to_tuples
from tests.made_up import at, make_df


def _make_skewed_rows(count: int = 300) -> list[tuple]:
    """Return shuffled (key, unique position, value) rows with null values at the middle positions."""
    rng = random.Random(5)
    keys = [rng.choice(["hot", "warm", f"k{rng.randrange(40)}"]) for _ in range(count)]
    values = [
        None if 100 < n < 200 else rng.choice([None, *range(9)]) for n in range(count)
    ]
    return rng.sample(list(zip(keys, range(count), values)), count)


@pytest.fixture
def skewed(spark):
    return make_df(spark, "key string, position int, value int", _make_skewed_rows())


def _running_columns() -> dict[str, scans.Running]:
    aggregates = (
        scans.sum_before,
        scans.sum_after,
        scans.last_before,
        scans.first_after,
    )
    return {aggregate.__name__: aggregate(F.col("value")) for aggregate in aggregates}


def _brute_force_scan(key_fn) -> list[tuple]:
    rows = sorted(_make_skewed_rows(), key=lambda row: row[1])
    result = []
    for row in rows:
        non_null_rows = [
            other
            for other in rows
            if key_fn(other) == key_fn(row) and None not in other
        ]
        preceding = [value for _, position, value in non_null_rows if position < row[1]]
        following = [value for _, position, value in non_null_rows if position > row[1]]
        nearest = (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        result.append((*row, sum(preceding), sum(following), *nearest))
    return result


def test_range_partitioned_scan_of_hot_keys_matches_brute_force(skewed, as_if_large):
    def add_running_columns(df, timeline):
        return timeline.scan(df, **_running_columns())

    scanned_df = scans.apply_per_timeline(
        skewed, "key", ["position"], add_running_columns
    )
    assert_same_rows(scanned_df, _brute_force_scan(lambda row: row[0]))


@pytest.mark.parametrize("ranges", [1, 13])
def test_global_scan_matches_brute_force_for_any_range_count(skewed, ranges):
    scanned_df = scans.scan_in_ranges(
        skewed, [], ["position"], ranges, **_running_columns()
    )
    assert_same_rows(scanned_df, _brute_force_scan(lambda row: None))


def test_hot_key_is_distributed_across_partitions(skewed):
    hot_df = skewed.filter("key = 'hot'")
    scanned_df = scans.scan_in_ranges(
        hot_df, ["key"], ["position"], 10, **_running_columns()
    )
    partition_sizes = Counter(
        row[-1] for row in to_tuples(scanned_df.select("*", F.spark_partition_id()))
    )
    assert max(partition_sizes.values()) <= partition_sizes.total() / 5


def test_percentiles_use_nearest_rank(skewed):
    histogram_df = skewed.dropna().groupBy("key", "value").count()
    ranked_df = rank_values(histogram_df, "key", "value", "count")
    result_df = ranked_df.groupBy("key").agg(
        *(percentile_of("value", p) for p in (1, 50, 99))
    )
    groups = brute_force.group_by_key(
        (key, value) for key, _, value in to_tuples(skewed.dropna())
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in (1, 50, 99)
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


def test_only_frequent_keys_are_detected_as_hot(spark, as_if_large):
    keys = ["hot"] * 40 + [None] * 20 + [f"k{n}" for n in range(30)]
    df = make_df(spark, "key string", zip(keys))
    hot_keys = HotKeys.of(df, "key")
    assert sorted(hot_keys.spread.values()) == [3, 5]
    assert_same_rows(df.filter(hot_keys.holds("key")).distinct(), [("hot",), (None,)])
    assert HotKeys.of(df.groupBy("key").count(), "key", counts="count") == hot_keys


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    df = skewed.replace("warm", None)
    lookup_df = make_df(
        spark, "key string, label int", [("hot", 1), ("k3", 2), (None, 3)]
    )
    joined_df = HotKeys.of(df, "key").join(df, lookup_df, "key", how)
    assert_same_rows(joined_df, to_tuples(df.join(lookup_df, "key", how)))


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = make_df(spark, "a string, b int", [("x", 1), ("x", None), (None, None)])
    right_df = make_df(spark, "a string, b int", [("x", None), ("x", None)])
    assert_same_rows(semi_join(left_df, right_df, ["a", "b"]), [("x", None)])
    assert_same_rows(anti_join(left_df, right_df, ["a", "b"]), [("x", 1), (None, None)])


def test_intervals_merge_when_nested_or_within_gap_tolerance(spark):
    minute_ranges = [(0, 60), (0, 5), (10, 20), (61, 70), (72, 80)]
    rows = [("k", at(start), at(end), 1) for start, end in minute_ranges]
    intervals_df = make_df(
        spark, "key string, start timestamp, end timestamp, n int", rows
    )
    merged_df = merge_intervals(intervals_df, ["key"], gap_seconds=60, sums=["n"])
    assert_same_rows(merged_df, [("k", at(0), at(70), 4), ("k", at(72), at(80), 1)])


def test_connected_components_handles_long_chain_star_and_self_loops(
    spark, as_if_large
):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(200)]
    star = [("hub", f"s{n}") for n in range(100)]
    edges = [*chain, *star, *star[:5], ("alone", "alone"), ("", "pair"), ("s1", "s1")]
    labels_df = connected_components(
        make_df(spark, "source string, target string", edges)
    )
    components = brute_force.group_by_key(
        (label, node) for node, label in to_tuples(labels_df)
    ).values()
    assert sorted(map(sorted, components)) == sorted(
        map(sorted, brute_force.components(edges))
    )

"""Test that lookups and tiling drop no rows or pairs, and hot keys are spread across tasks."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kerbside.llm.batches import replicate_to_tiles
from kerbside.llm.lookups import with_lookup_column, with_group_aggregates
from kerbside.operators.skew import HOT_KEY_THRESHOLD_KEY

ROWS, HOT_ROWS = 3_000, 1_000


@pytest.fixture
def skewed(spark, in_small_portions):
    """Return a DataFrame where a third of the rows have key 0 and all other keys are unique."""
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    return spark.range(ROWS, numPartitions=16).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def max_hot_key_rows_per_task(df) -> int:
    key_partitions = df.select("key", F.spark_partition_id()).collect()
    return max(
        Counter(
            partition_id for key, partition_id in key_partitions if key == 0
        ).values()
    )


def test_group_aggregates_cover_all_rows_and_spread_hot_key(spark, skewed):
    counts_df = with_group_aggregates(skewed, "key", F.count("*").alias("count"))
    assert Counter(row["count"] for row in counts_df.collect()) == {
        HOT_ROWS: HOT_ROWS,
        1: 2_000,
    }
    assert max_hot_key_rows_per_task(counts_df) < HOT_ROWS / 3

    spark.conf.set(HOT_KEY_THRESHOLD_KEY, str(ROWS))
    assert (
        max_hot_key_rows_per_task(with_group_aggregates(skewed, "key", F.count("*")))
        == HOT_ROWS
    )


def test_lookup_preserves_columns_of_any_name_and_type(spark, skewed):
    input_df = skewed.withColumns(
        {name: F.create_map("id", "key") for name in ("found", "row", "value", "_salt")}
    )
    lookup_df = spark.range(2).select("id", F.col("id") + 10)
    joined_df = with_lookup_column(input_df, "found", F.col("key"), lookup_df)
    assert joined_df.drop("found").dtypes == input_df.drop("found").dtypes
    assert Counter(row.found for row in joined_df.collect()) == {
        10: HOT_ROWS,
        11: 1,
        None: 1_999,
    }
    assert max_hot_key_rows_per_task(joined_df) < HOT_ROWS / 2


def test_each_pair_is_compared_in_exactly_one_tile_unless_both_are_resolved(spark):
    tiled_rows = sorted(
        replicate_to_tiles(
            spark.range(40), F.lit(3), "id", F.col("id") >= 10, 5
        ).collect()
    )
    pairs = [
        (a.id, b.id)
        for a, b in combinations(tiled_rows, 2)
        if a.tile == b.tile and a.side == -b.side
    ]
    assert sorted(pairs) == [(a, b) for a, b in combinations(range(40), 2) if a < 10]

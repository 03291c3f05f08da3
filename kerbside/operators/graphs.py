"""Iterative graph algorithms that handle skew from high-degree nodes."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.skew import HotKeys
from kerbside.session import session_settings
from kerbside.sources.scratch import (
    cached,
    checkpoint,
    stage_to_parquet,
    temporary_folder,
)

# Limits both query plan size and recomputation after an executor is lost.
_STEPS_PER_CHECKPOINT = 5
_EDGES_PER_TASK = 1_000_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` label, given undirected `source`, `target` edges.

    Each iteration rehashes the nodes and merges each one into a nearby node with a low hash. This
    removes a steady fraction of the nodes regardless of topology, so even long chains converge
    quickly (based on "local contractions", Łącki, Mirrokni and Włodarczyk, 2018).
    """
    reversed_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    symmetric_edges = F.inline(F.array(F.struct("source", "target"), reversed_edge))
    with temporary_folder(edges.sparkSession) as temp_dir:
        labels_df = _compute_component_labels(
            stage_to_parquet(edges.select(symmetric_edges).distinct(), temp_dir),
            temp_dir,
            seed=0,
        )
        return stage_to_parquet(labels_df.toDF("node", "component"))


def _compute_component_labels(edges: DataFrame, temp_dir: str, seed: int) -> DataFrame:
    """Contract the graph until no edges remain, mapping each `source` to its label in `into`."""
    hot_keys = HotKeys.of(edges, "source")
    merges_df = stage_to_parquet(_find_merge_targets(edges, hot_keys, seed), temp_dir)
    contracted_df = stage_to_parquet(
        _contract_edges(edges, merges_df, hot_keys), temp_dir
    )
    if contracted_df.isEmpty():
        return merges_df
    labels_df = _compute_component_labels(contracted_df, temp_dir, seed + 1).toDF(
        "into", "finally_into"
    )
    joined_df = HotKeys.of(merges_df, "into").join(merges_df, labels_df, "into", "left")
    return joined_df.select("source", F.coalesce("finally_into", "into").alias("into"))


def _find_merge_targets(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Return the merge target (`into`) for each `source`.

    The target is its lowest-hash neighbour or that node's lowest-hash neighbour, whichever hashes
    lower. The second hop lets a hub and all its leaves merge into one node in a single iteration.
    """

    def hash_rank(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("hash"), F.col(node).alias("node")
        )

    self_loops_last = F.struct(F.col("source") == F.col("target"), hash_rank("target"))
    min_neighbour_df = edges.groupBy("source").agg(
        F.min_by("target", self_loops_last).alias("near")
    )
    two_hop_df = hot_keys.join(
        min_neighbour_df, min_neighbour_df.toDF("near", "far"), "near"
    )
    return two_hop_df.select(
        "source", F.least(hash_rank("near"), hash_rank("far"))["node"].alias("into")
    )


def _contract_edges(
    edges: DataFrame, merges_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace both endpoints with their merge targets, then drop self-loops and duplicates."""
    for _ in range(2):
        edges = (
            hot_keys.join(edges, merges_df, "source")
            .select("target", "into")
            .toDF("source", "target")
        )
    return edges.filter(F.col("source") != F.col("target")).distinct()


def propagate(
    values_df: DataFrame, layers: Sequence[DataFrame], num_steps: int
) -> DataFrame:
    """Propagate `node`, `value` rows along edges for `num_steps`, cycling through the layers.

    Each layer has the columns `source`, `target`, `weight` and `bias`. At each step, a target's
    new value is the sum of `bias + weight * source value` over its incoming edges.
    """
    spark, layers = values_df.sparkSession, [checkpoint(edges) for edges in layers]
    # Edge partitioning is fixed across all steps, so Spark cannot coalesce small partitions later.
    desired_partitions = max(
        spark.sparkContext.defaultParallelism, layers[0].count() // _EDGES_PER_TASK
    )
    num_partitions = min(
        desired_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )
    with session_settings(
        spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
    ), ExitStack() as stack:
        prepared_layers = [
            stack.enter_context(_prepare_layer(edges)) for edges in layers
        ]
        for step, layer in zip(range(1, num_steps + 1), cycle(prepared_layers)):
            values_df = layer.send(values_df)
            if step % _STEPS_PER_CHECKPOINT == 0 or step == num_steps:
                values_df = checkpoint(values_df)
    return values_df


@dataclass(frozen=True)
class _Layer:
    edges: DataFrame
    hot: HotKeys

    def send(self, values_df: DataFrame) -> DataFrame:
        source_values_df = self.hot.replicate(
            values_df.withColumnRenamed("node", "source"), "source"
        )
        return (
            self.edges.join(source_values_df.hint("merge"), self.hot.salted("source"))
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("bias") + F.col("weight") * F.col("value")).alias("value"))
        )


@contextmanager
def _prepare_layer(edges: DataFrame) -> Iterator[_Layer]:
    """Salt, partition, sort and cache the edges once, so each step only shuffles the values."""
    hot_keys = HotKeys.of(edges, "source")
    join_keys = hot_keys.salted("source")
    partitioned_df = (
        hot_keys.scatter(edges, "source")
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
    )
    with cached(partitioned_df, eager=True):
        yield _Layer(partitioned_df, hot_keys)

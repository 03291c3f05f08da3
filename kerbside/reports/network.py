"""Reports on the driver-passenger graph. Each report takes the bronze DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.nulls import all_not_null
from kerbside.functions.rides import has_status
from kerbside.operators.graphs import connected_components, propagate
from kerbside.operators.skew import HotKeys
from kerbside.sources.scratch import checkpoint

ROLES = ("driver", "passenger")


def repeat_groups(bronze: DataFrame, min_shared_rides: int = 2) -> DataFrame:
    """Find connected components of drivers and passengers who repeatedly ride together.

    Small, isolated components may indicate staged rides and are worth reviewing. `group_id` is
    the lowest driver id in the component.
    """
    pairs = _aggregate_pairs(bronze, "completed").filter(
        F.col("rides") >= min_shared_rides
    )
    edges = checkpoint(pairs.select("driver_id", "passenger_id"))

    # Passengers inherit the component of their lowest driver id, so the graph only needs drivers.
    anchors = edges.groupBy("passenger_id").agg(F.min("driver_id").alias("anchor"))
    anchor_edges = HotKeys.of(edges, "passenger_id").join(
        edges, anchors, "passenger_id"
    )
    drivers = checkpoint(
        connected_components(
            anchor_edges.select("driver_id", "anchor").toDF("source", "target")
        )
    )
    passengers = HotKeys.of(edges, "driver_id").join(
        anchors.toDF("id", "node"), drivers, "node"
    )
    accounts = checkpoint(
        drivers.select(F.lit("driver"), "node", "component")
        .union(passengers.select(F.lit("passenger"), "id", "component"))
        .toDF("role", "account_id", "component")
    )

    is_driver = F.col("role") == "driver"
    groups = accounts.groupBy("component").agg(
        F.min(F.when(is_driver, F.col("account_id"))).alias("group_id"),
        F.count_if(is_driver).alias("group_drivers"),
        F.count_if(~is_driver).alias("group_passengers"),
    )
    return (
        HotKeys.of(accounts, "component")
        .join(accounts, groups, "component")
        .drop("component")
    )


def centrality(
    bronze: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every account, weighting edges by shared completed rides.

    A high `score` marks an account that many others depend on. Scores sum to 1.
    """
    accounts, pairs = _assign_node_ids(_aggregate_pairs(bronze, "completed"))
    uniform_rank = 1 / max(accounts.count(), 1)

    def build_edge(source: str, target: str) -> Column:
        return _edge(
            source,
            target,
            weight=damping * F.col("rides") / F.col(f"{source}.rides"),
            bias=(1 - damping) * uniform_rank / F.col(f"{target}.neighbours"),
        )

    edges = pairs.select(
        F.inline(F.array(build_edge(*ROLES), build_edge(*reversed(ROLES))))
    )
    initial_ranks = accounts.select("node", F.lit(uniform_rank).alias("value"))
    return accounts.join(propagate(initial_ranks, [edges], iterations), "node").select(
        "role", "account_id", "neighbours", F.col("value").alias("score")
    )


def adjusted_completion(
    bronze: DataFrame, iterations: int = 10, prior: int = 10
) -> DataFrame:
    """Compute driver completion rates adjusted for passenger effects.

    Each outcome is modelled as the global mean plus a driver effect and a passenger effect, fitted
    by alternating updates. Every account gets `prior` pseudo-observations at the mean, which
    shrinks low-volume accounts towards it.
    """
    accounts, pairs = _assign_node_ids(
        _aggregate_pairs(bronze, "completed", "cancelled")
    )
    global_mean = accounts.agg(F.sum("completed") / F.sum("rides")).first()[0] or 0.0

    def build_edges(source: str, target: str) -> DataFrame:
        smoothed_count = F.col(f"{target}.rides") + prior
        residual = F.col("completed") - global_mean * F.col("rides")
        edge = _edge(
            source,
            target,
            weight=-F.col("rides") / smoothed_count,
            bias=residual / smoothed_count,
        )
        return pairs.select(edge.alias("edge")).select("edge.*")

    initial_effects = accounts.filter(F.col("role") == "passenger").select(
        "node", F.lit(0.0).alias("value")
    )
    # Skip the final passenger update, which would not change the driver effects.
    effects = propagate(
        initial_effects,
        [build_edges(*reversed(ROLES)), build_edges(*ROLES)],
        2 * iterations - 1,
    )
    return accounts.join(effects, "node").select(
        F.col("account_id").alias("driver_id"),
        F.col("rides").alias("outcomes"),
        (F.col("completed") / F.col("rides")).alias("raw_rate"),
        (global_mean + F.col("value")).alias("adjusted_rate"),
    )


def _aggregate_pairs(bronze: DataFrame, *statuses: str) -> DataFrame:
    """Count distinct (ride, status) records and completed rides per driver-passenger pair."""
    return (
        bronze.filter(
            has_status(*statuses) & all_not_null("driver_id", "passenger_id", "ride_id")
        )
        .select("driver_id", "passenger_id", "ride_id", "status")
        .distinct()
        .groupBy("driver_id", "passenger_id")
        .agg(
            F.count("*").alias("rides"),
            F.count_if(has_status("completed")).alias("completed"),
        )
    )


def _assign_node_ids(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return accounts with their totals and a numeric `node` id, and pairs enriched with both.

    Numeric ids shuffle far fewer bytes per iteration than string ids.
    """
    pairs = checkpoint(pairs)
    endpoints = (
        F.struct(F.lit(role).alias("role"), F.col(f"{role}_id").alias("account_id"))
        for role in ROLES
    )
    accounts = checkpoint(
        pairs.select(F.inline(F.array(*endpoints)), "rides", "completed")
        .groupBy("role", "account_id")
        .agg(
            F.count("*").alias("neighbours"),
            F.sum("rides").alias("rides"),
            F.sum("completed").alias("completed"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    enriched_pairs = pairs
    for role in ROLES:
        join_key = f"{role}_id"
        nodes = accounts.filter(F.col("role") == role).select(
            F.col("account_id").alias(join_key),
            F.struct("node", "neighbours", "rides").alias(role),
        )
        enriched_pairs = (
            HotKeys.of(pairs, join_key)
            .join(enriched_pairs, nodes, join_key)
            .drop(join_key)
        )
    return accounts, enriched_pairs


def _edge(source: str, target: str, weight: Column, bias: Column) -> Column:
    return F.struct(
        F.col(f"{source}.node").alias("source"),
        F.col(f"{target}.node").alias("target"),
        weight.alias("weight"),
        bias.alias("bias"),
    )

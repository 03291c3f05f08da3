"""Match ride requests to acceptances, regardless of arrival order or lateness.

A stream-stream join would have to drop late events or keep unbounded state. Instead, events are
stored in a time-ordered table, and each micro-batch reads only the time slots it can match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.nulls import all_not_null
from kerbside.functions.rides import has_status
from kerbside.functions.times import MINUTE, seconds_between, time_bucket
from kerbside.operators.skew import get_hot_key_threshold
from kerbside.operators.slots import SLOT_COLUMN, build_slot_filter
from kerbside.plans.bronze import decode
from kerbside.sources.scratch import cached
from kerbside.sources.tables import open_snapshot_table
from kerbside.sources.versioned import Batch, VersionedTable
from kerbside.streaming.runs import StreamRun

MAX_WAIT_SECONDS = 10 * MINUTE


def match_requests(
    messages: DataFrame, path: str, run: StreamRun, new_format: str = "versioned"
) -> StreamingQuery:
    """Append each request-acceptance match exactly once, as soon as both events have arrived.

    An acceptance matches a request for the same ride made up to `MAX_WAIT_SECONDS` before it.
    """
    matches_table = open_snapshot_table(messages.sparkSession, path, new_format)
    history_table = VersionedTable(messages.sparkSession, f"{run.checkpoint}/events")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if history_table.has_applied(batch):
            return
        with cached(batch_df), cached(
            _union_with_history(batch_df, history_table)
        ) as events:
            # Write matches first: until `history_table` commits, a replay finds the same matches.
            matches_table.append(_find_new_matches(events), batch)
            history_table.append(events.filter("is_new").drop("is_new"), batch)
        matches_table.tidy()
        history_table.tidy()

    events = (
        decode(messages, fields=["ride_id", "driver_id", "status", "created_at"])
        .filter(all_not_null("ride_id", "created_at_ts"))
        .filter(has_status("requested", "accepted"))
        .select(
            "ride_id",
            "status",
            F.col("created_at_ts").alias("at"),
            F.when(has_status("accepted"), F.col("driver_id")).alias("driver_id"),
            time_bucket("created_at_ts", MAX_WAIT_SECONDS).alias(SLOT_COLUMN),
        )
    )
    history_table.create_if_missing(events)
    return run.each_batch(events, process_batch)


def _union_with_history(
    batch_df: DataFrame, history_table: VersionedTable
) -> DataFrame:
    """Union the batch with its rides' stored events, deduplicate, and flag new ones as `is_new`."""
    candidates = history_table.read_where(build_slot_filter(batch_df, reach=1))
    history = candidates.join(batch_df.select("ride_id").distinct(), "ride_id", "semi")
    return (
        batch_df.withColumn("is_new", F.lit(True))
        .unionByName(history.withColumn("is_new", F.lit(False)))
        .groupBy(batch_df.columns)
        .agg(F.every("is_new").alias("is_new"))
    )


def _find_new_matches(events: DataFrame) -> DataFrame:
    """Return matches involving a new event. The time slot join key limits fan-out on hot rides."""
    slot = F.col(SLOT_COLUMN)
    requests = events.filter(has_status("requested")).select(
        "ride_id",
        F.explode(F.array(slot, slot + 1)).alias(SLOT_COLUMN),
        F.col("at").alias("requested_at"),
        F.col("is_new").alias("new_request"),
    )
    acceptances = events.filter(has_status("accepted")).select(
        "ride_id",
        slot,
        F.col("at").alias("accepted_at"),
        "driver_id",
        F.col("is_new").alias("new_acceptance"),
    )
    wait_seconds = seconds_between("requested_at", "accepted_at")
    return (
        _join_with_salting(requests, acceptances, _find_skewed_rides(events))
        .filter(
            wait_seconds.between(0, MAX_WAIT_SECONDS)
            & (F.col("new_request") | F.col("new_acceptance"))
        )
        .select(
            "ride_id",
            "requested_at",
            "accepted_at",
            "driver_id",
            wait_seconds.alias("wait_seconds"),
        )
    )


def _find_skewed_rides(events: DataFrame) -> DataFrame:
    """Return rides with too many pairs for one task, and the number of salts (`parts`) each needs."""
    pair_count = F.count_if(has_status("requested")).cast("double") * F.count_if(
        has_status("accepted")
    )
    num_salts = F.ceil(pair_count / get_hot_key_threshold(events.sparkSession))
    return (
        events.groupBy("ride_id")
        .agg(num_salts.alias("parts"))
        .filter(F.col("parts") > 1)
    )


def _join_with_salting(
    requests: DataFrame, acceptances: DataFrame, skewed_rides: DataFrame
) -> DataFrame:
    """Join on ride and slot, salting skewed rides' requests and replicating their acceptances."""
    if skewed_rides.isEmpty():
        return requests.join(acceptances, ["ride_id", SLOT_COLUMN])
    # Pin the partition count: AQE would coalesce based on the small input, not the large output.
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.least(F.coalesce("parts", F.lit(1)), F.lit(num_partitions))
    join_keys = ["ride_id", SLOT_COLUMN, "part"]

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(skewed_rides, "ride_id", "left").withColumn("part", salt)
        return salted.drop("parts").repartition(num_partitions, *join_keys)

    replicated = salt_and_repartition(
        acceptances, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salt_and_repartition(
        requests, F.pmod(F.xxhash64("requested_at"), num_salts)
    ).join(replicated, join_keys)

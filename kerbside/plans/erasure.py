"""Delete the rides of passengers who requested erasure from every layer of the lake."""

import logging
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.nulls import all_not_null, sum_or_zero
from kerbside.functions.rides import normalize_id
from kerbside.operators.skew import HotKeys
from kerbside.plans.archive import count_completed_moves
from kerbside.plans.lake import Lake
from kerbside.plans.refresh import RetryPolicy, refresh, require_success
from kerbside.sources.scratch import checkpoint, stage_to_parquet
from kerbside.sources.tables import ParquetTable, Table, UnsupportedTableError
from kerbside.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

# Much higher than Spark's broadcast threshold, because the alternative is shuffling all of bronze.
BROADCAST_BYTES_KEY = "spark.kerbside.erasureBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 256 * 2**20
_HASH_ENTRY_BYTES = 64


def erase_passengers(
    lake: Lake, passengers_df: DataFrame, retry_policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Delete the rides of passengers with `erasure_requested_at` set, then refresh the lake.

    IDs are matched ignoring case and padding, including in the archive. Returns, per requester,
    the number of rows deleted from bronze and silver and the `rows_left` in any of their files.
    The deletion is idempotent.

    A run only deletes files that it wrote. Rows in versions from earlier runs count towards
    `rows_left` until the directories returned by `list_obsolete_paths` are removed.
    """
    if isinstance(lake.bronze, ParquetTable):
        raise UnsupportedTableError(
            f"{lake.bronze.path} is plain Parquet; rows cannot be deleted"
        )
    requesters_df = passengers_df.filter(all_not_null("erasure_requested_at")).select(
        "passenger_id", normalize_id("passenger_id").alias("person")
    )
    archive_tables = _get_archive_tables(lake)
    event_dfs = [table.read() for table in (lake.bronze, *archive_tables.values())]
    counts_before_df = stage_to_parquet(
        _count_requester_rows(requesters_df, event_dfs, lake.silver.read())
    )
    if not counts_before_df.isEmpty():
        exclude_requesters = partial(
            _exclude_passengers, people=counts_before_df.select("person")
        )
        lake.bronze.rewrite(exclude_requesters)
        for move_id in archive_tables:
            lake.archive.rewrite(move_id, exclude_requesters)
    # Rebuilding silver from the erased bronze needs no shuffle, whereas a second join might.
    require_success(refresh(lake, retry_policy))

    _expire_old_versions(lake)
    event_dfs = [table.read() for table in (lake.bronze, *archive_tables.values())]
    if obsolete_paths := list_obsolete_paths(lake):
        event_dfs.append(
            passengers_df.sparkSession.read.schema("passenger_id string").parquet(
                *obsolete_paths
            )
        )
    counts_after_df = checkpoint(
        _count_requester_rows(requesters_df, event_dfs, lake.silver.read())
    )
    deleted_df = counts_before_df.toDF(
        "person", "bronze_rows_deleted", "silver_rows_deleted"
    )
    remaining_df = counts_after_df.select(
        "person", (F.col("bronze") + F.col("silver")).alias("rows_left")
    )
    report_df = requesters_df.join(deleted_df, "person", "left").join(
        remaining_df, "person", "left"
    )
    return report_df.drop("person").fillna(0)


def list_obsolete_paths(lake: Lake) -> list[str]:
    """List event directories that no current version uses. Only remove them while no job writes."""
    tables = (
        table for table in _get_event_tables(lake) if isinstance(table, VersionedTable)
    )
    return [
        path for table in tables for path in table.unused_paths(older_than=timedelta(0))
    ]


def _get_archive_tables(lake: Lake) -> dict[int, VersionedTable]:
    """Return the archived event tables keyed by move ID, including any uncommitted move."""
    move_ids = range(1, count_completed_moves(lake.bronze) + 2)
    return {
        move_id: table
        for move_id in move_ids
        if (table := lake.archive.events(move_id)).exists()
    }


def _get_event_tables(lake: Lake) -> list[Table]:
    return [lake.bronze, lake.silver, *_get_archive_tables(lake).values()]


def _exclude_passengers(rows: DataFrame, people: DataFrame) -> DataFrame:
    """Anti-join against `people`, using a broadcast if it is small enough and salting otherwise."""
    max_broadcast_bytes = int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    estimated_bytes = people.agg(
        sum_or_zero(F.octet_length("person") + _HASH_ENTRY_BYTES)
    ).first()[0]
    keyed_df = rows.withColumn("person", normalize_id("passenger_id"))
    if estimated_bytes <= max_broadcast_bytes:
        return keyed_df.join(F.broadcast(people), "person", "left_anti").drop("person")
    return (
        HotKeys.of(keyed_df, "person")
        .join(keyed_df, people, "person", "left_anti")
        .drop("person")
    )


def _count_requester_rows(
    requesters_df: DataFrame, event_dfs: list[DataFrame], silver_df: DataFrame
) -> DataFrame:
    """Count the `bronze` and `silver` rows per requester, omitting requesters with no rows."""
    in_bronze = F.col("in_bronze")
    bronze_ids_df = reduce(
        DataFrame.union, (rows.select("passenger_id") for rows in event_dfs)
    )
    bronze_ids_df = bronze_ids_df.withColumn("in_bronze", F.lit(True))
    silver_ids_df = silver_df.select("passenger_id", F.lit(False).alias("in_bronze"))
    return (
        bronze_ids_df.union(silver_ids_df)
        .groupBy(normalize_id("passenger_id").alias("person"))
        .agg(
            F.count_if(in_bronze).alias("bronze"),
            F.count_if(~in_bronze).alias("silver"),
        )
        .join(requesters_df, "person", "left_semi")
    )


def _expire_old_versions(lake: Lake) -> None:
    """Expire this run's superseded versions immediately, as they still contain the erased rows."""
    for table in _get_event_tables(lake):
        if isinstance(table, VersionedTable):
            table.discard_replaced(older_than=timedelta(0))
        else:
            logger.warning("vacuum %s to finish the erasure", table.path)

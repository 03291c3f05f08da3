"""Incremental updates of gold tables that produce the same results as a full rebuild.

Each table stores the sum and count for every average, so history never has to be rescanned.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.summaries import Summary, Sum
from kerbside.plans import gold
from kerbside.plans.bronze import decode
from kerbside.plans.lake import Lake
from kerbside.plans.refresh import refresh, require_success
from kerbside.plans.silver import clean
from kerbside.schemas import POSITION_COLUMNS
from kerbside.sources.scratch import cached
from kerbside.sources.tables import (
    SnapshotTable,
    UnsupportedTableError,
    open_snapshot_table,
)
from kerbside.sources.versioned import (
    SUMMARY_RETENTION,
    Batch,
    VersionedTable,
    distinct_date_partitions,
)


def add_events(lake: Lake, events: DataFrame, batch: Batch) -> None:
    """Append events to bronze in an up-to-date lake and propagate them to silver and gold.

    Falls back to a full refresh for a new lake, or for a partially applied batch, which an
    intervening refresh may already have counted. Do not run concurrently with a refresh.
    """
    tables = [lake.bronze, *lake.derived.values()]
    if not all(isinstance(table, VersionedTable) for table in tables):
        raise UnsupportedTableError(
            "only versioned tables can tell how far an earlier attempt got"
        )
    if all(table.has_applied(batch) for table in tables):
        return
    in_sync = all(table.exists() and not table.has_applied(batch) for table in tables)
    new_bronze_df = lake.bronze.append(
        events, batch, add_columns=POSITION_COLUMNS[0] in events.columns
    )
    if in_sync:
        new_silver_df = lake.silver.append(
            clean(new_bronze_df.drop(*POSITION_COLUMNS)), batch
        )
        for name, table in lake.gold.items():
            summary = gold.TABLES[name]()
            merge_increment(table, summary, summary.mergeable(new_silver_df), batch)
    else:
        require_success(refresh(lake))
    lake.bronze.tidy()
    lake.silver.tidy()


def merge_increment(
    table: SnapshotTable, summary: Summary, increment: DataFrame, batch: Batch
) -> None:
    """Merge partial aggregates of new rows into the summary table, creating it if needed."""
    if table.exists():
        _replace(
            table,
            summary,
            increment,
            batch,
            lambda existing_df: summary.merge(existing_df.unionByName(increment)),
        )
    else:
        table.overwrite(increment, batch)


def _replace(
    table: SnapshotTable,
    summary: Summary,
    increment: DataFrame,
    batch: Batch,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite a summary table with the result of `merge_fn`.

    If the table is partitioned by date, only the affected partitions are rewritten. Otherwise it
    is overwritten in full, since summaries are small.
    """
    existing_df = table.read()
    if not summary.can_merge(existing_df):
        raise UnsupportedTableError(
            f"{table.path} lacks the sums behind its means, which a refresh stores"
        )
    date_column = (
        table.current().by_date_of if isinstance(table, VersionedTable) else None
    )
    if date_column:
        with cached(increment):
            table.rewrite(
                merge_fn, distinct_date_partitions(increment, F.col(date_column)), batch
            )
    else:
        table.overwrite(merge_fn(existing_df), batch)
    table.tidy(SUMMARY_RETENTION)


class IncrementalRevenue:
    """Incrementally updates the silver and hourly revenue tables from messages.

    An hourly table created by this job has a `new_rides` column counting the rides added from
    messages.
    """

    def __init__(
        self, silver: SnapshotTable, hourly_path: str, new_format: str = "versioned"
    ):
        self.silver = silver
        self.hourly = open_snapshot_table(silver.spark, hourly_path, new_format)

    @staticmethod
    def _summary(is_new: bool) -> Summary:
        hourly = gold.hourly_revenue()
        return replace(
            hourly, measures={**hourly.measures, "new_rides": Sum(F.lit(int(is_new)))}
        )

    def start_from(self, bronze: DataFrame) -> None:
        """Bootstrap the silver and hourly tables from history, skipping any that already exist."""
        if not self.silver.exists():
            self.silver.overwrite(clean(bronze.drop(*POSITION_COLUMNS)))
        if not self.hourly.exists():
            self.hourly.overwrite(
                self._summary(is_new=False).mergeable(self.silver.read())
            )

    def apply(self, messages: DataFrame, batch: Batch) -> None:
        """Apply one batch of messages. Idempotent per table, so safe to retry after a crash."""
        tracks_new_rides = "new_rides" in self.hourly.read().columns
        summary = (
            self._summary(is_new=True) if tracks_new_rides else gold.hourly_revenue()
        )
        new_silver_df = self.silver.append(clean(decode(messages)), batch)
        merge_increment(self.hourly, summary, summary.mergeable(new_silver_df), batch)
        self.silver.tidy()

    def read(self) -> DataFrame:
        df = self.hourly.read()
        return df.select(
            [name for name in self._summary(is_new=True).columns if name in df.columns]
        )


def split_by_send_time(messages: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog into equal-width `message_ts` ranges that together cover every message."""
    sent_micros = F.unix_micros("message_ts")
    min_micros, max_micros = messages.agg(
        F.min(sent_micros), F.max(sent_micros)
    ).first()
    if min_micros is None:
        return []
    step = (max_micros - min_micros) // num_batches + 1
    bounds = [
        F.timestamp_micros(F.lit(min_micros + step * i)) for i in range(num_batches + 1)
    ]
    return [
        messages.filter((F.col("message_ts") >= start) & (F.col("message_ts") < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def build_daily_by_date(
    bronze: DataFrame, path: str, new_format: str = "versioned"
) -> SnapshotTable:
    """Build the daily status table, with a `rewritten` flag that `backfill_daily` sets per date."""
    daily_table = open_snapshot_table(bronze.sparkSession, path, new_format)
    if isinstance(daily_table, VersionedTable):
        daily_table.by_date_of = "ride_date"
    daily_df = gold.ride_status_daily().mergeable(clean(bronze))
    daily_table.overwrite(daily_df.withColumn("rewritten", F.lit(False)))
    return daily_table


def backfill_daily(
    daily_table: SnapshotTable, late_events: DataFrame, batch: Batch
) -> None:
    """Merge late-arriving bronze rows into the daily status table.

    If the table is partitioned by date, only the affected partitions are read.
    """
    summary = gold.ride_status_daily()
    increment = summary.mergeable(clean(late_events))

    def apply_increment(existing_df: DataFrame) -> DataFrame:
        if "rewritten" not in existing_df.columns:
            return summary.merge(existing_df.unionByName(increment))
        combined_df = existing_df.unionByName(
            increment.withColumn("rewritten", F.lit(True))
        )
        date_window = Window.partitionBy("ride_date")
        flagged_df = combined_df.withColumn(
            "rewritten", F.max("rewritten").over(date_window)
        )
        summary_with_flag = replace(
            summary, keys={**summary.keys, "rewritten": F.col("rewritten")}
        )
        return summary_with_flag.merge(flagged_df)

    _replace(daily_table, summary, increment, batch, apply_increment)

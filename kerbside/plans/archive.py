"""Archive old bronze events so refreshes read less data while gold still covers all history.

Each move stores its events and their partial aggregates for the three gold tables. A refresh merges
those aggregates without reading the events. A move is committed by the same write that removes its
rows from bronze, which records it in the table version. Until then, a retry simply overwrites it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.nulls import is_false_or_null
from kerbside.functions.times import utc_midnight
from kerbside.plans import gold
from kerbside.plans.maintenance import require_same_rows
from kerbside.plans.silver import clean
from kerbside.sources.tables import Table, UnsupportedTableError
from kerbside.sources.versioned import Batch, VersionedTable

_WRITER_ID = "archive"


def count_completed_moves(bronze: Table) -> int:
    """Return the number of archive moves committed to this table."""
    return (
        bronze.current().batches.get(_WRITER_ID, 0)
        if isinstance(bronze, VersionedTable)
        else 0
    )


@dataclass(frozen=True)
class Archive:
    """Storage for archived events and their partial aggregates.

    `root/events/<move>` can go to cold storage; `root/sums/<gold table>` must remain readable.
    """

    spark: SparkSession
    root: str

    def events(self, move_id: int) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/events/{move_id}")

    def sums(self, name: str, moves: int) -> DataFrame | None:
        """Return a gold table's partial aggregates for moves 1 to `moves`, or None if it is 0."""
        return (
            self._sums(name).read().filter(F.col("move") <= moves).drop("move")
            if moves
            else None
        )

    def take_from(self, bronze: Table, cutoff: date) -> None:
        """Archive events created before the UTC date `cutoff`. Null timestamps stay in bronze."""
        if not isinstance(bronze, VersionedTable):
            raise UnsupportedTableError(
                f"{bronze.path} must be versioned to be archived from"
            )
        move_id = count_completed_moves(bronze) + 1
        is_before_cutoff = F.col("created_at_ts") < utc_midnight(F.lit(cutoff))

        def archive_old_events(df: DataFrame) -> DataFrame:
            self.events(move_id).overwrite(
                df.filter(is_before_cutoff), allow_schema_change=True
            )
            require_same_rows(df.filter(is_before_cutoff), self.events(move_id).read())
            self._sum_up(move_id, self.events(move_id).read())
            return df.filter(is_false_or_null(is_before_cutoff))

        bronze.rewrite(
            archive_old_events,
            bronze.current().dates_before(cutoff),
            Batch(_WRITER_ID, move_id),
        )

    def rewrite(
        self, move_id: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Transform a move's events, updating aggregates first so a retry finds unfinished work."""
        self._sum_up(move_id, transform(self.events(move_id).read()))
        self.events(move_id).rewrite(transform)

    def _sums(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/sums/{name}")

    def _sum_up(self, move_id: int, events_df: DataFrame) -> None:
        for name, summary_factory in gold.TABLES.items():
            table = self._sums(name)
            sums_df = (
                summary_factory()
                .mergeable(clean(events_df))
                .withColumn("move", F.lit(move_id))
            )
            table.create_if_missing(sums_df)
            table.overwrite(
                table.read().filter(F.col("move") != move_id).unionByName(sums_df)
            )

"""The standard layout of all tables under one root location."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.nulls import sum_or_zero
from kerbside.plans import gold
from kerbside.plans.archive import Archive
from kerbside.schemas import BRONZE_SCHEMA
from kerbside.sources.tables import (
    SnapshotTable,
    Table,
    open_snapshot_table,
    open_table,
)

SILVER_TABLE_NAME = "rides_clean"


@dataclass(frozen=True)
class Lake:
    """A lake's bronze, silver and gold tables, archive, and ingestion checkpoint path."""

    bronze: Table
    silver: SnapshotTable
    gold: Mapping[str, SnapshotTable]
    archive: Archive
    checkpoint: str

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        new_format: str = "versioned",
        bronze: Table | None = None,
    ) -> "Lake":
        """Open the lake under `root`. Pass `bronze` if that table is stored elsewhere."""
        return cls(
            bronze=bronze
            or open_table(spark, f"{root}/bronze/rides", new_format, BRONZE_SCHEMA),
            silver=open_snapshot_table(
                spark, f"{root}/silver/{SILVER_TABLE_NAME}", new_format
            ),
            gold={
                name: open_snapshot_table(spark, f"{root}/gold/{name}", new_format)
                for name in gold.TABLES
            },
            archive=Archive(spark, f"{root}/archive"),
            checkpoint=f"{root}/checkpoints/bronze_rides",
        )

    @property
    def derived(self) -> dict[str, SnapshotTable]:
        """The tables that a refresh overwrites, keyed by name."""
        return {SILVER_TABLE_NAME: self.silver, **self.gold}

    def sizes(self) -> DataFrame:
        """Return the current `row_count` and `total_rides` of each derived table."""
        count_dfs = (
            table.read().agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                sum_or_zero(
                    F.lit(1) if name == SILVER_TABLE_NAME else "total_rides"
                ).alias("total_rides"),
            )
            for name, table in self.derived.items()
        )
        return reduce(DataFrame.union, count_dfs)

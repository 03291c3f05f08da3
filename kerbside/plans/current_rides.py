"""Build a table of each ride's latest state and upsert restated rides into it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.nulls import all_not_null
from kerbside.functions.rides import stage
from kerbside.schemas import POSITION_COLUMNS
from kerbside.sources.tables import UpsertTable, open_keyed_table

KEYS = ("ride_id",)
_COMPARED_COLUMNS = ("status", "price", "driver_id")


def latest_per_ride(bronze: DataFrame) -> DataFrame:
    """Return the latest event per ride, breaking ties by later stage, then by greater values."""
    other_cols = bronze.drop("ride_id", "created_at_ts", *_COMPARED_COLUMNS).columns
    sort_cols = [F.col("created_at_ts"), stage(), *_COMPARED_COLUMNS, *other_cols]
    # Spark also applies the rank limit before the shuffle, so each task emits one row per ride.
    rank = F.row_number().over(
        Window.partitionBy("ride_id").orderBy(*map(F.desc, sort_cols))
    )
    events_df = bronze.filter(all_not_null("ride_id"))
    return events_df.withColumn("rank", rank).filter(F.col("rank") == 1).drop("rank")


def build(bronze: DataFrame, path: str, new_format: str = "versioned") -> UpsertTable:
    """Overwrite the table from bronze. `outcome` is `kept` until a merge updates the ride."""
    rides_table = open_keyed_table(bronze.sparkSession, path, KEYS, new_format)
    rides_table.overwrite(
        _get_latest_timestamped_events(bronze).withColumn("outcome", F.lit("kept"))
    )
    return rides_table


def merge(rides_table: UpsertTable, updates_df: DataFrame) -> None:
    """Upsert rides that are new or have a strictly later timestamp. This is idempotent."""
    existing_df = rides_table.read().select(
        "ride_id", F.col("created_at_ts").alias("stored_ts")
    )
    outcome = F.when(F.col("stored_ts").isNull(), "inserted").when(
        F.col("created_at_ts") > F.col("stored_ts"), "updated"
    )
    classified_df = (
        _get_latest_timestamped_events(updates_df)
        .join(existing_df, "ride_id", "left")
        .withColumn("outcome", outcome)
    )
    rides_table.upsert(classified_df.filter(all_not_null("outcome")).drop("stored_ts"))


def _get_latest_timestamped_events(bronze: DataFrame) -> DataFrame:
    return latest_per_ride(
        bronze.drop(*POSITION_COLUMNS).filter(all_not_null("created_at_ts"))
    )

"""Bronze-to-silver transformations: keep events with a valid duration and enrich them for gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.fingerprints import fingerprint
from kerbside.functions.nulls import all_not_null
from kerbside.functions.rides import (
    HIGH_PRICE,
    duration_minutes,
    has_status,
    price_bucket,
)
from kerbside.schemas import BRONZE_SCHEMA, POSITION_COLUMNS
from kerbside.sources.tables import SnapshotTable, Table


def enrich(bronze: DataFrame, high_price: float = HIGH_PRICE) -> DataFrame:
    """Add `ride_duration_minutes` and `price_bucket` to every row."""
    return bronze.withColumns(
        {
            "ride_duration_minutes": duration_minutes(),
            "price_bucket": price_bucket(high_price),
        }
    )


def clean(bronze: DataFrame, high_price: float = HIGH_PRICE) -> DataFrame:
    """Enrich bronze rows and keep those with a positive duration. Does not deduplicate."""
    return enrich(bronze, high_price).filter(F.col("ride_duration_minutes") > 0)


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return exactly the rows that `clean` drops, each with its rejection `reason`."""
    duration = F.col("ride_duration_minutes")
    reason = (
        F.when(F.col("start_time_ts").isNull(), "no_start")
        .when(F.col("end_time_ts").isNull(), "no_end")
        .when(duration == 0, "zero_duration")
        .when(duration < 0, "negative_duration")
    )
    labeled_df = enrich(bronze).drop("price_bucket").withColumn("reason", reason)
    return labeled_df.filter(all_not_null("reason"))


def get_completed_events(bronze: DataFrame) -> DataFrame:
    """Return cleaned events for completed rides, including duplicates. Requires no shuffle."""
    return clean(bronze).filter(has_status("completed"))


def get_distinct_trips(bronze: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the output of `get_completed_events` and return the given columns.

    Only those columns and a row fingerprint are shuffled, rather than the full row.
    """
    fingerprinted_df = get_completed_events(bronze).select(
        *columns, *fingerprint(BRONZE_SCHEMA.names)
    )
    return fingerprinted_df.distinct().select(*columns)


def rebuild(
    bronze: Table, silver: SnapshotTable, rejects: SnapshotTable | None = None
) -> None:
    """Overwrite silver, and optionally a table of rejected rows, from one bronze snapshot."""
    snapshot = bronze.read().drop(*POSITION_COLUMNS)
    silver.overwrite(clean(snapshot))
    if rejects is not None:
        rejects.overwrite(get_rejected_rows(snapshot))

"""Definitions of the three gold tables, shared by full, incremental and streaming jobs.

The tables count events rather than rides, and revenue sums prices across all statuses, including
quotes and cancellations. See `reports.revenue.by_status` for how much was actually earned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.rides import status_flag, status_flag_or_zero
from kerbside.functions.times import utc_date, utc_hour
from kerbside.operators.summaries import Mean, Summary, Sum
from kerbside.sources.tables import SnapshotTable

PREVIEW_ROWS = 20


def _trip_means() -> dict[str, Mean]:
    measure_cols = ("price", "distance_km", "ride_duration_minutes")
    return {f"avg_{name}": Mean(F.col(name)) for name in measure_cols}


def hourly_revenue() -> Summary:
    """Aggregate by hour of `created_at_ts`. Status counts are null if no event has a status."""
    return Summary(
        keys={"event_hour": utc_hour("created_at_ts")},
        measures={
            "total_rides": Sum(F.lit(1)),
            "total_revenue": Sum(F.col("price")),
            "avg_price": Mean(F.col("price")),
            "completed_rides": Sum(status_flag("completed")),
            "requested_rides": Sum(status_flag("requested")),
        },
    )


def driver_stats() -> Summary:
    """Aggregate by driver. The completion rate is computed over all of the driver's events."""
    completed_flag = status_flag_or_zero("completed")
    return Summary(
        keys={"driver_id": F.col("driver_id")},
        measures={
            "total_rides": Sum(F.lit(1)),
            "total_revenue": Sum(F.col("price")),
            **_trip_means(),
            "completed_rides": Sum(completed_flag),
            "completion_rate": Mean(completed_flag),
        },
    )


def ride_status_daily() -> Summary:
    """Aggregate by date of `created_at_ts` and status, keeping unknown statuses unchanged."""
    return Summary(
        keys={"ride_date": utc_date("created_at_ts"), "status": F.col("status")},
        measures={"total_rides": Sum(F.lit(1)), **_trip_means()},
    )


TABLES = {
    "hourly_revenue": hourly_revenue,
    "driver_stats": driver_stats,
    "ride_status_daily": ride_status_daily,
}

_SORT_KEYS = {
    "hourly_revenue": ["event_hour"],
    "ride_status_daily": ["ride_date", "status"],
}


def sort_for_display(name: str, df: DataFrame) -> DataFrame:
    """Sort a time-series table by its keys, nulls first. Stored files do not preserve row order."""
    return df.orderBy(_SORT_KEYS[name]) if name in _SORT_KEYS else df


def rebuild(
    name: str,
    silver_df: DataFrame,
    table: SnapshotTable,
    mergeable: bool = False,
    archived: DataFrame | None = None,
) -> None:
    """Overwrite the named gold table from silver and any `archived` partial aggregates.

    If `mergeable` is set, a new table also stores the sum and count for each mean to support
    incremental updates. An existing table keeps its current schema.
    """
    summary = TABLES[name]()
    gold_df = summary.mergeable(silver_df)
    if archived is not None:
        gold_df = summary.merge(gold_df.unionByName(archived))
    if table.exists():
        mergeable = summary.can_merge(table.read())
    table.overwrite(gold_df if mergeable else gold_df.select(summary.columns))


def rebuild_and_show(
    name: str, silver_df: DataFrame, table: SnapshotTable
) -> DataFrame:
    """Rebuild the table, print a preview, and return its rows. Silver is aggregated only once."""
    rebuild(name, silver_df, table)
    gold_df = sort_for_display(name, table.read().select(TABLES[name]().columns))
    gold_df.show(PREVIEW_ROWS, truncate=False)
    return gold_df

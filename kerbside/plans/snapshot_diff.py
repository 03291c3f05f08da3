"""Compare snapshots of the driver statistics table across refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.sources.tables import SnapshotTable

_COMPARED_COLUMNS = {
    "rides": "total_rides",
    "revenue": "total_revenue",
    "completion_rate": "completion_rate",
}


def changed_drivers(driver_stats: SnapshotTable, before: int, after: int) -> DataFrame:
    """Return drivers whose ride count differs between two versions, with metrics from both."""

    def read_version(version: int, suffix: str) -> DataFrame:
        metrics = (
            F.col(column).alias(f"{name}_{suffix}")
            for name, column in _COMPARED_COLUMNS.items()
        )
        return driver_stats.read(version).select(
            F.col("driver_id").alias(f"id_{suffix}"), *metrics
        )

    change_type = (
        F.when(F.col("rides_before").isNull(), "added")
        .when(F.col("rides_after").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        read_version(before, "before")
        .join(
            read_version(after, "after"),
            F.col("id_before").eqNullSafe(F.col("id_after")),
            "full",
        )
        .filter(~F.col("rides_before").eqNullSafe(F.col("rides_after")))
        .select(
            F.coalesce("id_before", "id_after").alias("driver_id"),
            change_type.alias("change_type"),
            *(
                f"{name}_{suffix}"
                for name in _COMPARED_COLUMNS
                for suffix in ("before", "after")
            ),
        )
    )

"""Business rules for trip events, as expressions over the bronze columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ride statuses in lifecycle order, which also breaks ties between events with the same timestamp.
STATUSES = ("requested", "accepted", "cancelled", "completed")

# Prices strictly above this threshold are "high".
HIGH_PRICE = 30

# Inclusive (min, max) bounds for a typical trip.
TYPICAL_RANGES = {
    "distance_km": (1, 15),
    "price": (5, 40),
    "ride_duration_minutes": (3, 30),
}


def duration_minutes() -> Column:
    """Return the ride duration in minutes, truncating both timestamps to whole seconds first."""
    return (F.unix_seconds("end_time_ts") - F.unix_seconds("start_time_ts")) / 60


def price_bucket(high_price: float = HIGH_PRICE) -> Column:
    """Return `high` if the price is NaN or above the threshold, else `normal` (including null)."""
    return F.when(F.col("price") > high_price, "high").otherwise("normal")


def normalize_id(column: str) -> Column:
    """Trim and lowercase an ID, since some producers send padded or uppercase values."""
    return F.lower(F.trim(column))


def normalize_id_or_null(column: str) -> Column:
    """Apply `normalize_id` and convert blank IDs to null."""
    return F.nullif(normalize_id(column), F.lit(""))


def has_status(*statuses: str) -> Column:
    """Return true if the status exactly matches one of `statuses`; null if the status is null."""
    return F.col("status").isin(*statuses)


def status_flag(status: str) -> Column:
    """Return a 1/0 status flag, preserving nulls so that sums distinguish zero from unknown."""
    return has_status(status).cast("int")


def status_flag_or_zero(status: str) -> Column:
    """Return 1 for the given status and 0 for anything else, including null."""
    return F.col("status").eqNullSafe(status).cast("int")


def stage() -> Column:
    """Return the 1-based index of the status in `STATUSES`, or null for an unknown status."""
    return F.coalesce(
        *(F.when(has_status(status), i) for i, status in enumerate(STATUSES, 1))
    )


def status_from_stage(stage_number: Column) -> Column:
    """Map a stage number back to its status (the inverse of `stage`)."""
    return F.elt(stage_number, *map(F.lit, STATUSES))


def is_in_typical_ranges() -> Column:
    """Return true if a silver row's distance, price and duration are within `TYPICAL_RANGES`."""
    distance_ok, price_ok, duration_ok = (
        F.col(name).between(*bounds) for name, bounds in TYPICAL_RANGES.items()
    )
    return distance_ok & price_ok & duration_ok

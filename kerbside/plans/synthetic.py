"""Synthetic trip events for registered drivers and passengers, used in load tests and demos."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.rides import STATUSES, TYPICAL_RANGES, status_from_stage
from kerbside.functions.times import MICROS, MINUTE, add_seconds, to_local_time
from kerbside.operators.scans import scan_in_ranges, sum_before

# Minimum and maximum minutes between a trip's start and the creation of its event.
STARTED_MINUTES_AGO = (1, 60)
# Number of accounts to generate when no pool of registered accounts is provided.
POOL_SIZES = {"driver_id": 200, "passenger_id": 1_000}


def generate_id_pool(spark: SparkSession, id_column: str) -> DataFrame:
    """Generate a deterministic pool of driver or passenger IDs."""
    key = F.concat_ws("/", F.lit(id_column), "id")
    return spark.range(POOL_SIZES[id_column]).select(
        _deterministic_uuid(key).alias(id_column)
    )


def generate_trip_events(
    drivers: DataFrame,
    passengers: DataFrame,
    start: datetime,
    span: timedelta = timedelta(days=1),
    events_per_passenger: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Generate events with all nine fields for each passenger, created within `span` after `start`.

    Values are sampled uniformly from their typical ranges by hashing the event key, so a given
    seed produces the same events across clusters and retries.
    """
    event_key = F.concat_ws(
        "/", F.lit(f"{seed}/{start.isoformat()}"), "passenger_id", "number"
    )

    def sample_int(salt: str, low: int, high: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "ride_id"), high - low + 1) + low

    def sample_float(name: str) -> Column:
        low, high = TYPICAL_RANGES[name]
        return (sample_int(name, low * 100, high * 100) / 100).alias(name)

    def to_iso_string(timestamp: Column) -> Column:
        return F.replace(
            to_local_time(timestamp).cast("string"), F.lit(" "), F.lit("T")
        )

    ids = drivers.select("driver_id")
    indexed_drivers = scan_in_ranges(
        ids, keys=[], order=["driver_id"], seat=sum_before(F.lit(1))
    )
    offset = sample_int("created", 0, int(span.total_seconds() * MICROS) - 1)
    created_ts = F.timestamp_micros(F.unix_micros(F.lit(start)) + offset)
    start_ts = add_seconds(
        created_ts, -MINUTE * sample_int("started", *STARTED_MINUTES_AGO)
    )
    end_ts = add_seconds(
        start_ts, MINUTE * sample_int("ended", *TYPICAL_RANGES["ride_duration_minutes"])
    )
    return (
        passengers.withColumn(
            "number", F.explode(F.sequence(F.lit(1), F.lit(events_per_passenger)))
        )
        .withColumn("ride_id", _deterministic_uuid(event_key))
        .withColumn("seat", sample_int("driver", 0, max(drivers.count() - 1, 0)))
        .join(indexed_drivers, "seat")
        .select(
            "ride_id",
            "passenger_id",
            "driver_id",
            status_from_stage(sample_int("status", 1, len(STATUSES)).cast("int")).alias(
                "status"
            ),
            sample_float("distance_km"),
            sample_float("price"),
            to_iso_string(start_ts).alias("start_time"),
            to_iso_string(end_ts).alias("end_time"),
            to_iso_string(created_ts).alias("created_at"),
        )
    )


def _deterministic_uuid(key: Column) -> Column:
    return F.regexp_replace(F.md5(key), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")

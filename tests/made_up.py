"""Builders for small test tables. All IDs, rides and corrupted payloads are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.functions.rides import STATUSES
from kerbside.schemas import TIME_FIELDS
from kerbside.sources.inputs import SCHEMAS

MONDAY = datetime(2025, 3, 3)


def at(minutes: float) -> datetime:
    """Return `MONDAY` plus the given minutes as a naive UTC datetime."""
    return MONDAY + timedelta(minutes=minutes)


def make_event(minute: float = 0, minutes: float = 10, **fields) -> dict:
    """Build a valid completed trip event, started and created at `minute` and lasting `minutes`."""
    defaults = {
        "ride_id": "r1",
        "passenger_id": "p1",
        "driver_id": "d1",
        "status": "completed",
        "distance_km": 5.0,
        "price": 20.0,
        "start_time": at(minute).isoformat(),
        "end_time": at(minute + minutes).isoformat(),
        "created_at": at(minute).isoformat(),
    }
    return defaults | fields


def bronze_row(fields: dict) -> dict:
    """Return the event with `*_ts` fields added, parsed in Python independently of Spark."""

    def parse_timestamp(text: str | None) -> datetime | None:
        try:
            parsed = datetime.fromisoformat((text or "").strip())
        except ValueError:
            return None
        return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed

    return fields | {
        f"{name}_ts": parse_timestamp(fields.get(name)) for name in TIME_FIELDS
    }


def make_message(
    payload: dict | bytes | None, offset: int = 0, minute: float = 0, partition: int = 0
):
    """Build a topic message timestamped at the given minute."""
    return {
        "partition_id": partition,
        "message_offset": offset,
        "topic": "ride_events",
        "message_ts": at(minute),
        "timestamp_type": 0,
        "message_value": (
            json.dumps(payload).encode() if isinstance(payload, dict) else payload
        ),
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, treating naive datetimes as UTC."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_bronze_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return make_input_df(spark, "bronze_rides", map(bronze_row, events))


def write_data_dir(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def deliver(landing_dir: Path, messages: Sequence[dict]) -> None:
    """Atomically add one Parquet file of messages to a landing directory."""
    landing_dir.mkdir(exist_ok=True)
    file_name = f"{len(list(landing_dir.iterdir())):04d}.parquet"
    pq.write_table(
        make_arrow_table("ride_messages", messages), landing_dir / f".{file_name}"
    )
    (landing_dir / f".{file_name}").rename(landing_dir / file_name)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate input tables with many ties, boundary values, nulls and duplicates.

    Each event ID column is skewed, with about a third of its rows on one hot key.
    """
    rng = random.Random(seed)

    def generate_events(count: int, special_floats: Sequence[float] = ()) -> list[dict]:
        rows = [_make_edge_case_event(rng, special_floats) for _ in range(count)]
        rows += [
            *rng.sample(rows, count // 10),
            *[make_event(status="accepted")] * 30,
            *[{}] * 5,
        ]
        return rng.sample(rows, len(rows))

    payloads = [*generate_events(500), *_MALFORMED_PAYLOADS]
    offsets = rng.sample(range(2**33, 2**33 + 400_000), len(payloads))
    messages = [
        make_message(
            payload,
            offset,
            _random_sent_minute(rng, payload),
            rng.choice([0, 0, 1, 2, 5]),
        )
        for payload, offset in zip(payloads, offsets)
    ]
    return {
        "bronze_rides": list(
            map(bronze_row, generate_events(900, [math.nan, math.inf, -0.0]))
        ),
        "ride_messages": rng.sample(messages, len(messages)),
        "ride_backfill": [
            *generate_events(80),
            make_event(ride_id="lost", driver_id="newcomer"),
        ],
        "offset_commits": [
            {
                "partition_id": partition,
                "last_offset": rng.choice(offsets),
                "committed_at": at(-n),
            }
            for n, partition in enumerate([0, 0, 0, 1, 1, 2, 9])
        ],
        "driver_pool": [
            {
                "driver_id": f"d{number}",
                "city": rng.choice(["Élmora", "élmora ", " Tarn", "TARN", None]),
                "vehicle_class": rng.choice(["economy", "van", None]),
                "joined_on": rng.choice([date(2024, 5, 1), None]),
            }
            for number in [*range(0, 30, 2), 777]
        ],
        "passenger_pool": [
            {
                "passenger_id": passenger_id,
                "erasure_requested_at": None if n % 3 else at(0),
            }
            for n, passenger_id in enumerate(
                [*(f"p{number}" for number in range(72)), " P3"]
            )
        ],
    }


_MALFORMED_PAYLOADS = (
    None,
    b"",
    b"  ",
    b"{}",
    b"42",
    b"try again later",
    b"\x1f\x8b\xff\x00",
    b'[{"ride_id": "r1"}]',
    b'{"ride_id": "r1", "price": 1',
    b'{"price": 1, "ride_id": "line\nbreak"}',
    b' {"ride_id": 5, "price": "12.5", "Price": 3, "pooled": true}\r\n',
    b'{"ride_id": "r2", "distance_km": {"km": 1, "km": 2}, "route": [[1, 2]], "note": null} tail',
    b'{"ride_id": "r3", "end_time": 1743859747055, "note": 1, "n\\u006fte": "a \\"b\\": c\\\\"}',
)

# Days after `MONDAY`, covering a US DST transition, whole-week intervals and a month boundary.
_DAY_OFFSETS = (0, 0, 1, 6, 7, 14, 21, 22, 29)


def _make_edge_case_event(rng: random.Random, special_floats: Sequence[float]) -> dict:
    def maybe_edge_case(default: object, *edge_cases: object) -> object:
        return rng.choice([None, *edge_cases]) if rng.random() < 0.08 else default

    def random_id(prefix: str, cardinality: int) -> object:
        value = f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"
        return maybe_edge_case(
            value, "", value.upper(), f" {value} ", "same", "～", "\U0001f695"
        )

    def format_timestamp(timestamp: datetime) -> object:
        text = timestamp.isoformat()
        with_utc_offset = f"{(timestamp + timedelta(hours=2)).isoformat()}+02:00"
        variants = (f"{text}Z", with_utc_offset, f" {timestamp} ", text[:10], text[:16])
        return maybe_edge_case(
            text, *variants, "", "n/a", "2025-02-30T10:00:00", "1970-01-01T00:00:00"
        )

    start = at(rng.choice(_DAY_OFFSETS) * 1440 + rng.randrange(-12, 44) * 5)
    start += timedelta(seconds=rng.choice([0, 0, 0, 0, 0.000001, 0.9, 31]))
    duration = timedelta(
        seconds=rng.choice([-60, 0, 0.05, 0.2, 180, 300, 300, 600, 900, 1800])
    )
    created_at = start + timedelta(minutes=rng.choice([-5, 0, 5]))
    return {
        "ride_id": random_id("r", 150),
        "passenger_id": random_id("p", 60),
        "driver_id": random_id("d", 30),
        "status": maybe_edge_case(
            rng.choice([*STATUSES, "completed"]), "Completed", "completed ", "完了"
        ),
        "distance_km": maybe_edge_case(
            rng.randrange(1, 70) / 4, 0.0, -3.0, 1e6, *special_floats
        ),
        "price": maybe_edge_case(
            rng.randrange(2, 90) / 2, 30.0, 0.0, -7.25, 4000.0, *special_floats
        ),
        "start_time": format_timestamp(start),
        "end_time": format_timestamp(
            start + (timedelta(hours=30) if rng.random() < 0.005 else duration)
        ),
        "created_at": format_timestamp(created_at),
    }


def _random_sent_minute(rng: random.Random, payload: dict | bytes | None) -> float:
    created_at = (
        bronze_row(payload)["created_at_ts"] if isinstance(payload, dict) else None
    )
    minute = (
        (created_at - MONDAY) // timedelta(minutes=1)
        if created_at and created_at.year > 1970
        else 0
    )
    return minute + rng.choice([-11, -10, 0, 0, 1, 1, 10, 11])

"""Explicit schemas for all inputs. No job uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_NUMBER = DoubleType()
_INSTANT = TimestampType()


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# The nine fields that producers send in a trip message, in bronze column order.
TRIP_EVENT_SCHEMA = _build_schema(
    ride_id=_TEXT,
    passenger_id=_TEXT,
    driver_id=_TEXT,
    status=_TEXT,
    distance_km=_NUMBER,
    price=_NUMBER,
    start_time=_TEXT,
    end_time=_TEXT,
    created_at=_TEXT,
)

# Bronze keeps each raw string and adds a parsed timestamp column named `<field>_ts`.
TIME_FIELDS = ("start_time", "end_time", "created_at")

BRONZE_SCHEMA = StructType(
    [
        *TRIP_EVENT_SCHEMA.fields,
        *(StructField(f"{name}_ts", _INSTANT) for name in TIME_FIELDS),
    ]
)

MESSAGE_SCHEMA = _build_schema(
    partition_id=LongType(),
    message_offset=LongType(),
    topic=_TEXT,
    message_ts=_INSTANT,
    timestamp_type=IntegerType(),
    message_key=BinaryType(),
    message_value=BinaryType(),
)

OFFSET_COMMIT_SCHEMA = _build_schema(
    partition_id=LongType(), last_offset=LongType(), committed_at=_INSTANT
)

DRIVER_SCHEMA = _build_schema(
    driver_id=_TEXT, city=_TEXT, vehicle_class=_TEXT, joined_on=DateType()
)

PASSENGER_SCHEMA = _build_schema(
    passenger_id=_TEXT, joined_on=DateType(), erasure_requested_at=_INSTANT
)

# The columns that uniquely identify a message.
POSITION_COLUMNS = ("partition_id", "message_offset")

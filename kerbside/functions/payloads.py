"""Parsing and serialization of trip message JSON payloads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kerbside.schemas import TRIP_EVENT_SCHEMA

# JSON keys in the order that producers serialize them.
MESSAGE_KEYS = (
    "ride_id",
    "driver_id",
    "passenger_id",
    "status",
    "distance_km",
    "price",
    "start_time",
    "end_time",
    "created_at",
)

TYPE_MISMATCH_COLUMN = "misfit"
_TYPE_MISMATCH_FIELD = StructField(TYPE_MISMATCH_COLUMN, StringType())
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": TYPE_MISMATCH_COLUMN,
}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_TYPE_BY_FIRST_CHARACTER = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def payload_text() -> Column:
    """Cast the message bytes to UTF-8 text. Unlike `decode`, this never fails on invalid bytes."""
    return F.col("message_value").cast("string")


def parse_event(text: Column, fields: Sequence[str]) -> Column:
    """Parse `fields` and a `TYPE_MISMATCH_COLUMN` flag into a single-struct array for `inline`.

    The flag is true if a field had the wrong type and was set to null. The struct is null if the
    text is not a JSON object; `from_json` alone would keep the fields before a syntax error.
    """
    schema = StructType(
        [*(TRIP_EVENT_SCHEMA[name] for name in fields), _TYPE_MISMATCH_FIELD]
    )

    def validate_event(event: Column) -> Column:
        has_mismatch = event[TYPE_MISMATCH_COLUMN].isNotNull()
        values = (event[name].alias(name) for name in fields)
        is_parseable = event.isNotNull() & (~has_mismatch | is_json_object(text))
        return F.when(
            is_parseable, F.struct(*values, has_mismatch.alias(TYPE_MISMATCH_COLUMN))
        )

    return F.transform(
        F.array(F.from_json(text, schema, _STRICT_JSON_OPTIONS)), validate_event
    )


def is_json_object(text: Column) -> Column:
    """Return true if the text begins with a complete JSON object, regardless of its fields."""
    parsed = F.from_json(text, StructType([_TYPE_MISMATCH_FIELD]), _STRICT_JSON_OPTIONS)
    return parsed.eqNullSafe(
        F.struct(F.lit(None).cast("string").alias(TYPE_MISMATCH_COLUMN))
    )


def encode_event() -> Column:
    """Serialize the nine event columns as a single line of UTF-8 JSON."""
    return F.to_json(F.struct(*MESSAGE_KEYS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def prefix_json_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, with `s`.

    Parsed as strings, "12" and 12 are identical. The prefix lets the first character identify
    the JSON type.
    """
    return F.regexp_replace(text, _JSON_STRING, '"s$1"')


def extract_prefixed_fields(prefixed_json: Column, fields: Sequence[str]) -> Column:
    """Extract a struct of strings from `prefix_json_strings` output. Missing fields are null."""
    parsed = F.from_json(
        prefixed_json,
        ", ".join(f"s{name} string" for name in fields),
        _STRICT_JSON_OPTIONS,
    )
    return parsed.cast(StructType([StructField(name, StringType()) for name in fields]))


def unwrap_singleton_array(text: Column) -> Column:
    """Unwrap a JSON array containing exactly one object. Return any other text unchanged."""
    items = F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS)
    has_single_object = text.rlike(r"\A\s*\[\s*\{") & (F.size(items) == 1)
    return F.when(has_single_object, F.get(items, 0)).otherwise(text)


def field_types(text: Column) -> Column:
    """Return the top-level keys and their JSON types in order, or null for non-object input."""
    entries = F.map_entries(
        F.from_json(
            prefix_json_strings(text), "map<string, string>", _STRICT_JSON_OPTIONS
        )
    )

    def describe_field(entry: Column) -> Column:
        json_type = F.when(entry["value"].isNull(), "null")
        for first_char, type_name in _TYPE_BY_FIRST_CHARACTER.items():
            json_type = json_type.when(entry["value"].startswith(first_char), type_name)
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field_name"),
            json_type.otherwise("number").alias("json_type"),
        )

    return F.transform(entries, describe_field)

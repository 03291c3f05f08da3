"""Repair quarantined messages with unambiguous format errors and replay them into bronze.

Four cases are handled: an event wrapped in an array, a price sent as an object with an `amount`,
a price or distance sent as a quoted number (distance may have a " km" suffix), and a timestamp
sent as 13-digit epoch milliseconds. A message is replayed only if it is valid after repair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.nulls import all_not_null
from kerbside.functions.payloads import (
    TYPE_MISMATCH_COLUMN,
    prefix_json_strings,
    extract_prefixed_fields,
    parse_event,
    payload_text,
    unwrap_singleton_array,
)
from kerbside.functions.times import to_local_time
from kerbside.plans.bronze import is_malformed, with_timestamps
from kerbside.schemas import (
    BRONZE_SCHEMA,
    POSITION_COLUMNS,
    TIME_FIELDS,
    TRIP_EVENT_SCHEMA,
)
from kerbside.sources.tables import SnapshotTable, UnsupportedTableError
from kerbside.sources.versioned import Batch, VersionedTable

_NUMERIC_FIELDS = ("price", "distance_km")
_REPLAYING_MARKER = "replaying"


def repair(messages: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return each message's `keep_columns`, repaired bronze columns and `sound` validity flag."""
    payload, raw_fields = F.col("text"), F.col("sent")
    # Use explode so that Spark does not re-evaluate the unwrapping at every use of the payload.
    payloads_df = messages.select(
        *keep_columns,
        F.explode(F.array(unwrap_singleton_array(payload_text()))).alias("text"),
    )
    parsed_df = payloads_df.select(
        *keep_columns,
        F.inline(parse_event(payload, TRIP_EVENT_SCHEMA.names)),
        extract_prefixed_fields(
            prefix_json_strings(payload), [*_NUMERIC_FIELDS, *TIME_FIELDS]
        ).alias("sent"),
    )
    raw_price = raw_fields["price"]
    amount = F.when(
        raw_price.startswith("{"),
        extract_prefixed_fields(raw_price, ["amount"])["amount"],
    )
    repaired_df = parsed_df.withColumns(
        {
            "price": F.coalesce(
                "price", amount.try_cast("double"), _parse_quoted_number(raw_price)
            ),
            "distance_km": F.coalesce(
                "distance_km",
                _parse_quoted_number(raw_fields["distance_km"], unit=" km"),
            ),
            **{
                name: F.coalesce(_epoch_millis_to_iso(raw_fields[name]), name)
                for name in TIME_FIELDS
            },
        }
    )
    error_conditions = [
        F.col(TYPE_MISMATCH_COLUMN).isNull(),
        *(
            raw_fields[name].isNotNull() & ~all_not_null(name)
            for name in _NUMERIC_FIELDS
        ),
        *map(is_malformed, TIME_FIELDS),
    ]
    is_valid = ~F.greatest(*error_conditions)
    return with_timestamps(repaired_df).select(
        *keep_columns, *BRONZE_SCHEMA.names, is_valid.alias("sound")
    )


def replay(quarantine: SnapshotTable, bronze: SnapshotTable) -> None:
    """Move every repairable message to bronze, with its partition and offset, exactly once.

    Messages are marked in quarantine, appended to bronze, then deleted from quarantine. All three
    writes share a replay ID, so the next run resumes an interrupted replay. Messages that arrive
    in the meantime are deferred to the following replay.
    """
    if not isinstance(quarantine, VersionedTable):
        raise UnsupportedTableError(
            f"{quarantine.path} must be versioned to be replayed from"
        )
    replay_id = quarantine.current().batches.get("replay-done", 0) + 1
    is_replaying = F.col("reason") == _REPLAYING_MARKER

    def mark_repairable(df: DataFrame) -> DataFrame:
        reason = F.when(F.col("sound"), _REPLAYING_MARKER).otherwise(F.col("reason"))
        return repair(df, df.columns).withColumn("reason", reason).select(df.columns)

    quarantine.rewrite(mark_repairable, batch=Batch("replay-begun", replay_id))
    events = repair(quarantine.read().filter(is_replaying), POSITION_COLUMNS).drop(
        "sound"
    )
    bronze.append(
        events, Batch(f"replay of {quarantine.path}", replay_id), add_columns=True
    )
    quarantine.rewrite(
        lambda df: df.filter(~is_replaying), batch=Batch("replay-done", replay_id)
    )


def _parse_quoted_number(value: Column, unit: str = "") -> Column:
    pattern = rf"\As(-?[0-9]+(?:\.[0-9]+)?)(?:{unit})?\z"
    return F.regexp_extract(value, pattern, 1).try_cast("double")


def _epoch_millis_to_iso(value: Column) -> Column:
    timestamp = F.timestamp_millis(
        F.when(value.rlike(r"\A[1-9][0-9]{12}\z"), value).try_cast("long")
    )
    return F.concat(
        F.translate(to_local_time(timestamp).cast("string"), " ", "T"), F.lit("Z")
    )

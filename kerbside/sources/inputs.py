"""Readers for the six input tables used by the built-in queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas
from kerbside.sources.tables import ParquetTable, Table, open_table, stream_from
from kerbside.sources.topics import FolderTopic

# Either a directory of Parquet tables named `<table>.parquet`, or a mapping from table name
# to the path of a table in any supported format.
Inputs = str | Mapping[str, str]

SCHEMAS = {
    "ride_messages": schemas.MESSAGE_SCHEMA,
    "bronze_rides": schemas.BRONZE_SCHEMA,
    "ride_backfill": schemas.TRIP_EVENT_SCHEMA,
    "offset_commits": schemas.OFFSET_COMMIT_SCHEMA,
    "driver_pool": schemas.DRIVER_SCHEMA,
    "passenger_pool": schemas.PASSENGER_SCHEMA,
}

# Cap the micro-batch size so that a large backlog is committed incrementally.
BACKLOG_BATCH_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}


def input_table(
    spark: SparkSession, inputs: Inputs, name: str, spread: bool = False
) -> Table:
    """Open the named input table. See `ParquetTable` for `spread`."""
    if isinstance(inputs, Mapping):
        return open_table(spark, input_location(inputs, name), "parquet", SCHEMAS[name])
    return ParquetTable(spark, input_location(inputs, name), SCHEMAS[name], spread)


def read_input(
    spark: SparkSession, inputs: Inputs, name: str, spread: bool = False
) -> DataFrame:
    """Read the named input table as a batch DataFrame."""
    return input_table(spark, inputs, name, spread).read()


def stream_input(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Stream the named input table from the beginning."""
    return stream_from(
        input_table(spark, inputs, name, spread=True), BACKLOG_BATCH_OPTIONS
    )


def input_topic(inputs: Inputs) -> FolderTopic:
    """Return the `ride_messages` input as a file-backed topic."""
    return FolderTopic(
        input_location(inputs, "ride_messages"), options=BACKLOG_BATCH_OPTIONS
    )


def input_location(inputs: Inputs, name: str) -> str:
    """Resolve the path of the named input table."""
    if not isinstance(inputs, Mapping):
        return f"{inputs}/{name}.parquet"
    if name not in inputs:
        raise ValueError(f"the location of {name} is needed, but was not given")
    return inputs[name]

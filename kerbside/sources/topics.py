"""Trip message topics backed by Kafka or by Parquet files in a landing directory."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.nulls import is_false_or_null
from kerbside.schemas import MESSAGE_SCHEMA
from kerbside.sources.files import PARQUET_OPTIONS
from kerbside.sources.scratch import stage_to_parquet
from kerbside.sources.tables import ParquetTable

DEFAULT_TOPIC = "ride_events"

# Maps each message column to its name in Spark's Kafka connector.
_KAFKA_COLUMNS = {
    "partition_id": "partition",
    "message_offset": "offset",
    "topic": "topic",
    "message_ts": "timestamp",
    "timestamp_type": "timestampType",
    "message_key": "key",
    "message_value": "value",
}
_EARLIEST_OFFSET = -2


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match `MESSAGE_SCHEMA`."""
    return records.select(
        *(
            F.col(_KAFKA_COLUMNS[f.name]).cast(f.dataType).alias(f.name)
            for f in MESSAGE_SCHEMA.fields
        )
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `options` are passed to the connector, which must be on the classpath."""

    servers: str
    name: str = DEFAULT_TOPIC
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(
        self, committed_offsets: DataFrame | None = None
    ) -> dict[str, str]:
        """Build options to start at earliest, or after committed offsets if `partitions` is set."""
        starting_offsets = "earliest"
        if committed_offsets is not None and self.partitions:
            is_valid_partition = F.col("partition_id").between(0, self.partitions - 1)
            last_offsets = dict(committed_offsets.filter(is_valid_partition).collect())
            next_offsets = {
                partition: (
                    last_offsets[partition] + 1
                    if partition in last_offsets
                    else _EARLIEST_OFFSET
                )
                for partition in range(self.partitions)
            }
            starting_offsets = json.dumps({self.name: next_offsets})
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            **self.options,
        }

    def read_stream(
        self, spark: SparkSession, committed_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Stream the messages. Those at or below `committed_offsets` may be skipped."""
        return from_kafka_records(
            spark.readStream.load(
                format="kafka", **self.reader_options(committed_offsets)
            )
        )

    def send(self, messages: DataFrame) -> None:
        """Publish the `message_key` and `message_value` of each row."""
        records = messages.select("message_key", "message_value").toDF("key", "value")
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records.write.save(format="kafka", **options)


@dataclass(frozen=True)
class FolderTopic:
    """A landing directory of Parquet message files. `options` are passed to the stream reader."""

    path: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the directory."""
        return ParquetTable(spark, self.path, MESSAGE_SCHEMA, spread=True).read()

    def read_stream(
        self, spark: SparkSession, committed_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Stream all messages. File sources cannot seek, so `committed_offsets` is ignored."""
        return ParquetTable(spark, self.path, MESSAGE_SCHEMA, spread=True).read_stream(
            self.options
        )

    def send(self, messages: DataFrame) -> None:
        """Append the messages. There is no broker to assign them a partition or offset."""
        messages.select(
            F.lit(self.name).alias("topic"),
            F.current_timestamp().alias("message_ts"),
            F.lit(0).alias("timestamp_type"),
            "message_key",
            "message_value",
        ).write.options(**PARQUET_OPTIONS).parquet(self.path, mode="append")


Topic = KafkaTopic | FolderTopic


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the highest committed offset for each partition.

    Offsets are compared because commit timestamps can be tied or unreliable. The result is staged
    to Parquet so that Spark knows its size and broadcasts it in joins, avoiding a shuffle.
    """
    max_offset = F.max("last_offset").alias("committed_offset")
    return stage_to_parquet(commits.groupBy("partition_id").agg(max_offset))


def is_unread() -> Column:
    """Return a predicate for unconsumed messages after a left join to `get_committed_offsets`."""
    return is_false_or_null(F.col("message_offset") <= F.col("committed_offset"))

"""Tests for table storage, topics and the shared scratch folder."""

import json
import random
from datetime import date, timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbside.plans import maintenance
from kerbside.schemas import MESSAGE_SCHEMA
from kerbside.sources import scratch, topics, versioned
from kerbside.sources.inputs import read_input
from kerbside.sources.keyed import KeyedTable
from kerbside.sources.tables import (
    DeltaTable,
    ParquetTable,
    open_snapshot_table,
    open_table,
    stream_from,
)
from kerbside.sources.versioned import (
    NULL_DATE_PARTITION,
    Batch,
    ConcurrentWriteError,
    SchemaChangeError,
    VersionedTable,
)
from tests.comparison import assert_same_rows, to_tuples
from tests.made_up import (
    make_bronze_df,
    make_event,
    make_input_df,
    make_message,
    make_df,
)


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "table"))


def _ids(table: VersionedTable, version: int | None = None) -> list[int]:
    return sorted(row[0] for row in to_tuples(table.read(version)))


def test_overwrite_replaces_all_rows_and_keeps_earlier_versions_readable(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    for start in range(5):
        table.overwrite(spark.range(start, start + 2))
    reopened = open_table(spark, table.path)
    assert (_ids(reopened), _ids(reopened, version=1)) == ([4, 5], [0, 1])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(spark.range(2))
    id_or_error = F.when(F.col("id") == 99, F.raise_error("made up")).otherwise(
        F.col("id")
    )
    with pytest.raises(PySparkException, match="made up"):
        table.overwrite(spark.range(100).select(id_or_error.alias("id")))
    assert _ids(table) == [0, 1]


def test_schema_change_raises_with_column_names_unless_allowed(spark, table):
    table.overwrite(spark.range(1))
    new_schema_df = spark.range(1).select(
        F.col("id").cast("string"), F.lit(1).alias("extra")
    )
    with pytest.raises(
        SchemaChangeError, match=r"id \(stored: bigint, offered: string\), extra"
    ):
        table.overwrite(new_schema_df)
    assert _ids(table) == [0]
    table.overwrite(new_schema_df, allow_schema_change=True)
    assert to_tuples(table.read()) == [("0", 1)]


def test_append_is_idempotent_per_writer_and_batch_id(spark, table):
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 0),
        Batch("a", 1),
        Batch("b", 0),
    ):
        VersionedTable(spark, table.path).append(spark.range(1), batch)
    assert _ids(table) == [0, 0, 0]


def test_rewrite_preserves_concurrent_append_but_fails_on_concurrent_overwrite(
    spark, table
):
    other_writer = VersionedTable(spark, table.path)
    table.overwrite(spark.range(2))

    def make_transform(concurrent_write):
        def transform(df):
            concurrent_write(spark.range(7, 8))
            return df.filter("id > 0")

        return transform

    table.rewrite(make_transform(other_writer.append))
    assert _ids(table) == [1, 7]
    with pytest.raises(ConcurrentWriteError):
        table.rewrite(make_transform(other_writer.overwrite))
    assert _ids(table) == [7]


def test_run_deletes_only_its_own_replaced_files(spark, table, new_run):
    table.overwrite(spark.range(1))
    new_run()
    for row_count in (2, 3):
        VersionedTable(spark, table.path).overwrite(spark.range(row_count))
    table.discard_replaced()
    assert (len(table.unused_paths()), len(table.unused_paths(keep_versions=2))) == (
        2,
        1,
    )
    table.discard_replaced(older_than=timedelta(0))
    assert len(table.unused_paths(older_than=timedelta(0))) == 1
    assert (_ids(table, version=1), _ids(table)) == ([0], [0, 1, 2])


def test_append_allows_missing_columns_but_schema_evolution_is_opt_in(spark, table):
    extra_column_df = spark.range(1, 2).withColumn("extra", F.lit(7))
    table.append(spark.range(1))
    with pytest.raises(SchemaChangeError):
        table.append(extra_column_df)
    table.append(extra_column_df, add_columns=True)
    table.append(spark.range(2, 3))
    assert_same_rows(table.read(), [(0, None), (1, 7), (2, None)])


def test_streaming_cleanup_does_not_break_concurrent_rewrite(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 1)

    def transform(df):
        table.append(spark.range(7, 8))
        table.tidy()
        return df.filter("id > 0")

    for _ in range(2):
        table.append(spark.range(2))
    VersionedTable(spark, table.path).rewrite(transform)
    assert _ids(table) == [1, 1, 7]


def test_compaction_merges_small_folders_and_skips_large_ones(spark, table):
    table.append(spark.range(50_000))
    (large_folder,) = table.current().folders
    for _ in range(4):
        table.append(spark.range(1))
    table.compact(max_folders=3)
    assert table.current().folders[:-1] == [large_folder]
    assert sum(large_folder not in file for file in table.read().inputFiles()) == 1
    assert table.read().count() == 50_004


def test_bronze_compaction_by_date_is_incremental(spark, table):
    events = [make_event(0), make_event(0), make_event(5), make_event(1440), {}, {}]
    table.append(make_bronze_df(spark, events).repartition(4))
    maintenance.compact_by_date(VersionedTable(spark, table.path))
    initial_files = set(table.read().inputFiles())
    assert len(initial_files) == 3
    partition_df = table.read(dates=["2025-03-03"])
    assert (partition_df.count(), len(partition_df.inputFiles())) == (3, 1)

    table.append(make_bronze_df(spark, [make_event(2880), {}]))
    assert table.read(dates=[NULL_DATE_PARTITION]).count() == 3
    maintenance.compact_by_date(VersionedTable(spark, table.path))
    assert initial_files < set(table.read().inputFiles())
    assert_same_rows(
        table.read(), to_tuples(make_bronze_df(spark, [*events, make_event(2880), {}]))
    )


def test_compaction_does_not_commit_on_data_mismatch(spark, table, monkeypatch):
    table.append(make_bronze_df(spark, [make_event(0), make_event(5)]))
    original_write = table._write
    price_override = {"price": F.lit(1.0)}
    monkeypatch.setattr(
        table,
        "_write",
        lambda df, dated: original_write(df.withColumns(price_override)),
    )
    with pytest.raises(maintenance.CompactionError):
        maintenance.compact_by_date(table)
    assert table.current().number == 1
    assert len(table.unused_paths(older_than=timedelta(0))) == 1
    assert table.unused_paths() == []


def test_unused_paths_immediately_lists_only_replaced_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), by_date_of="created_at_ts")
    table.overwrite(make_bronze_df(spark, [make_event(0), make_event(1440)]))
    replaced_partition, _ = table.current().folders
    table.rewrite(lambda df: df, dates=["2025-03-03"])
    assert table.unused_paths(older_than=timedelta(0)) == [
        f"{table.path}/{replaced_partition}"
    ]
    assert table.unused_paths() == [f"{table.path}/{replaced_partition}"]


def test_out_of_range_dates_share_one_partition(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), by_date_of="created_at_ts")
    out_of_range_events = [
        make_event(created_at=f"{year}-01-01") for year in (*range(1900, 2000), 2900)
    ]
    table.overwrite(make_bronze_df(spark, [make_event(), {}, *out_of_range_events]))
    assert len(table.current().folders) == 3
    assert [
        table.read(dates=[partition]).count()
        for partition in (NULL_DATE_PARTITION, "1970-01-01")
    ] == [1, 1]


@pytest.mark.parametrize("settled_rows", [0, 20_000])
def test_keyed_table_upserts_and_deletes_match_dict_semantics(
    spark, tmp_path, settled_rows
):
    rng = random.Random(3)
    days = [date(2025, 3, 3), None]
    keys = [(day, name) for day in days for name in ("a", "b", "c", None)]
    table = KeyedTable(spark, str(tmp_path), ["day", "name"])

    def to_df(entries: dict):
        rows = [(*key, value) for key, value in entries.items()]
        return make_df(spark, "day date, name string, value double", rows)

    # For a large table, compaction merges the change files without rewriting the base data.
    names = ["a", "b", *map(str, range(settled_rows))]
    expected = {(days[0], name): rng.random() for name in names}
    table.upsert(to_df(expected))
    for step in range(1, 7):
        deletes = dict.fromkeys(rng.sample(keys, 3))
        upserts = {key: rng.random() for key in rng.sample(keys, 3)}
        table.upsert(to_df(upserts), delete=to_df(deletes))
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        if step % 2 == 0:
            table.compact(max_folders=2)
            actual = to_tuples(open_table(spark, table.path).read())
            assert_same_rows(actual, [(*key, value) for key, value in expected.items()])
    assert len(table.current().folders) <= 3


def test_open_table_detects_existing_format(spark, tmp_path, table):
    parquet_path = tmp_path / "plain"
    delta_path = tmp_path / "delta"
    spark.range(1).write.parquet(str(parquet_path))
    (delta_path / "_delta_log").mkdir(parents=True)
    table.overwrite(spark.range(1))
    table_types = [
        type(open_table(spark, str(path), "delta"))
        for path in (parquet_path, delta_path, table.path)
    ]
    assert table_types == [ParquetTable, DeltaTable, VersionedTable]
    with pytest.raises(ValueError, match="cannot be replaced safely"):
        open_snapshot_table(spark, str(parquet_path))
    with pytest.raises(ValueError, match="only Parquet or Delta"):
        stream_from(table)


def test_read_input_accepts_per_table_paths_in_any_format(spark, table):
    table.overwrite(make_bronze_df(spark, [make_event()]))
    assert read_input(spark, {"bronze_rides": table.path}, "bronze_rides").count() == 1
    with pytest.raises(ValueError, match="driver_pool"):
        read_input(spark, {"bronze_rides": table.path}, "driver_pool")


def test_kafka_reader_starts_at_earliest_or_after_committed_offsets(spark):
    topic = topics.KafkaTopic("broker.example:9092", partitions=3)
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "ride_events",
        "startingOffsets": "earliest",
    }
    commits = [(0, 41), (0, 7), (2, 2**33), (9, 5)]
    commits_df = make_df(spark, "partition_id long, last_offset long", commits)
    starting_offsets = json.loads(
        topic.reader_options(topics.get_committed_offsets(commits_df))[
            "startingOffsets"
        ]
    )
    assert starting_offsets == {"ride_events": {"0": 42, "1": -2, "2": 2**33 + 1}}


def test_kafka_records_are_converted_to_message_schema(spark):
    messages_df = make_input_df(
        spark, "ride_messages", [make_message(make_event(), offset=7, partition=2)]
    )
    kafka_columns = (
        "partition",
        "offset",
        "topic",
        "timestamp",
        "timestampType",
        "key",
        "value",
    )
    kafka_df = messages_df.toDF(*kafka_columns).withColumn(
        "partition", F.col("partition").cast("int")
    )
    converted_df = topics.from_kafka_records(kafka_df.select(sorted(kafka_columns)))
    assert converted_df.schema == MESSAGE_SCHEMA
    assert to_tuples(converted_df) == to_tuples(messages_df)


def _mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get = {"spark.checkpoint.dir": checkpoint_dir}.get
    return session


def test_scratch_path_uses_cluster_checkpoint_dir():
    session = _mock_cluster_session("hdfs:///work")
    assert scratch.new_scratch_path(session, "any").startswith("hdfs:///work/")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///work")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(_mock_cluster_session(None))

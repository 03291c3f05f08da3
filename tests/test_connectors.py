"""Tests for the calls that jobs make to mocked Delta and Kafka connectors."""

from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter, SparkSession

from kerbside import session
from kerbside.plans.bronze import encode
from kerbside.sources.tables import open_keyed_table, open_table
from kerbside.sources.topics import FolderTopic, KafkaTopic
from kerbside.sources.versioned import Batch
from kerbside.streaming.ingest import ingest
from kerbside.streaming.runs import StreamRun
from tests.comparison import assert_same_rows, to_dicts
from tests.made_up import make_bronze_df, deliver, make_event, make_message, make_df


@pytest.fixture
def saved(monkeypatch) -> list[dict]:
    calls = []

    def record_save(writer, path=None, format=None, mode=None, **options):
        calls.append(
            {"target": (path, format, mode), "rows": to_dicts(writer._df), **options}
        )

    monkeypatch.setattr(DataFrameWriter, "save", record_save)
    return calls


def test_session_configures_connector_packages(monkeypatch):
    monkeypatch.setattr(session, "SparkSession", mock_session := Mock())
    session.build_session("any", packages=["kafka", "delta", "org.example:other:1.0"])
    settings = mock_session.builder.appName.return_value.config.call_args.kwargs["map"]
    assert settings["spark.jars.packages"].split(",") == [
        *session.CONNECTORS.values(),
        "org.example:other:1.0",
    ]
    assert "Delta" in settings["spark.sql.extensions"]


def test_ingest_appends_to_delta_with_idempotent_write_options(spark, tmp_path, saved):
    path = str(tmp_path / "bronze")
    run = StreamRun(str(tmp_path / "checkpoint"), until_caught_up=True)
    deliver(tmp_path / "topic", [make_message(make_event())])
    query = ingest(
        FolderTopic(str(tmp_path / "topic")).read_stream(spark),
        open_table(spark, path, "delta"),
        run,
    )
    query.awaitTermination()
    create_call, append_call = saved
    assert (create_call["target"], create_call["rows"]) == (
        (path, "delta", "ignore"),
        [],
    )
    assert (append_call["target"], len(append_call["rows"])) == (
        (path, "delta", "append"),
        1,
    )
    assert (append_call["txnAppId"], append_call["txnVersion"]) == (str(query.id), "0")


def test_delta_table_supports_overwrite_and_time_travel(
    spark, tmp_path, saved, monkeypatch
):
    monkeypatch.setattr(
        DataFrameReader, "load", mock_load := Mock(return_value=spark.range(3))
    )
    table = open_table(spark, str(tmp_path), "delta")
    table.rewrite(lambda df: df.filter("id = 2"))
    assert saved == [
        {
            "target": (table.path, "delta", "overwrite"),
            "rows": [{"id": 2}],
            "overwriteSchema": False,
        }
    ]
    table.read(version=4)
    mock_load.assert_called_with(table.path, "delta", versionAsOf=4)


def test_delta_upsert_issues_single_merge(spark, tmp_path, saved, monkeypatch):
    monkeypatch.setattr(SparkSession, "sql", mock_sql := Mock())
    upserts_df, deletes_df = (
        make_df(spark, "id string, n int", rows)
        for rows in ([("a", 1)], [("a", 0), (None, 0)])
    )
    open_keyed_table(spark, str(tmp_path), ["id"], "delta").upsert(
        upserts_df, Batch("job", 3), delete=deletes_df
    )
    (statement,), changes_df = (
        mock_sql.call_args.args,
        mock_sql.call_args.kwargs["changes"],
    )
    parser = spark._jsparkSession.sessionState().sqlParser()
    assert (
        parser.parsePlan(statement.format(changes="changes")).nodeName()
        == "MergeIntoTable"
    )
    assert "stored.id <=> new.id" in statement
    assert_same_rows(changes_df, [("a", 1, True), (None, None, None)])


def test_events_are_sent_to_kafka_as_key_and_value(spark, saved):
    KafkaTopic("broker.example:9092").send(
        encode(make_bronze_df(spark, [make_event()]))
    )
    (call,) = saved
    assert call["target"] == (None, "kafka", None)
    assert (call["kafka.bootstrap.servers"], call["topic"]) == (
        "broker.example:9092",
        "ride_events",
    )
    assert [(row["key"], row["value"][:16]) for row in call["rows"]] == [
        (None, b'{"ride_id":"r1",')
    ]

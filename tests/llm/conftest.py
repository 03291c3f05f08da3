"""Spark settings and sample corpus fixtures for the corpus operator tests."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from kerbside.llm.batches import BATCH_SCALE_KEY
from kerbside.operators.skew import HOT_KEY_THRESHOLD_KEY
from kerbside.session import session_settings


@pytest.fixture
def in_small_portions(spark) -> Iterator[None]:
    """Force large-data code paths: many blocks, buckets, tiles, passes and salts; no auto-broadcast."""
    settings = {
        BATCH_SCALE_KEY: "0.002",
        HOT_KEY_THRESHOLD_KEY: "25",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()

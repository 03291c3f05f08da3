"""End-to-end pipeline entry points, from raw messages through bronze and silver to gold."""

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.plans.lake import Lake
from kerbside.plans.refresh import (
    REFRESH_INTERVAL,
    TaskResult,
    RetryPolicy,
    refresh,
    refresh_periodically,
)
from kerbside.streaming.ingest import ingest
from kerbside.streaming.runs import StreamRun


def catch_up(
    messages_df: DataFrame, lake: Lake, retry_policy: RetryPolicy = RetryPolicy()
) -> list[TaskResult]:
    """Ingest the messages that arrived since the last call, then refresh silver and gold."""
    run = StreamRun(lake.checkpoint, until_caught_up=True)
    ingest(messages_df, lake.bronze, run).awaitTermination()
    return refresh(lake, retry_policy)


def archive_before(
    lake: Lake, cutoff: date, retry_policy: RetryPolicy = RetryPolicy()
) -> list[TaskResult]:
    """Archive the events created before `cutoff`, then refresh silver and gold."""
    lake.archive.take_from(lake.bronze, cutoff)
    return refresh(lake, retry_policy)


def refresh_while_streaming(
    query: StreamingQuery,
    lake: Lake,
    interval: timedelta = REFRESH_INTERVAL,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> Iterator[list[TaskResult]]:
    """Refresh periodically while the ingest query runs. Each refresh sees only complete batches.

    When the query stops, a final refresh picks up its last batches. If the query failed, its
    exception is then raised so that gold does not silently go stale.
    """
    for results in refresh_periodically(lake, interval, retry_policy):
        yield results
        if not query.isActive:
            break
    yield refresh(lake, retry_policy)
    query.awaitTermination()

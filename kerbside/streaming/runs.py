"""Shared checkpoint, trigger and exactly-once write handling for streaming jobs."""

import logging
import time
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.session import session_settings
from kerbside.sources.scratch import cached
from kerbside.sources.tables import ParquetTable, SnapshotTable, Table
from kerbside.sources.versioned import SUMMARY_RETENTION, Batch

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, Batch], object]

# Every state store partition writes a file per batch, so use few partitions for state with few keys.
_STATE_PARTITION_CONF = {"spark.sql.shuffle.partitions": "8"}
# Handlers run ordinary batch queries, so AQE can scale task and file counts to the batch size.
_ADAPTIVE_BATCH_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a query that runs until stopped or caught up."""

    checkpoint: str
    until_caught_up: bool = False
    interval: timedelta = timedelta(0)

    def append(
        self, stream_df: DataFrame, table: Table, add_columns: bool = False
    ) -> StreamingQuery:
        """Append every row of the stream to the table exactly once."""
        if isinstance(table, ParquetTable):
            return self._start(table.stream_writer(stream_df, self.checkpoint))

        def append_batch(batch_df: DataFrame, batch: Batch) -> None:
            table.append(batch_df, batch, add_columns)
            table.tidy()

        table.create_if_missing(stream_df)
        return self.each_batch(stream_df, append_batch)

    def each_batch(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call `handler` on each micro-batch with an identifier that is stable across replays.

        The identifier includes the query ID, which is stored in the checkpoint. Batch IDs alone
        are not unique, because they restart from 0 with a new checkpoint.
        """
        query_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            with session_settings(batch_df.sparkSession, _ADAPTIVE_BATCH_CONF):
                handler(batch_df, Batch(query_id.result(), batch_id))
            logger.info("batch %d took %.1f s", batch_id, time.monotonic() - start_time)

        query = self._start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )
        query_id.set_result(str(query.id))
        return query

    def mirror(self, aggregated_df: DataFrame, table: SnapshotTable) -> StreamingQuery:
        """Overwrite the table with a low-cardinality streaming aggregation after each micro-batch."""

        def overwrite_table(batch_df: DataFrame, batch: Batch) -> None:
            # Cache eagerly: state is saved only as rows are read, and the table skips replayed batches.
            with cached(batch_df.hint("rebalance"), eager=True) as cached_df:
                table.overwrite(cached_df, batch)
            table.tidy(SUMMARY_RETENTION)

        with session_settings(aggregated_df.sparkSession, _STATE_PARTITION_CONF):
            return self.each_batch(aggregated_df, overwrite_table, "complete")

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.until_caught_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.interval.total_seconds():f} seconds"
            )
        return writer.start(checkpointLocation=self.checkpoint)

"""Full refresh: rebuild silver from bronze, then the three gold tables in parallel."""

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta

from pyspark import inheritable_thread_target

from kerbside.plans import gold, silver
from kerbside.plans.archive import count_completed_moves
from kerbside.plans.lake import SILVER_TABLE_NAME, Lake
from kerbside.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

REFRESH_INTERVAL = timedelta(minutes=1)

# Number of silver and gold snapshots a run retains for readers still using an older version.
KEEP_SNAPSHOTS_KEY = "spark.kerbside.keepSnapshots"
_DEFAULT_KEEP_SNAPSHOTS = 3


@dataclass(frozen=True)
class TaskResult:
    """Result of one table's refresh task. A skipped task has zero attempts."""

    table_name: str
    attempts: int
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.attempts > 0 and self.error is None


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed task and the delay between attempts."""

    retries: int = 1
    wait: timedelta = timedelta(minutes=2)

    def run(self, table_name: str, task: Callable[[], None]) -> TaskResult:
        """Run a table write with retries. Errors are returned in the result rather than raised."""
        attempt = 1
        while True:
            start_time = time.monotonic()
            try:
                task()
                logger.info(
                    "wrote %s in %.1f s", table_name, time.monotonic() - start_time
                )
                return TaskResult(table_name, attempt)
            except Exception as error:
                logger.warning(
                    "attempt %d to write %s failed: %s", attempt, table_name, error
                )
                if attempt > self.retries:
                    return TaskResult(table_name, attempt, error)
            time.sleep(self.wait.total_seconds())
            attempt += 1


class RefreshError(RuntimeError):
    """Some tables could not be refreshed and still hold their previous snapshots."""


def require_success(results: list[TaskResult]) -> None:
    """Raise `RefreshError` unless every task succeeded."""
    failed = [result for result in results if not result.succeeded]
    if failed:
        names = ", ".join(result.table_name for result in failed)
        raise RefreshError(f"not refreshed: {names}") from failed[0].error


def refresh(lake: Lake, retry: RetryPolicy = RetryPolicy()) -> list[TaskResult]:
    """Rebuild silver and then gold. If silver fails, the gold tables are left untouched."""
    silver_result = retry.run(
        SILVER_TABLE_NAME, lambda: silver.rebuild(lake.bronze, lake.silver)
    )
    if not silver_result.succeeded:
        return [silver_result, *(TaskResult(name, attempts=0) for name in lake.gold)]
    results = [silver_result, *_refresh_gold(lake, retry)]
    expire_old_snapshots(lake)
    return results


def expire_old_snapshots(lake: Lake) -> None:
    """Expire snapshots written by this run that exceed the `spark.kerbside.keepSnapshots` limit."""
    max_snapshots = int(
        lake.silver.spark.conf.get(KEEP_SNAPSHOTS_KEY, str(_DEFAULT_KEEP_SNAPSHOTS))
    )
    for table in lake.derived.values():
        if isinstance(table, VersionedTable):
            table.discard_replaced(timedelta(0), max_snapshots)


def _refresh_gold(lake: Lake, retry: RetryPolicy) -> list[TaskResult]:
    """Rebuild all gold tables from one silver snapshot. One failure does not stop the others."""
    spark = lake.silver.spark
    snapshot = lake.silver.read()
    completed_moves = count_completed_moves(lake.bronze)

    def rebuild_table(name: str) -> None:
        archived_sums = lake.archive.sums(name, completed_moves)
        gold.rebuild(
            name, snapshot, lake.gold[name], mergeable=True, archived=archived_sums
        )

    def rebuild_with_retry(name: str) -> TaskResult:
        return retry.run(name, lambda: rebuild_table(name))

    with ThreadPoolExecutor(len(lake.gold)) as pool:
        # Wrap the target per thread so that each gets its own copy of the caller's job group.
        futures = [
            pool.submit(inheritable_thread_target(spark)(rebuild_with_retry), name)
            for name in lake.gold
        ]
    return [future.result() for future in futures]


def refresh_periodically(
    lake: Lake, every: timedelta = REFRESH_INTERVAL, retry: RetryPolicy = RetryPolicy()
) -> Iterator[list[TaskResult]]:
    """Refresh at a fixed interval while the caller iterates. Ingestion can run concurrently.

    If a refresh overruns the interval, the next starts immediately; missed runs are not queued.
    """
    while True:
        next_start = time.monotonic() + every.total_seconds()
        yield refresh(lake, retry)
        time.sleep(max(0.0, next_start - time.monotonic()))

"""Running sums and lag/lead values, computed without sorting a whole key in one task.

A window function sends all rows of a key to one task. Here, a hot key is range-partitioned into
roughly equal parts. The window runs within each range, and the contribution of the other ranges
is computed from one summary row per range and joined back. The result is exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.skew import HotKeys
from kerbside.sources.scratch import checkpoint

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class Running:
    """A sum or nearest non-null value over the preceding or following rows."""

    value: Column
    adds_up: bool
    looks_ahead: bool

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order)

        def agg_up_to(frame_end: int, aggregate: Column) -> Column:
            return aggregate.over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        def sum_up_to(frame_end: int) -> Column:
            return F.coalesce(agg_up_to(frame_end, F.sum(value)), F.lit(0))

        # Avoid frames from the current row to the partition end: they take quadratic time in Spark.
        if not self.looks_ahead:
            return (
                sum_up_to(-1)
                if self.adds_up
                else agg_up_to(-1, F.last(value, ignorenulls=True))
            )
        if self.adds_up:
            return sum_up_to(Window.unboundedFollowing) - sum_up_to(Window.currentRow)
        offset = F.lit(1)
        default = F.lit(None)
        ignore_nulls = F.lit(True)
        return F.call_function("lead", value, offset, default, ignore_nulls).over(
            window
        )

    def of_range(self, order: Sequence[str]) -> Column:
        if self.adds_up:
            return F.sum(self.value)
        boundary_agg = F.min_by if self.looks_ahead else F.max_by
        return boundary_agg(
            self.value, F.when(self.value.isNotNull(), F.struct(*order))
        )

    def combine(self, local: Column, carry: Column) -> Column:
        return (
            F.coalesce(local + carry, local)
            if self.adds_up
            else F.coalesce(local, carry)
        )


def sum_before(value: Column) -> Running:
    """Sum the preceding rows, or return 0 if there are none."""
    return Running(value, adds_up=True, looks_ahead=False)


def sum_after(value: Column) -> Running:
    """Sum the following rows, or return 0 if there are none."""
    return Running(value, adds_up=True, looks_ahead=True)


def last_before(value: Column) -> Running:
    """Return the last non-null value in the preceding rows."""
    return Running(value, adds_up=False, looks_ahead=False)


def first_after(value: Column) -> Running:
    """Return the first non-null value in the following rows."""
    return Running(value, adds_up=False, looks_ahead=True)


@dataclass(frozen=True)
class Timeline:
    """The partition key and sort order of a scan. Setting `ranges` enables range partitioning."""

    key: str
    order: Sequence[str]
    ranges: int | None = None

    def scan(self, rows: DataFrame, **columns: Running) -> DataFrame:
        """Add running aggregate columns per key."""
        if self.ranges:
            return scan_in_ranges(rows, [self.key], self.order, self.ranges, **columns)
        return _add_window_columns(rows, [self.key], self.order, columns)


def apply_per_timeline(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply a per-key `transform` to regular and hot keys separately, then union the results.

    Regular keys are shuffled only once, however often the transform groups or scans within a key.
    The key must not be null, and `order` must be unique among the scanned rows of each key.
    """
    hot_keys = HotKeys.of(rows, key)
    regular_df = transform(
        rows.filter(~hot_keys.holds(key)).repartition(key), Timeline(key, order)
    )
    if not hot_keys:
        return regular_df
    return regular_df.unionByName(
        transform(
            rows.filter(hot_keys.holds(key)), Timeline(key, order, hot_keys.tasks)
        )
    )


def scan_in_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_ranges: int | None = None,
    **columns: Running,
) -> DataFrame:
    """Add running aggregates when every key is large, or over the whole table if `keys` is empty.

    Keys must not be null. If `num_ranges` is omitted, Spark chooses it based on the data size.
    """
    partitioned_df = rows.repartitionByRange(
        *([num_ranges] if num_ranges else []), *keys, *order
    )
    # Range boundaries are sampled, so checkpoint to give both consumers the same ranges.
    ranged_df = checkpoint(
        partitioned_df.withColumn(_RANGE_COLUMN, F.spark_partition_id())
    )
    range_per_task_df = ranged_df.repartitionById(
        max(ranged_df.rdd.getNumPartitions(), 1), _RANGE_COLUMN
    )
    range_keys = [*keys, _RANGE_COLUMN]
    summaries_df = ranged_df.groupBy(*range_keys).agg(
        *(aggregate.of_range(order).alias(name) for name, aggregate in columns.items())
    )
    carry_df = summaries_df.select(
        *range_keys,
        F.count("*").over(Window.partitionBy(*keys)).alias("_ranges_of_key"),
        *(
            aggregate.over(F.col(name), keys, [_RANGE_COLUMN]).alias(f"_carried_{name}")
            for name, aggregate in columns.items()
        ),
    )
    # Only a range's first and last keys can span ranges, so at most two rows each are broadcast.
    cross_range_df = F.broadcast(carry_df.filter(F.col("_ranges_of_key") > 1))
    combined_cols = (
        aggregate.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name, aggregate in columns.items()
    )
    local_df = _add_window_columns(range_per_task_df, range_keys, order, columns)
    return local_df.join(cross_range_df, range_keys, "left").select(
        *rows.columns, *combined_cols
    )


def _add_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, Running],
) -> DataFrame:
    return rows.withColumns(
        {
            name: aggregate.over(aggregate.value, keys, order)
            for name, aggregate in columns.items()
        }
    )

"""Helpers for passing rows to NumPy code in size-bounded batches, regardless of key skew."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.arrays import ROW_BYTES, slice_by_weight, text_sizes
from kerbside.llm.workspace import ship_package

# Scale factor for all batch, block, bucket and tile sizes. Set below 1 for low-memory executors.
BATCH_SCALE_KEY = "spark.kerbside.llm.portionScale"

BatchFunction = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def scale_capacity(spark: SparkSession, base_capacity: int) -> int:
    """Apply the session's scale factor to a capacity. This affects query plans, never results."""
    return max(1, int(base_capacity * float(spark.conf.get(BATCH_SCALE_KEY, "1"))))


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    batch_bytes: int = 2**21,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on about `batch_bytes` of text at a time.

    The UDF takes a text column followed by any additional columns.
    """
    ship_package(spark)
    capacity = scale_capacity(spark, batch_bytes)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        spans = slice_by_weight(text_sizes(columns[0]) + ROW_BYTES, capacity)
        return pa.concat_arrays(
            [func(*(column[span] for column in columns)) for span in spans]
        )

    # Mark as nondeterministic so the optimiser does not copy the UDF into a filter and run it twice.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about `capacity` bytes of `text`, independent of input batch boundaries."""
    buffered, remaining = [], capacity
    for batch in batches:
        ends = np.cumsum(text_sizes(batch["text"]) + ROW_BYTES)
        while len(ends) and ends[-1] >= remaining:
            split = int(np.searchsorted(ends, remaining)) + 1
            yield pa.concat_batches([*buffered, batch[:split]])
            batch = batch[split:]
            ends = ends[split:] - ends[split - 1]
            buffered = []
            remaining = capacity
        if len(ends):
            buffered.append(batch)
            remaining -= ends[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def map_groups(
    df: DataFrame,
    key: str,
    func: BatchFunction,
    schema: str,
    batch_rows: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to batches of whole groups, sorted by `key` and `order_by`.

    Keys must not be null. Unlike `applyInArrow`, this processes many small groups per call. A batch
    has about `batch_rows` rows plus the rest of its last group, so the caller must bound group size.
    """
    ship_package(df.sparkSession)
    min_rows = scale_capacity(df.sparkSession, batch_rows)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = None
        for batch in batches:
            buffered = (
                batch if buffered is None else pa.concat_batches([buffered, batch])
            )
            while len(buffered) > min_rows:
                key_differs = pc.not_equal(
                    buffered[key][min_rows:], buffered[key][min_rows - 1]
                )
                if (extra_rows := pc.index(key_differs, True).as_py()) < 0:
                    break
                yield from func(buffered[: min_rows + extra_rows])
                buffered = buffered[min_rows + extra_rows :]
        if buffered:
            yield from func(buffered)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order_by)
        .mapInArrow(process_partition, schema)
    )


def replicate_to_tiles(
    df: DataFrame,
    num_salts: Column,
    item_col: str,
    is_resolved: Column | bool = False,
    num_resolved_salts: Column | int = 0,
) -> DataFrame:
    """Salt and replicate rows to split a large group's pairwise comparison into bounded tasks.

    Each row gets one of `num_salts` salts by hashing `item_col`, and is replicated to every `tile`
    (a pair of salts) that includes its own. Any two items share exactly one tile in which their
    `side` values sum to zero. A group with a single salt is not replicated.

    Items flagged by `is_resolved` use `num_resolved_salts` additional salts. They are paired with
    unresolved items but not with each other.
    """
    item_hash = F.xxhash64(item_col)
    is_resolved = F.lit(is_resolved)
    total_salts = num_salts + num_resolved_salts
    salt = F.when(
        is_resolved, num_salts + F.pmod(item_hash, num_resolved_salts)
    ).otherwise(F.pmod(item_hash, num_salts))
    num_replicas = F.when(is_resolved, num_salts).otherwise(total_salts)
    other_salt = F.col("other_part")
    replicated_df = df.withColumn(
        "other_part", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    tile = F.least(salt, other_salt) * total_salts + F.greatest(salt, other_salt)
    side = F.signum(salt - other_salt).cast("byte")
    return replicated_df.withColumns({"tile": tile, "side": side}).drop("other_part")

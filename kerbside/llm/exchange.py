"""Compact shuffle that co-locates identical n-grams across a corpus at a few bytes per n-gram.

One Spark row per n-gram would cost far more than the text itself, so documents are packed into
blocks of a few megabytes. Each block deduplicates its keys and sends one cell (a binary value of
packed records) to each hash bucket. Even a hot key reaches its bucket only once per block.

The bucket count grows with the corpus, so cells shrink. A cell of word n-grams holds about
b² / 6n keys for blocks of b bytes and a corpus of n bytes. Above a terabyte, increase
`spark.kerbside.llm.blockScale` to keep that above ten; 16 is suitable for 100 TB. A Python worker
needs about 25 times the block size in memory.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    factorise,
    parent_indices,
    run_offsets,
)
from kerbside.llm.batches import scale_capacity, rebatch_by_text_size
from kerbside.llm.workspace import ship_package

BLOCK_SCALE_KEY = "spark.kerbside.llm.blockScale"
CELL_SCHEMA = "bucket long, compressed boolean, cell binary"

_BLOCK_BYTES = 6 * 2**20
# Cells of at least this size use zstd, because the default shuffle codec has no entropy coding and
# leaves several bytes per small count.
_MIN_COMPRESSION_BYTES = 256

# The high bits of a key determine its bucket, so only the low 48 bits are shuffled. A bucket holds
# about a million keys regardless of corpus size, so a few keys per billion collide.
SHORT_KEY_FIELDS = [("low", "<u4"), ("high", "<u2")]
_KEY_COUNT_DTYPE = np.dtype([*SHORT_KEY_FIELDS, ("count", "u1")])


def block_bytes(spark: SparkSession, base_bytes: int = _BLOCK_BYTES) -> int:
    """Return the bytes of text per block for this session. Bucket sizes use the same scaling."""
    return scale_capacity(spark, base_bytes * int(spark.conf.get(BLOCK_SCALE_KEY, "1")))


def count_buckets(documents_df: DataFrame, text_bytes_per_bucket: int) -> int:
    """Compute the corpus size and return the bucket count needed for the target bucket size."""
    total_bytes = documents_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return (
        total_bytes // block_bytes(documents_df.sparkSession, text_bytes_per_bucket) + 1
    )


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition keys into buckets, so that sorted keys are also sorted by bucket."""
    return ((keys >> 33) * num_buckets >> 31).view(np.int64)


def bucket_column(key: str, num_buckets: int) -> Column:
    """Return the column expression equivalent to `assign_buckets`."""
    return F.shiftright(F.shiftrightunsigned(key, 33) * num_buckets, 31)


def to_short_key_records(keys: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Create records of `dtype` with the leading `SHORT_KEY_FIELDS` populated from `keys`."""
    records = np.zeros(len(keys), dtype)
    records["low"], records["high"] = keys, keys >> 32
    return records


def extract_short_keys(records: np.ndarray) -> np.ndarray:
    return records["high"].astype(np.int64) << 32 | records["low"]


def pack_records(buckets: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack each run of records with the same bucket into one `CELL_SCHEMA` row."""
    offsets = run_offsets(buckets)
    raw_cells = to_binary_array(records, offsets)
    sizes = np.diff(offsets) * records.itemsize
    should_compress = sizes >= _MIN_COMPRESSION_BYTES
    cells = _transcode_cells(
        raw_cells, should_compress, zstandard.ZstdCompressor(level=1).compress
    )
    return pa.record_batch(
        {"bucket": buckets[offsets[:-1]], "compressed": should_compress, "cell": cells}
    )


def unpack_records(table: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode rows produced by `pack_records`, returning the records and the count per row."""
    cells = table["cell"].combine_chunks()
    is_compressed = table["compressed"].to_numpy()
    data, offsets = to_byte_buffer(
        _transcode_cells(cells, is_compressed, zstandard.ZstdDecompressor().decompress)
    )
    return data.view(dtype), np.diff(offsets) // dtype.itemsize


def query_buckets(
    documents_df: DataFrame,
    request_dtype: np.dtype,
    build_requests: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    handle_requests: Callable[[int, np.ndarray], np.ndarray],
    build_result: Callable[[pa.RecordBatch, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle requests from document blocks to buckets, then cogroup the responses with each block.

    `build_requests(block)` returns ascending bucket IDs and a `request_dtype` record for each.
    `handle_requests(bucket, requests)` receives requests from all blocks and returns a record each.
    `build_result(block, responses)` receives the raw response bytes in the block's request order.
    """
    blocks_df = _blocks(documents_df)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"], batch["payload"], strict=True):
                request_cells = pack_records(
                    *build_requests(_deserialize_batch(payload))
                )
                yield request_cells.append_column(
                    "asker", pa.repeat(block_id, len(request_cells))
                )

    def process_bucket(request_cells: pa.Table) -> pa.Table:
        requests, counts = unpack_records(request_cells, request_dtype)
        responses = handle_requests(request_cells["bucket"][0].as_py(), requests)
        _, *cell_columns = pack_records(
            parent_indices(lengths_to_offsets(counts)), responses
        ).columns
        return pa.table(
            [request_cells["bucket"], *cell_columns, request_cells["asker"]],
            request_cells.column_names,
        )

    def process_responses(block: pa.Table, response_cells: pa.Table) -> pa.Table:
        responses, _ = unpack_records(
            response_cells.sort_by("bucket"), np.dtype(np.uint8)
        )
        return build_result(_deserialize_batch(block["payload"][0]), responses)

    exchange_schema = f"{CELL_SCHEMA}, asker long"
    requests_df = blocks_df.mapInArrow(emit_requests, exchange_schema)
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        process_bucket, exchange_schema
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("asker"))
        .applyInArrow(process_responses, schema)
    )


def with_frequencies(
    documents_df: DataFrame,
    num_buckets: int,
    count_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    build_result: Callable[[pa.RecordBatch, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Compute the corpus-wide frequency of each block's keys.

    `count_keys(block)` returns the block's distinct keys in ascending order, and their counts.
    `build_result(block, levels)` receives a log-scaled frequency per key, consistent across blocks:
    0 for a key that occurs once, increasing by about two each time the count doubles.
    """

    def build_requests(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = count_keys(block)
        key_counts = to_short_key_records(keys, _KEY_COUNT_DTYPE)
        key_counts["count"] = np.minimum(counts, 255)
        return assign_buckets(keys, num_buckets), key_counts

    def compute_levels(bucket: int, key_counts: np.ndarray) -> np.ndarray:
        _, inverse = factorise(extract_short_keys(key_counts))
        return (2 * np.log2(np.bincount(inverse, key_counts["count"]))).astype(
            np.uint8
        )[inverse]

    return query_buckets(
        documents_df,
        _KEY_COUNT_DTYPE,
        build_requests,
        compute_levels,
        build_result,
        schema,
    )


def _transcode_cells(
    cells: pa.Array, mask: np.ndarray, transcode: Callable[[bytes], bytes]
) -> pa.Array:
    """Apply `transcode` to the cells selected by `mask`, leaving the rest unchanged."""
    data, offsets = bytearray(), [0]
    for row in np.flatnonzero(mask):
        data += transcode(cells[row].as_py())
        offsets.append(len(data))
    transcoded = to_binary_array(np.frombuffer(data, np.uint8), np.array(offsets))
    return transcoded if mask.all() else pc.replace_with_mask(cells, mask, transcoded)


def _blocks(documents_df: DataFrame) -> DataFrame:
    """Pack documents into compressed blocks, with one shuffle reused for requests and responses."""
    spark = documents_df.sparkSession
    ship_package(spark)
    capacity = block_bytes(spark)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            rebatch_by_text_size(batches, capacity), first_block_id
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                writer.write_batch(block)
            yield pa.record_batch(
                {"block": [block_id], "payload": [sink.getvalue().to_pybytes()]}
            )

    # Sort so that a task retried after a failure produces identical blocks.
    sorted_df = documents_df.sortWithinPartitions(*documents_df.columns)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return sorted_df.mapInArrow(
        serialize_blocks, "block long, payload binary"
    ).repartition(num_partitions, "block")


def _deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()

"""Bit-packed storage for token ids, using the minimum bit width for the vocabulary.

A dataset is a directory of shards plus a Parquet manifest, `shards`, that lists them in order. Each
shard has the following little-endian layout:

    blocks          up to `block_size` ids each, `width` bits per id, least significant bit first
    block table     per block: byte offset (u64), byte length (u32), CRC-32 (u32)
    document table  per document: id (i64), null id flag (u8), end offset in tokens (u64)
    trailer         blocks (u64), documents (u64), block_size (u32), width (u32), "KBTOKEN1"
"""

import itertools
import struct
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.arrays import to_binary_array, slice_by_weight
from kerbside.llm.batches import scale_capacity, rebatch_by_text_size
from kerbside.llm.tokenizer import encoder_for
from kerbside.llm.workspace import create_file, open_file, ship_package, write_table

_MAGIC = b"KBTOKEN1"
_TRAILER = struct.Struct("<QQII8s")
_BLOCK_DTYPE = np.dtype([("offset", "<u8"), ("bytes", "<u4"), ("crc", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("end", "<u8")])
_SHARDS_SCHEMA = "shard string, sequence long, n_documents long, n_tokens long"
_TEXT_BYTES_PER_BATCH = 4 * 2**20
_IDS_PER_BATCH = 2**20


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into `width`-bit fields, vectorised over groups of 64 ids (`width` words each)."""
    lanes = (
        np.pad(ids, (0, -len(ids) % 64)).reshape(-1, 64).T.astype(np.uint64, order="C")
    )
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 64)
        words[word] |= values << shift
        if shift + width > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()[: -(-len(ids) * width // 8)]


def unpack(packed: bytes, width: int, count: int) -> np.ndarray:
    """Decode the first `count` ids from the output of `pack`."""
    n_groups = -(-count // 8)
    padded = packed.ljust(n_groups * width + 8, b"\0")
    ids = np.empty((n_groups, 8), "<u4")
    for lane in range(8 if count else 0):
        byte, shift = divmod(lane * width, 8)
        ids[:, lane] = (
            np.ndarray(n_groups, "<u8", padded, byte, (width,)) >> shift
            & (1 << width) - 1
        )
    return ids.ravel()[:count]


class ShardReader:
    """Random-access reader for an open shard. Reads only the blocks with the requested ids."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER.size
        trailer = _TRAILER.unpack(file.read_at(_TRAILER.size, trailer_offset))
        n_blocks, n_documents, self._block_ids, self.width, magic = trailer
        if magic != _MAGIC:
            raise ValueError("this is no token shard, or it is cut off")
        tables_size = (
            n_blocks * _BLOCK_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        tables = file.read_at(tables_size, trailer_offset - tables_size)
        self._blocks = np.frombuffer(tables, _BLOCK_DTYPE, n_blocks)
        doc_table = np.frombuffer(
            tables, _DOCUMENT_DTYPE, n_documents, self._blocks.nbytes
        )
        self.doc_ids = pa.array(
            doc_table["doc_id"].copy(), mask=doc_table["unnamed"].copy()
        )
        self.bounds = np.concatenate([[0], doc_table["end"].astype(np.int64)])

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index` in this shard."""
        return self.ids(self.bounds[index], self.bounds[index + 1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)`, such as one training sequence."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"the shard has no ids {start} to {stop}")
        parts = [np.empty(0, "<u4")]
        for block_start in range(
            start - start % self._block_ids, stop, self._block_ids
        ):
            offset, length, crc = self._blocks[block_start // self._block_ids].tolist()
            packed = self._file.read_at(length, offset)
            if zlib.crc32(packed) != crc:
                raise ValueError(f"the block at byte {offset} is damaged")
            count = min(self._block_ids, int(stop) - block_start)
            parts.append(
                unpack(packed, self.width, count)[max(start - block_start, 0) :]
            )
        return np.concatenate(parts)


class _ShardWriter:
    def __init__(self, file: pa.NativeFile, width: int, block_size: int):
        self._file = file
        self._width = width
        self._block_ids = block_size
        self._blocks: list[tuple[int, int, int]] = []
        self._documents: list[np.ndarray] = []
        self._waiting = np.empty(0, np.uint32)
        self.n_documents = self.n_tokens = 0

    def append(self, doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
        doc_table = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        doc_table["doc_id"] = doc_ids.fill_null(0)
        doc_table["unnamed"] = doc_ids.is_null()
        doc_table["end"] = self.n_tokens + ends
        self._documents.append(doc_table)
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        for table in (np.array(self._blocks, _BLOCK_DTYPE), *self._documents):
            self._file.write(table.tobytes())
        trailer_fields = (
            len(self._blocks),
            self.n_documents,
            self._block_ids,
            self._width,
        )
        self._file.write(_TRAILER.pack(*trailer_fields, _MAGIC))

    def _write_block(self) -> None:
        packed = pack(self._waiting[: self._block_ids], self._width)
        self._waiting = self._waiting[self._block_ids :]
        self._blocks.append((self._file.tell(), len(packed), zlib.crc32(packed)))
        self._file.write(packed)


def write_tokens(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    shard_size: int = 2**28,
    block_size: int = 2**17,
) -> DataFrame:
    """Tokenize `text` into a new directory in ascending `doc_id` order; return the shard manifest.

    `end_id` is appended to every document, so null or empty text produces only that token. Null ids
    sort last. Rows with duplicate ids are all written, ordered by text hash. `tokenizer_file` is
    read on the driver and broadcast, so executors do not need a copy.
    """
    if not 0 <= end_id < 2**32:
        raise ValueError("end_id must be an unsigned 32-bit integer")
    spark = documents.sparkSession
    ship_package(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    bytes_per_batch = scale_capacity(spark, _TEXT_BYTES_PER_BATCH)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        text_batches = rebatch_by_text_size(batches, bytes_per_batch)
        for shard_index, first_batch in enumerate(text_batches):
            encoder = encoder_for(tokenizer_json.value)
            filename = f"tokens-{task.partitionId():05}-{shard_index:03}-{task.taskAttemptId()}.bin"
            with create_file(f"{output_dir}/{filename}") as file:
                writer = _ShardWriter(
                    file, max(encoder.largest_id, end_id).bit_length(), block_size
                )
                for batch in itertools.chain([first_batch], text_batches):
                    ids, offsets = encoder.encode(batch["text"])
                    ends = offsets[1:] + np.arange(1, len(offsets))
                    writer.append(
                        batch["doc_id"], np.insert(ids, offsets[1:], end_id), ends
                    )
                    if writer.n_tokens >= shard_size:
                        break
                writer.finish()
            entry = {
                "shard": filename,
                "sequence": task.partitionId() << 32 | shard_index,
            }
            counts = {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}
            yield pa.RecordBatch.from_pylist([entry | counts])

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    sort_keys = F.col("doc_id").asc_nulls_last(), F.col("tie")
    partitioned = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange(
        *sort_keys
    )
    manifest = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_shards, _SHARDS_SCHEMA
    )
    return write_table(manifest, f"{output_dir}/shards")


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a token dataset as one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's token offset in the dataset. `ids` holds little-endian unsigned 32-bit
    integers, ready for `numpy.frombuffer`.
    """
    ship_package(spark)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{input_dir}/{entry['shard']}") as file:
                reader = ShardReader(file)
                for span in slice_by_weight(np.diff(reader.bounds), _IDS_PER_BATCH):
                    offsets = reader.bounds[span.start : span.stop + 1]
                    ids = to_binary_array(
                        reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    yield pa.record_batch(
                        [
                            reader.doc_ids[span],
                            entry["start"] + offsets[:-1],
                            np.diff(offsets),
                            ids,
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    # The manifest has one row per file, so this unpartitioned window is small at any corpus size.
    start = F.sum("n_tokens").over(Window.orderBy("sequence")) - F.col("n_tokens")
    manifest = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{input_dir}/shards")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = manifest.select("shard", start.alias("start")).repartition(
        n_partitions
    )
    return partitioned.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )

"""Read and write WARC 1.1 archives compressed with a Zstandard dictionary (`.warc.zst`).

Each record is a separate frame, which allows random access by offset. Small frames compress
poorly on their own, so a dictionary is trained on the archive's first records and stored in a
skippable frame at the start of the archive.
"""

import hashlib
import io
import itertools
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.workspace import (
    Workspace,
    create_file,
    open_file,
    ship_package,
    write_table,
)
from kerbside.operators.skew import HotKeys

# Defined by the WARC 1.1 standard and its Zstandard extension.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

_FRAME_HEADER = struct.Struct("<II")
_DICTIONARY_BYTES = 110 * 2**10
_TRAINING_BYTES = 4 * 2**20
_MIN_SAMPLES = 32
_BATCH_BYTES = 4 * 2**20
_READ_BYTES = 2**17

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**30,
    level: int = 3,
    date: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new folder and return the index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID (nulls
    last, ties broken by URL) gets a response record and the others get revisit records. Exact
    duplicates of that page are also written as responses. Null `html` is written as an empty
    payload, and a missing URL as `about:blank`.

    The index, stored in `folder/index`, holds each record's `page_id`, `archive`, `offset` and
    `length`. It only references archives from committed task attempts.
    """
    spark = pages_df.sparkSession
    ship_package(spark)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    page_sort_key = F.struct(
        F.col("page_id").isNull().alias("unnamed"), "page_id", "url"
    )
    original_page = F.min(
        F.when(F.octet_length("payload") >= min_revisit_bytes, page_sort_key)
    )
    digests_df = hashed_df.groupBy("digest").agg(
        original_page.alias("original"), F.count("*").alias("copies")
    )
    warc_date = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_fn = partial(_write_partition, folder, warc_date, archive_bytes, level)
    with Workspace(spark) as workspace:
        duplicates_df = workspace.stage(digests_df.where(F.col("copies") > 1))
        hot_keys = HotKeys.of(duplicates_df, "digest", "copies")
        joined_df = hot_keys.join(
            hashed_df, duplicates_df.drop("copies"), "digest", "left", by=["page_id"]
        )
        return write_table(
            joined_df.mapInArrow(write_fn, from_arrow_schema(_INDEX_SCHEMA)),
            f"{folder}/index",
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from a folder written by `write_archives`. See `read_records`."""
    index_df = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )
    archives_df = index_df.select("archive").distinct()
    return read_records(
        archives_df.select(F.concat(F.lit(f"{folder}/"), "archive").alias("path"))
    )


def read_records(archives_df: DataFrame) -> DataFrame:
    """Stream the `.warc.zst` files listed in the `path` column and return one row per record.

    The job fails if a record is truncated or its payload does not match its SHA-256 digest.
    A revisit record has an empty `payload`, and its `refers_to` is the response's `record_id`.
    """
    spark = archives_df.sparkSession
    ship_package(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths_df = archives_df.select("path").repartition(num_partitions)
    return paths_df.mapInArrow(_read_warc_partition, from_arrow_schema(_RECORDS_SCHEMA))


def read_record(path: str, offset: int, length: int) -> Record:
    """Fetch one record by offset and length, reading only the dictionary and that record's frame."""
    with open_file(path) as file:
        content = _decompressor(file).decompress(file.read_at(length, offset))
    return next(_parse_records(io.BytesIO(content)))


def _write_partition(
    folder: str,
    date: str,
    archive_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    task_context = TaskContext.get()
    chunks = (
        batch[start : start + 256]
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    records = ((page["page_id"], _build_page_record(date, **page)) for page in pages)
    for archive_num in itertools.count():
        if not (
            training_records := _take_by_size(
                records, min(_TRAINING_BYTES, archive_bytes)
            )
        ):
            return
        filename = f"pages-{task_context.partitionId():05}-{archive_num:03}-{task_context.taskAttemptId()}.warc.zst"
        dictionary = _train_dictionary(
            [record for _, record in training_records], level
        )
        compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        index_rows = []
        with create_file(f"{folder}/{filename}") as file:
            offset = file.write(
                _FRAME_HEADER.pack(_DICTIONARY_FRAME_MAGIC, len(compressed_dict))
                + compressed_dict
            )
            offset += file.write(
                compressor.compress(_build_warcinfo_record(date, filename))
            )
            for page_id, record in itertools.chain(training_records, records):
                length = file.write(compressor.compress(record))
                index_rows.append((page_id, filename, offset, length))
                offset += length
                if offset >= archive_bytes and len(index_rows) >= len(training_records):
                    break
        yield pa.record_batch(
            list(map(list, zip(*index_rows, strict=True))), schema=_INDEX_SCHEMA
        )


def _take_by_size(
    entries: Iterator[tuple[object, bytes]], byte_budget: int
) -> list[tuple[object, bytes]]:
    batch = []
    for entry in entries:
        batch.append(entry)
        if (byte_budget := byte_budget - len(entry[1]) - 256) <= 0:
            break
    return batch


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary on the given records.

    The trainer needs many short samples, so long records are split and small sample sets repeated.
    """
    chunk_size = 16 * 2**10
    samples = [
        record[start : start + chunk_size]
        for record in records
        for start in range(0, len(record), chunk_size)
    ]
    dict_size = min(_DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 20))
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(dict_size, samples, k=256, d=8, level=level)


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = _serialize_header("HTTP/1.1 200 OK", http_fields)
    if not original or (original["page_id"], original["url"]) == (page_id, url):
        return _serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(fields | revisit_fields, http_header)


def _build_warcinfo_record(date: str, filename: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: kerbside\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        _serialize_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _record_id(*key_parts: object) -> str:
    """Build a deterministic ID, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_SAFE_CHARS)


def _read_warc_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    entries = (
        (row, row["payload"]) for path in paths for row in _read_archive_rows(path)
    )
    while chunk := _take_by_size(entries, _BATCH_BYTES):
        yield pa.RecordBatch.from_pylist([row for row, _ in chunk], _RECORDS_SCHEMA)


def _read_archive_rows(path: str) -> Iterable[dict]:
    with open_file(path) as file:
        for record in _parse_records(io.BufferedReader(_ZstdFrameReader(file))):
            get_field, payload = record.fields.get, record.payload
            algorithm, _, digest = get_field("warc-payload-digest", "").partition(":")
            is_hex_sha256 = algorithm == "sha256" and len(digest) == 64
            should_verify = is_hex_sha256 and get_field("warc-type") == "response"
            if should_verify and hashlib.sha256(payload).hexdigest() != digest.lower():
                raise ValueError(
                    f"{path}: {get_field('warc-record-id')} does not match its digest"
                )
            yield {
                "archive": path,
                "record_id": get_field("warc-record-id"),
                "record_type": get_field("warc-type"),
                "page_id": (
                    int(get_field("warc-page-id"))
                    if get_field("warc-page-id")
                    else None
                ),
                "url": get_field("warc-target-uri"),
                "date": get_field("warc-date"),
                "refers_to": get_field("warc-refers-to"),
                "payload_digest": get_field("warc-payload-digest"),
                "payload": payload,
            }


class _ZstdFrameReader(io.RawIOBase):
    """Decompresses an archive frame by frame. Unlike Zstandard's reader, it raises on truncation."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = _decompressor(file)
        self._frame = None
        self._unread = b""
        self._ready = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._ready.readinto(buffer)):
            if not (compressed := self._unread or self._file.read(_READ_BYTES)):
                if self._frame:
                    raise ValueError("the archive is cut off")
                break
            frame = self._frame or self._decompressor.decompressobj()
            self._ready = io.BytesIO(frame.decompress(compressed))
            self._frame, self._unread = None if frame.eof else frame, frame.unused_data
        return bytes_read


def _decompressor(file: pa.NativeFile) -> zstandard.ZstdDecompressor:
    """Build a decompressor with the archive's dictionary, if any, leaving the file at its first record."""
    magic, length = _FRAME_HEADER.unpack(file.read(_FRAME_HEADER.size))
    if magic != _DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = file.read(length)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"the record {fields.get('warc-record-id')} is cut off")
        yield Record(fields, block)

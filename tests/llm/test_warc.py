"""Tests that WARC archives round-trip and can be decoded by an independent reader."""

import struct
from collections import Counter
from pathlib import Path
from random import Random

import pytest
import zstandard
from pyspark.errors import PythonException

from kerbside.llm import queries, warc
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table

SCHEMA = "page_id long, url string, html string"


def test_edge_case_pages_round_trip(spark, in_small_portions, tmp_path):
    # Adversarial parser inputs: a URL with a line break, and a payload that looks like a record.
    spoofed = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    htmls = [
        *EDGE_CASE_TEXTS,
        spoofed,
        generate_text(Random(1), 400_000),
        "é" * 49 + "x",
        "é" * 49 + "x",
    ]
    rows = [
        (page_id, "http://a.example/é x\r\nWARC-Type: y", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [(page_id, None, "é" * 50) for page_id in (52, 50, 50, None)]
    index = warc.write_archives(
        table(spark, rows, SCHEMA), str(tmp_path), archive_bytes=1_000
    ).collect()
    records = [
        row for row in warc.read_archives(spark, str(tmp_path)).collect() if row.url
    ]
    assert len({entry.archive for entry in index}) > 3

    responses = {row.record_id: row for row in records if row.record_type == "response"}
    stored = (
        (row.page_id, responses[row.refers_to or row.record_id].payload)
        for row in records
    )
    assert Counter(stored) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    revisits = [
        (row.page_id, responses[row.refers_to].page_id)
        for row in records
        if row.refers_to
    ]
    assert Counter(revisits) == Counter([(52, 50), (None, 50)])

    (entry,) = (entry for entry in index if entry.page_id == htmls.index(spoofed))
    record = warc.read_record(f"{tmp_path}/{entry.archive}", entry.offset, entry.length)
    assert record.payload == spoofed.encode()


def test_each_record_is_one_zstd_frame_using_header_dictionary(
    spark, sample_dir, tmp_path
):
    index = warc.write_archives(
        queries.read_table(spark, sample_dir, "pages"), str(tmp_path)
    ).collect()
    (content,) = (path.read_bytes() for path in Path(tmp_path).glob("*.warc.zst"))
    magic, length = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + length])
    )
    frames = [content[entry.offset : entry.offset + entry.length] for entry in index]
    assert magic == 0x184D2A5D
    dict_ids = {zstandard.get_frame_parameters(frame).dict_id for frame in frames}
    assert dict_ids == {dictionary.dict_id()}
    records = list(map(zstandard.ZstdDecompressor(dictionary).decompress, frames))
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert len(content) < 0.85 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_reading_truncated_archive_raises(spark, tmp_path):
    warc.write_archives(
        table(spark, [(1, "http://a.example/", "text")], SCHEMA), str(tmp_path)
    )
    (archive,) = Path(tmp_path).glob("*.warc.zst")
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="cut off"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_table_writes_no_records(spark, tmp_path):
    assert warc.write_archives(table(spark, [], SCHEMA), str(tmp_path)).count() == 0
    assert warc.read_archives(spark, str(tmp_path)).count() == 0

"""Exact substring deduplication across a corpus, using a sharded suffix array.

A window is the first `min_bytes` bytes of a suffix, and its anchor is its minimizer: the short
substring with the lowest hash. Equal windows have equal anchors, so suffixes can be partitioned by
anchor and duplicates always land in the same shard:

1. Count anchors over the whole corpus. A window whose anchor occurs once cannot be a duplicate.
2. Group consecutive windows with the same anchor into one text fragment for the shuffle.
   Deduplicate fragments, keeping the earliest, starting within each batch of documents.
3. Split the fragments of hot anchors again, using anchors nearly as long as a window.
4. In each shard, sort the suffixes with the difference-cover algorithm and compare adjacent
   prefixes. Emit the first occurrence from each group of equal windows.
5. Treat every other candidate window as a duplicate and remove the bytes it covers.

Hashes are used only for partitioning. Windows are compared byte for byte.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm import arrays, exchange
from kerbside.llm.batches import map_groups, scale_capacity, make_text_udf
from kerbside.llm.difference_cover import suffix_array
from kerbside.llm.words import LOW_BYTE_MASKS, sliding_uint64_windows
from kerbside.llm.workspace import Workspace, stage
from kerbside.operators.skew import HotKeys

_TEXT_BYTES_PER_BUCKET_AND_WINDOW_BYTE = 2**18
_HOT_ANCHOR_THRESHOLD = 4_096
_FRAGMENTS_PER_SHARD = 4_096
_FRAGMENTS_PER_BATCH = 2**16
_WINDOWS_PER_BATCH = 2**15
_POSITION_BITS = 20

# `rank` and `tie` order the documents. Each row covers `windows` windows starting at byte `start`.
_RUNS_SCHEMA = pa.schema(dict.fromkeys(["rank", "tie", "start", "windows"], pa.int64()))
_FRAGMENTS_SCHEMA = pa.schema(
    [*_RUNS_SCHEMA, ("anchor", pa.int64()), ("text", pa.binary())]
)
_DEDUP_RESULT_SCHEMA = (
    "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
)


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 100
) -> DataFrame:
    """Remove from each `text` every substring of `min_bytes` bytes that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by start offset, and are matched on the original input.
    Adds `removed_spans` (maximal byte ranges, `end` exclusive) and `kept_bytes`, which is binary
    because a span boundary may fall inside a multi-byte character.

    Null text is treated as empty and null ids sort last. Different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    """
    if not 1 <= min_bytes <= 2**16:
        raise ValueError("min_bytes must lie between 1 and 65,536")
    spark = documents.sparkSession
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    tiebreaker = F.xxhash64("text")
    texts = documents.select(
        rank.alias("rank"), tiebreaker.alias("tie"), F.col("text").cast("binary")
    )
    candidates = exchange.with_frequencies(
        texts,
        exchange.count_buckets(
            texts, _TEXT_BYTES_PER_BUCKET_AND_WINDOW_BYTE * min_bytes
        ),
        partial(_count_anchors, min_bytes),
        partial(_find_candidate_fragments, min_bytes),
        from_arrow_schema(_FRAGMENTS_SCHEMA),
    )
    with Workspace(spark) as workspace:
        candidates = workspace.stage(candidates)
        fragments = candidates.where(F.col("anchor").isNotNull())
        first_occurrences = map_groups(
            _split_hot_anchors(fragments, min_bytes, workspace),
            "anchor",
            partial(_find_first_occurrences, min_bytes),
            from_arrow_schema(_RUNS_SCHEMA),
            _FRAGMENTS_PER_SHARD,
            ["rank", "tie", "start"],
        )
        candidate_ranges = candidates.where(F.col("anchor").isNull()).select(
            _RUNS_SCHEMA.names
        )
        runs = candidate_ranges.withColumn("earliest", F.lit(False)).union(
            first_occurrences.withColumn("earliest", F.lit(True))
        )
        runs_agg = F.collect_set(F.struct("start", "windows", "earliest")).alias("runs")
        runs_by_document = stage(runs.groupBy("rank", "tie").agg(runs_agg))

    struct_col = F.col("removed_spans")
    joined = documents.drop("removed_spans").join(
        runs_by_document.select(F.struct("*").alias("removed_spans")),
        (rank == struct_col["rank"]) & (tiebreaker == struct_col["tie"]),
        "left",
    )
    dedup_udf = make_text_udf(
        spark, partial(_remove_duplicate_spans, min_bytes), _DEDUP_RESULT_SCHEMA
    )
    deduped = joined.withColumn(
        "removed_spans", dedup_udf(F.col("text").cast("binary"), struct_col["runs"])
    )
    return deduped.withColumns(
        {name: struct_col[name] for name in ("removed_spans", "kept_bytes")}
    )


class _Runs(NamedTuple):
    """Runs of consecutive windows sharing an anchor: row, start byte, window count, anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "_Runs":
        return _Runs(*(column[selection] for column in self))


def _anchor_bytes(window: int) -> int:
    return max(1, window * 8 // 25)


def _anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_size: int
) -> _Runs:
    """Group windows into runs by anchor, excluding windows that cross a text boundary."""
    if len(data) < window:
        return _Runs(*np.empty((3, 0), np.int64), np.empty(0, np.uint64))
    chunks = (
        _anchor_changes(
            data[start : start + _WINDOWS_PER_BATCH + window - 1],
            start,
            window,
            anchor_size,
        )
        for start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH)
    )
    changes, positions, hashes = map(np.concatenate, zip(*chunks, strict=True))
    changes, hashes = (
        changes[is_new := arrays.run_start_mask(positions)],
        hashes[is_new],
    )
    limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    splits = arrays.distinct(np.concatenate([changes, offsets, limits]))
    rows = np.searchsorted(offsets, splits[:-1], "right") - 1
    anchors = arrays.mix64(hashes)[np.searchsorted(changes, splits[:-1], "right") - 1]
    return _Runs(rows, splits[:-1], np.diff(splits), anchors).take(
        splits[:-1] < limits[rows]
    )


def _anchor_changes(
    data: np.ndarray, offset: int, window: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the anchor changes, with each anchor's position and hash."""
    prefix_size = min(anchor_size, 8)
    hashes = (
        sliding_uint64_windows(data)[: len(data) - prefix_size + 1]
        & LOW_BYTE_MASKS[prefix_size]
    )
    hashes *= arrays.GOLDEN_RATIO_64
    for step in _doubling_steps(prefix_size, anchor_size):
        hashes = (
            (hashes ^ hashes >> 29)[:-step] + hashes[step:]
        ) * arrays.GOLDEN_RATIO_64
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, window - anchor_size + 1):
        minima = np.minimum(minima[:-step], minima[step:])
    changes = np.flatnonzero(arrays.run_start_mask(minima))
    positions = (minima[changes] & 2**_POSITION_BITS - 1).view(np.int64)
    return offset + changes, offset + positions, hashes[positions]


def _doubling_steps(size: int, target_size: int) -> Iterator[int]:
    while size < target_size:
        yield min(size, target_size - size)
        size *= 2


def _count_anchors(window: int, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    runs = _anchored_runs(
        *arrays.to_byte_buffer(block["text"]), window, _anchor_bytes(window)
    )
    anchors, codes = arrays.factorise(runs.anchors)
    return anchors, np.bincount(codes)


def _find_candidate_fragments(
    window: int, block: pa.RecordBatch, levels: np.ndarray
) -> pa.Table:
    """Return fragments with a repeated anchor, plus their merged ranges as null-anchor rows."""
    data, offsets = arrays.to_byte_buffer(block["text"])
    runs = _anchored_runs(data, offsets, window, _anchor_bytes(window))
    runs = runs.take(levels[arrays.factorise(runs.anchors)[1]] > 0)
    is_start, ends = _merge_ranges(runs.rows, runs.starts, runs.starts + runs.windows)
    rows = runs.rows[is_start]
    starts = runs.starts[is_start]
    columns = _build_runs_batch(
        block, rows, starts - offsets[rows], ends - starts
    ).columns
    candidate_ranges = pa.record_batch(
        [*columns, pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.binary())],
        _FRAGMENTS_SCHEMA,
    )
    return pa.Table.from_batches(
        [candidate_ranges, *_build_fragments(block, data, offsets[:-1], runs, window)]
    )


def _build_fragments(
    source: pa.RecordBatch,
    data: np.ndarray,
    doc_starts: np.ndarray,
    runs: _Runs,
    window: int,
) -> Iterator[pa.RecordBatch]:
    """Yield runs with their text, deduplicated per batch. `doc_starts` is relative to `data`."""
    max_length = window - 1 + runs.windows.max(initial=1)
    text_view = sliding_window_view(np.pad(data, (0, max_length)), max_length)
    for batch_start in range(0, len(runs.rows), _FRAGMENTS_PER_BATCH):
        rows, starts, windows, anchors = runs.take(
            slice(batch_start, batch_start + _FRAGMENTS_PER_BATCH)
        )
        lengths = windows + window - 1
        content = text_view[starts][np.arange(max_length) < lengths[:, None]]
        run_columns = _build_runs_batch(
            source, rows, starts - doc_starts[rows], windows
        ).columns
        texts = arrays.to_binary_array(content, arrays.lengths_to_offsets(lengths))
        yield _deduplicate_fragments(
            pa.record_batch(
                [*run_columns, anchors.view(np.int64), texts], _FRAGMENTS_SCHEMA
            )
        )


def _deduplicate_fragments(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first fragment for each distinct text. The input must be in corpus order."""
    codes = fragments["text"].dictionary_encode().indices.to_numpy()
    return fragments.filter(arrays.run_start_mask(np.maximum.accumulate(codes)))


def _build_runs_batch(
    source: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, windows: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [source["rank"].take(rows), source["tie"].take(rows), starts, windows],
        _RUNS_SCHEMA,
    )


def _merge_ranges(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ranges that overlap or touch in a row; return a start mask and merged ends."""
    is_start = arrays.run_start_mask(rows) | (starts > np.roll(ends, 1))
    return is_start, ends[np.roll(is_start, -1)]


def _split_hot_anchors(
    fragments: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Reduce skew by splitting the fragments of hot anchors again with longer anchors.

    With anchors of `window - 3` bytes, fragments that share one differ in at most six bytes.
    """

    def split_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(
                [(name, "ascending") for name in ("rank", "tie", "start")]
            )
            data, offsets = arrays.to_byte_buffer(batch["text"])
            runs = _anchored_runs(data, offsets, window, max(1, window - 3))
            doc_starts = offsets[:-1] - batch["start"].to_numpy()
            yield from _build_fragments(batch, data, doc_starts, runs, window)

    counts = fragments.groupBy("anchor").count()
    hot_anchors = counts.where(
        F.col("count") > scale_capacity(fragments.sparkSession, _HOT_ANCHOR_THRESHOLD)
    )
    hot_anchors = workspace.stage(hot_anchors)
    hot_keys = HotKeys.of(hot_anchors, "anchor", "count")
    skewed, non_skewed = (
        hot_keys.join(fragments, hot_anchors, "anchor", how) for how in ("semi", "anti")
    )
    resplit = skewed.mapInArrow(split_fragments, from_arrow_schema(_FRAGMENTS_SCHEMA))
    resplit = resplit.groupBy("anchor", "text").agg(
        F.min(F.struct(*_RUNS_SCHEMA.names)).alias("first")
    )
    return non_skewed.unionByName(resplit.select("anchor", "text", "first.*"))


def _find_first_occurrences(
    window: int, shard: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows. Each anchor's rows must be in corpus order."""
    shard = _deduplicate_fragments(shard)
    data, offsets = arrays.to_byte_buffer(shard["text"])
    # A unique separator after each fragment stops common prefixes at the fragment boundary.
    separators = 257 + np.arange(len(shard))
    suffixes = suffix_array(
        np.insert(data.astype(np.int64) + 1, offsets[1:], separators)
    )

    windows = shard["windows"].to_numpy()
    rows = arrays.parent_indices(arrays.lengths_to_offsets(windows))
    positions = arrays.ranges(offsets[:-1], windows)
    window_indices = np.full(len(suffixes), -1)
    window_indices[positions + rows] = np.arange(len(positions))
    order = window_indices[suffixes]
    order = order[order >= 0]

    prefixes = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))[
        positions[order]
    ]
    first_indices = np.sort(
        np.minimum.reduceat(order, np.flatnonzero(arrays.run_start_mask(prefixes)))
    )
    rows = rows[first_indices]
    positions = positions[first_indices]
    is_start, ends = _merge_ranges(rows, positions, positions + 1)
    rows = rows[is_start]
    positions = positions[is_start]
    starts = shard["start"].to_numpy()[rows] + positions - offsets[rows]
    yield _build_runs_batch(shard, rows, starts, ends - positions)


def _remove_duplicate_spans(window: int, texts: pa.Array, marks: pa.Array) -> pa.Array:
    data, offsets = arrays.to_byte_buffer(texts)
    starts, windows, is_earliest = map(np.asarray, marks.flatten().flatten())
    starts = starts + np.repeat(offsets[:-1], pc.list_value_length(marks).fill_null(0))
    ends = starts + windows
    endpoints = arrays.distinct(np.concatenate([starts, ends]))

    def is_covered_by(run_mask: np.ndarray) -> np.ndarray:
        n_started, n_ended = (
            np.searchsorted(np.sort(positions[run_mask]), endpoints, "right")
            for positions in (starts, ends)
        )
        return n_started > n_ended

    duplicates = np.flatnonzero(
        is_covered_by(~is_earliest) & ~is_covered_by(is_earliest)
    )
    rows = np.searchsorted(offsets, endpoints[duplicates], "right") - 1
    is_start, span_ends = _merge_ranges(
        rows, endpoints[duplicates], endpoints[duplicates + 1] + window - 1
    )
    rows = rows[is_start]
    span_starts = endpoints[duplicates][is_start]

    edges = np.concatenate(
        [[0], np.column_stack([span_starts, span_ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    list_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    spans = arrays.to_struct_array(
        start=span_starts - offsets[rows], end=span_ends - offsets[rows]
    )
    kept_offsets = (
        offsets - arrays.lengths_to_offsets(span_ends - span_starts)[list_offsets]
    )
    return arrays.to_struct_array(
        removed_spans=arrays.to_list_array(spans, list_offsets),
        kept_bytes=arrays.to_binary_array(data[keep_mask], kept_offsets),
    )

"""Detect benchmark contamination, allowing for word substitutions, insertions and deletions.

Benchmark items are grouped by length. A window of each group's width slides over the document word
by word. Windows are embedded and hashed as described in `edit_sketches`, then looked up in the item
index. Every candidate is verified by exact edit distance, so there are no false positives. Windows
that share too few bigrams with a group to match are pruned before hashing, with no loss of recall.

The index is broadcast, so the search only scans the corpus. A benchmark too large to broadcast is
searched one shard at a time; each pass stages only its matches, which are joined back at the end.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    ranges,
    run_start_mask,
    slice_by_weight,
)
from kerbside.llm.batches import scale_capacity, make_text_udf
from kerbside.llm.edit_sketches import PADDING, Sketcher, find_best_match, calibrated
from kerbside.llm.lookups import with_lookup_column
from kerbside.llm.words import HashedWords, split_normalized_words
from kerbside.llm.workspace import Workspace, stage

_LEAKS_SCHEMA = "array<struct<edit_distance: long, item_id: long, end_word: long>>"
_LEAK_TYPE = pa.struct(
    {"edit_distance": pa.int64(), "item_id": pa.int64(), "end_word": pa.int64()}
)

# Window widths in words. Items longer than the maximum are indexed as several equal-length segments.
_WINDOW_WIDTHS = np.array([1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 19, 24, 30, 38, 48, 60])
_PAIR_BITS = 22
_PIECE_BITS = 22
_BENCHMARK_BYTES_PER_PASS = 2 * 2**20
_SYMBOLS_PER_BATCH = 2**20


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching settings for benchmark items.

    An item of n words matches a passage within `max_edit_share` * n word edits. Exact copies are
    always detected. Copies with the maximum number of randomly placed edits are detected at a rate
    of `recall`, and closer copies at a higher rate. Items shorter than `min_words` are too short to
    indicate contamination and never match.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.max_edit_share < 0.5
            and 0 < self.recall < 1
            and self.min_words >= 1
        ):
            raise ValueError(f"out of range: {self}")

    def allowed_edits(self, word_counts: np.ndarray) -> np.ndarray:
        return (word_counts * self.max_edit_share + 1e-9).astype(np.int64)


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Add a `leaks` column of the benchmark items (`item_id`, `text`) found in each row's `text`.

    Leaks are sorted closest first. Each has a word-level `edit_distance`, an `item_id`, and
    `end_word`, the exclusive end offset of the best match in words. Case and punctuation are
    ignored. Null and empty texts on either side never match. Duplicate items are reported once.
    """
    spark = documents_df.sparkSession
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items_df = items_df.filter(F.col("text").isNotNull()).distinct()
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    num_shards = total_bytes // scale_capacity(spark, _BENCHMARK_BYTES_PER_PASS) + 1

    def find_shard_leaks(shard_id: int) -> Column:
        shard = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard_id
        ).toArrow()
        index = spark.sparkContext.broadcast(_BenchmarkIndex(shard, config))
        return make_text_udf(spark, partial(_search_index, index), _LEAKS_SCHEMA)(
            F.make_valid_utf8("text")
        )

    if num_shards == 1:
        return documents_df.withColumn(
            "leaks", F.sort_array(F.array_distinct(find_shard_leaks(0)))
        )
    digest = F.sha2("text", 256).alias("digest")
    with Workspace(spark) as workspace:
        match_dfs = (
            workspace.stage(
                documents_df.select(
                    digest, F.explode(find_shard_leaks(shard_id)).alias("leak")
                )
            )
            for shard_id in range(num_shards)
        )
        by_digest = reduce(DataFrame.unionAll, match_dfs).groupBy("digest")
        leaks_df = stage(
            by_digest.agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
        )
    annotated_df = with_lookup_column(documents_df, "leaks", digest, leaks_df)
    return annotated_df.withColumn(
        "leaks", F.coalesce("leaks", F.array().cast(_LEAKS_SCHEMA))
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop rows whose `text` contains a benchmark item according to `find_leaks`."""
    annotated_df = find_leaks(
        documents_df.select(F.struct("*").alias("row"), "text"), benchmark_df, config
    )
    return annotated_df.filter(F.size("leaks") == 0).select("row.*")


@dataclass(frozen=True)
class _Group:
    """LSH index of the item segments that share a window width.

    Each entry packs an LSH key into its high bits and a segment ID into its low bits.
    """

    width: int
    edits: int
    sketcher: Sketcher
    entries: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, width: int, segments: list[tuple], words: HashedWords, config: MatchConfig
    ) -> "_Group":
        items, offsets, edits = np.array(segments).T
        sketcher = calibrated(width, int(edits.max()), config.recall, config.seed)
        starts = words.bounds[items] + offsets
        segment_ids = np.arange(len(items), dtype=np.uint64)
        key_batches = _window_keys(sketcher, width, words, starts)
        entries = np.concatenate(
            [(keys | segment_ids[span]).ravel() for span, keys in key_batches]
        )
        return cls(width, int(edits.max()), sketcher, np.sort(entries), items, offsets)

    def possible_starts(
        self, bigram_positions: np.ndarray, num_words: int
    ) -> np.ndarray:
        """Return the window starts followed by enough indexed bigrams to be a match.

        An edit changes at most two bigrams, which gives a lower bound on the number a match retains.
        """
        min_bigrams = self.width - 1 - 2 * self.edits
        max_length = self.width + self.edits
        if min_bigrams < 1:
            return np.arange(num_words)
        earliest = np.maximum(bigram_positions[min_bigrams - 1 :] + 2 - max_length, 0)
        latest = bigram_positions[: len(earliest)]
        earliest, latest = earliest[earliest <= latest], latest[earliest <= latest]
        earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
        return ranges(earliest, latest + 1 - earliest)

    def hits(self, words: HashedWords, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of candidates as (item index, document index, implied item start) rows."""
        for span, keys in _window_keys(self.sketcher, self.width, words, starts):
            keys = keys.ravel()
            low = np.searchsorted(self.entries, keys)
            matched = np.flatnonzero(
                (self.entries.take(low, mode="clip") ^ keys) >> _PIECE_BITS == 0
            )
            high = np.searchsorted(
                self.entries, keys[matched] | 2**_PIECE_BITS - 1, "right"
            )
            counts = high - low[matched]
            segment_ids = (
                self.entries[ranges(low[matched], counts)].view(np.int64)
                % 2**_PIECE_BITS
            )
            positions = np.repeat(
                starts[span][matched % (span.stop - span.start)], counts
            )
            positions, segment_ids = np.divmod(
                distinct(positions << _PIECE_BITS | segment_ids), 2**_PIECE_BITS
            )
            doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
            yield np.column_stack(
                [
                    self.items[segment_ids],
                    doc_indices,
                    positions - self.offsets[segment_ids],
                ]
            )


class _BenchmarkIndex:
    """Tokenised benchmark items, with a `_Group` per window width and a group bitmask per bigram."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self.ids = items["item_id"].to_pylist()
        self.words = split_normalized_words(items["text"].combine_chunks())
        self.lengths = np.diff(self.words.bounds)
        self.edits = config.allowed_edits(self.lengths)

        segments_by_width = defaultdict(list)
        for item in np.flatnonzero(self.lengths >= config.min_words):
            num_segments = -(-self.lengths[item] // _WINDOW_WIDTHS[-1])
            length = self.lengths[item] // num_segments
            # By the pigeonhole principle, some segment has at most `edits // num_segments` edits.
            segments_by_width[
                int(np.searchsorted(_WINDOW_WIDTHS, length, "right")) - 1
            ] += [
                (item, segment * length, self.edits[item] // num_segments)
                for segment in range(num_segments)
            ]
        self.groups = {
            1
            << width_index: _Group.of(
                int(_WINDOW_WIDTHS[width_index]), segments, self.words, config
            )
            for width_index, segments in segments_by_width.items()
        }
        self.groups_of_pair, bigrams = np.zeros(
            2**_PAIR_BITS, np.uint16
        ), _hash_word_pairs(self.words)
        for bit, group in self.groups.items():
            starts = self.words.bounds[group.items] + group.offsets
            self.groups_of_pair[
                bigrams[starts[:, None] + np.arange(group.width - 1)]
            ] |= bit

    def passages(self, words: HashedWords) -> Iterator[tuple[int, int, int, int]]:
        """Merge nearby hits into candidate word spans: (item index, document index, start, end)."""
        group_masks = self.groups_of_pair[_hash_word_pairs(words)]
        bigram_positions = np.flatnonzero(group_masks)
        group_masks = group_masks[bigram_positions]
        hits = [np.empty((0, 3), np.int64)]
        for bit, group in self.groups.items():
            starts = group.possible_starts(
                bigram_positions[group_masks & bit > 0], len(words.hashes)
            )
            hits += group.hits(words, starts)
        hits = np.concatenate(hits)
        items, doc_indices, starts = hits[np.lexsort(hits.T[::-1])].T
        # Pad each span: a window may be offset from the match, and edits shift the item's alignment.
        margin = self.edits[items] + np.minimum(self.lengths[items], _WINDOW_WIDTHS[-1])
        span_starts = np.maximum(starts - margin, words.bounds[doc_indices])
        span_ends = np.minimum(
            starts + self.lengths[items] + margin, words.bounds[doc_indices + 1]
        )
        is_first = (
            run_start_mask(items)
            | run_start_mask(doc_indices)
            | (span_starts > np.roll(span_ends, 1))
        )
        columns = (
            items[is_first],
            doc_indices[is_first],
            span_starts[is_first],
            span_ends[np.roll(is_first, -1)],
        )
        return zip(*(column.tolist() for column in columns), strict=True)


def _search_index(shared: Broadcast, texts: pa.Array) -> pa.Array:
    index = shared.value
    words = split_normalized_words(texts)
    best_matches = [{} for _ in range(len(texts))]
    for item, doc_index, span_start, span_end in index.passages(words):
        pattern = index.words.hashes[
            index.words.bounds[item] : index.words.bounds[item + 1]
        ]
        distance, end = find_best_match(
            pattern.tolist(), words.hashes[span_start:span_end].tolist()
        )
        leak = (
            distance,
            index.ids[item],
            span_start + end - int(words.bounds[doc_index]),
        )
        if distance < best_matches[doc_index].get(item, [index.edits[item] + 1])[0]:
            best_matches[doc_index][item] = leak
    return pa.array(
        [list(leaks.values()) for leaks in best_matches], pa.list_(_LEAK_TYPE)
    )


def _hash_word_pairs(words: HashedWords) -> np.ndarray:
    return (
        words.hashes[:-1] * GOLDEN_RATIO_64 + words.hashes[1:] >> 64 - _PAIR_BITS
    ).view(np.int64)


def _window_keys(
    sketcher: Sketcher, width: int, words: HashedWords, starts: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (slice of `starts`, LSH keys) per batch, with the low bits cleared for a segment ID."""
    ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
    for span in slice_by_weight(
        np.full(len(starts), sketcher.coins.size), _SYMBOLS_PER_BATCH
    ):
        positions = starts[span, None] + np.arange(width)
        windows = words.hashes.take(positions, mode="clip").astype(np.uint32)
        windows[positions >= ends[span, None]] = PADDING
        yield span, sketcher.keys(windows) >> _PIECE_BITS << _PIECE_BITS

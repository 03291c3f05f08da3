"""A word n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

    P(w | h) = discounted count of hw / count of h    if hw was seen
             = backoff(h) * P(w | h without its first word)    otherwise

`backoff(h)` redistributes exactly the discounted probability mass to the words not seen after h.
Nothing is pruned. Words are split on ASCII whitespace, with A to Z lower-cased; one boundary token
ends each text and is the context of its first word.

A model is a directory of two Parquet tables, partitioned by `order` and a hash `bucket`:

    grams     context, suffix, count   the keys of the n-gram without its last and first word
    backoffs  key, backoff             for each n-gram that is a context

Scoring shuffles each block's distinct n-grams to their buckets, where a task reads only its own
partitions. The model is never shuffled, broadcast or collected.
"""

import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import arrays, exchange
from kerbside.llm.batches import rebatch_by_text_size
from kerbside.llm.lookups import join_lookup, with_group_aggregates
from kerbside.llm.words import split_words
from kerbside.llm.workspace import resolve_file_system, ship_package, stage, write_table
from kerbside.sources.files import Location

# Katz treats counts above this as reliable.
_MAX_DISCOUNTED_COUNT = 5
# Reliable counts are still discounted by this much, so that every context has backoff mass.
_RESERVED_MASS = 0.01
# Absolute discount for when counts of counts are too uneven for Good-Turing, as in a tiny corpus.
_FALLBACK_DISCOUNT = 0.5

_BOUNDARY_TOKEN = arrays.GOLDEN_RATIO_64
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_TOKENS_PER_BATCH = 2**16
_SETTINGS_FILE = "model.json"
_NGRAM_COUNT_DTYPE = np.dtype([("context", "<u8"), ("suffix", "<u8"), ("count", "<u4")])
_REQUEST_DTYPE = np.dtype(exchange.SHORT_KEY_FIELDS)
_COUNT_DTYPE = np.dtype([("count", "<i8")])
_COUNT_AND_BACKOFF_DTYPE = np.dtype([("count", "<i8"), ("backoff", "<f8")])
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class KatzModel:
    """`discounts[n - 1][c]` is the discount for count c at order n; higher counts use the last one.

    The discounted unigram mass is spread evenly over `unseen_words` out-of-vocabulary words: the
    vocabulary size, or more if an unseen word would otherwise be more likely than a singleton.
    """

    path: str
    order: int
    buckets: int
    tokens: int
    vocabulary: int
    discounts: list[list[float]]
    unseen_mass: float
    unseen_words: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        return cls(
            **json.loads(Location(spark, path).read_text(_SETTINGS_FILE))
            | {"path": path}
        )

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts - np.take(self.discounts[order - 1], counts, mode="clip")

    def discount_column(self, order: int) -> Column:
        index = F.least("count", F.lit(_MAX_DISCOUNTED_COUNT + 1)).cast("int")
        return F.lit(self.discounts[order - 1])[index]

    def answer_type(self, order: int) -> np.dtype:
        return _COUNT_AND_BACKOFF_DTYPE if order < self.order else _COUNT_DTYPE


def train(documents: DataFrame, path: str, order: int = 2) -> KatzModel:
    """Train on the `text` column and write the model to a new directory shared by all executors.

    Null text is treated as empty, and duplicate rows are each counted. With no input rows, the
    model assigns every text a probability of 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = documents.sparkSession
    texts = documents.select(F.col("text").cast("string"))
    ship_package(spark)
    buckets = exchange.count_buckets(texts, _TEXT_BYTES_PER_BUCKET)
    count_ngrams = partial(
        _count_block_ngrams, order, buckets, exchange.block_bytes(spark)
    )
    ngrams = (
        texts.mapInArrow(count_ngrams, exchange.CELL_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda cells: _merge_counts(buckets, cells),
            "context long, suffix long, count long, order int, bucket int",
        )
    )
    ngrams = write_table(ngrams, f"{path}/grams", "order", "bucket")
    model = _estimate_model(ngrams, path, order, buckets)
    _write_backoffs(ngrams, model)
    Location(spark, path).create_text(_SETTINGS_FILE, json.dumps(asdict(model)))
    return model


def score(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Score each (`doc_id`, `text`) row. Null text is treated as empty, i.e. one boundary token.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (the text's log10
    probability) and `base_score` (the same under a unigram model with add-0.5 smoothing).
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    steps = (
        partial(step, model) for step in (_build_requests, _lookup_ngrams, _score_block)
    )
    return stage(exchange.query_buckets(texts, _REQUEST_DTYPE, *steps, _SCORES_SCHEMA))


class _NGrams(NamedTuple):
    """The n-grams of one order, each with its last token's index, context key and suffix key."""

    order: int
    ends: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray

    def keys(self) -> np.ndarray:
        return _ngram_key(self.order, self.contexts, self.suffixes)


def _ngram_key(order: int, context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Compute an n-gram's key. The bit rotation varies by order so inner words do not cancel."""
    return (context << order | context >> 64 - order) ^ suffix


def _ngram_key_column(order: int) -> Column:
    rotated = F.shiftleft("context", order).bitwiseOR(
        F.shiftrightunsigned("context", 64 - order)
    )
    return rotated.bitwiseXOR(F.col("suffix"))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all tokens, prefixed with a boundary token, and per-text offsets that exclude it."""
    words, offsets = split_words(texts)
    return np.insert(words, offsets, _BOUNDARY_TOKEN), offsets + np.arange(len(offsets))


def _iter_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, highest: int
) -> Iterator[_NGrams]:
    """Yield the n-grams of each order. None extends back past the boundary before its text."""
    keys = tokens
    is_valid_end = np.ones(len(tokens) - 1, bool)
    yield _NGrams(
        1,
        np.arange(len(is_valid_end)),
        np.zeros(len(is_valid_end), np.uint64),
        tokens[1:],
    )
    for order in range(2, highest + 1):
        ends = np.flatnonzero(is_valid_end)
        yield _NGrams(order, ends, keys[:-1][ends], keys[1:][ends])
        keys = np.concatenate([keys[:1], _ngram_key(order, keys[:-1], keys[1:])])
        is_valid_end[np.minimum(offsets[:-1] + order - 2, offsets[1:] - 1)] = False


def _partition_ids(order: int, keys: np.ndarray, buckets: int) -> np.ndarray:
    return order * buckets + exchange.assign_buckets(keys, buckets)


def _count_block_ngrams(
    highest: int, buckets: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_text_size(batches, block_bytes):
        for ngrams in _iter_ngrams(*_tokenize(block["text"]), highest):
            yield _pack_ngram_counts(ngrams, buckets)


def _pack_ngram_counts(ngrams: _NGrams, buckets: int) -> pa.RecordBatch:
    keys = ngrams.keys()
    sort_idx = arrays.stable_argsort(keys)
    run_offsets = arrays.run_offsets(keys[sort_idx])
    first_idx = sort_idx[run_offsets[:-1]]
    records = np.empty(len(first_idx), _NGRAM_COUNT_DTYPE)
    records["context"], records["suffix"] = (
        ngrams.contexts[first_idx],
        ngrams.suffixes[first_idx],
    )
    records["count"] = np.diff(run_offsets)
    return exchange.pack_records(
        _partition_ids(ngrams.order, keys[first_idx], buckets), records
    )


def _merge_counts(buckets: int, cells: pa.Table) -> pa.Table:
    order, bucket = divmod(cells["bucket"][0].as_py(), buckets)
    records, _ = exchange.unpack_records(cells, _NGRAM_COUNT_DTYPE)
    keys, inverse = arrays.factorise(
        _ngram_key(order, records["context"], records["suffix"])
    )
    contexts = np.empty_like(keys)
    contexts[inverse] = records["context"]
    # Sort by context so that repeated values compress well in Parquet.
    sort_idx = arrays.stable_argsort(contexts)
    return pa.table(
        {
            "context": contexts[sort_idx].view(np.int64),
            "suffix": _ngram_key(order, contexts, keys)[sort_idx].view(np.int64),
            "count": np.bincount(inverse, records["count"])[sort_idx].astype(np.int64),
            "order": np.full(len(sort_idx), order, np.int32),
            "bucket": np.full(len(sort_idx), bucket, np.int32),
        }
    )


def _estimate_model(
    ngrams: DataFrame, path: str, order: int, buckets: int
) -> KatzModel:
    capped_count = F.least("count", F.lit(_MAX_DISCOUNTED_COUNT + 2))
    histogram = (
        ngrams.groupBy("order", capped_count)
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    counts_of_counts = [
        {count: n_ngrams for n, count, n_ngrams, _ in histogram if n == k + 1}
        for k in range(order)
    ]
    discounts = [
        _good_turing_discounts(order_counts) for order_counts in counts_of_counts
    ]
    n_tokens = sum(total for n, *_, total in histogram if n == 1)
    vocab_size = sum(counts_of_counts[0].values())
    total_discount = sum(
        n_words * discounts[0][min(count, _MAX_DISCOUNTED_COUNT + 1)]
        for count, n_words in sorted(counts_of_counts[0].items())
    )
    unseen_words = max(vocab_size, math.ceil(total_discount / (1 - discounts[0][1])), 1)
    unseen_mass = total_discount / n_tokens if n_tokens else 1.0
    return KatzModel(
        path, order, buckets, n_tokens, vocab_size, discounts, unseen_mass, unseen_words
    )


def _good_turing_discounts(counts_of_counts: Mapping[int, int]) -> list[float]:
    """Return the discount for each count, scaled as in Katz to total the singletons' mass."""
    mass = [
        count * counts_of_counts.get(count, 0)
        for count in range(_MAX_DISCOUNTED_COUNT + 2)
    ]
    discounts = [0.0]
    for count in range(1, _MAX_DISCOUNTED_COUNT + 1):
        can_estimate = mass[count] and mass[1] > mass[-1]
        discount_rate = (
            (1 - mass[count + 1] / mass[count]) / (1 - mass[-1] / mass[1])
            if can_estimate
            else 0
        )
        discounts.append(
            count * discount_rate if 0 < discount_rate < 1 else _FALLBACK_DISCOUNT
        )
    return [*discounts, _RESERVED_MASS]


def _write_backoffs(ngrams: DataFrame, model: KatzModel) -> None:
    """Write the backoff weights. A seen n-gram's suffix was also seen, so it needs no backoff."""
    for order in range(1, model.order):
        lower_order, higher_order = (
            ngrams.filter(F.col("order") == n).select("context", "suffix", "count")
            for n in (order, order + 1)
        )
        if order == 1:
            lower_order = lower_order.withColumn("total", F.lit(model.tokens))
        else:
            lower_order = with_group_aggregates(
                lower_order, "context", F.sum("count").alias("total")
            )
        probability = (F.col("count") - model.discount_column(order)) / F.col("total")
        suffixes = lower_order.select(
            _ngram_key_column(order).alias("suffix"), probability.alias("shorter")
        )
        backoff_mass = F.sum(model.discount_column(order + 1)) / F.sum("count")
        backoffs = (
            join_lookup(higher_order, suffixes, "suffix")
            .groupBy(F.col("context").alias("key"))
            .agg((backoff_mass / (1 - F.sum("shorter"))).alias("backoff"))
            .withColumn("bucket", exchange.bucket_column("key", model.buckets))
        )
        write_table(
            backoffs.repartition("bucket"),
            f"{model.path}/backoffs/order={order}",
            "bucket",
        )


def _distinct_keys(
    model: KatzModel, tokens: np.ndarray, offsets: np.ndarray
) -> dict[int, np.ndarray]:
    return {
        ngrams.order: arrays.distinct(ngrams.keys())
        for ngrams in _iter_ngrams(tokens, offsets, model.order)
    }


def _build_requests(
    model: KatzModel, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    keys_by_order = _distinct_keys(model, *_tokenize(block["text"]))
    partitions = [
        _partition_ids(order, keys, model.buckets)
        for order, keys in keys_by_order.items()
    ]
    requests = [
        exchange.to_short_key_records(keys, _REQUEST_DTYPE)
        for keys in keys_by_order.values()
    ]
    return np.concatenate(partitions), np.concatenate(requests)


def _lookup_ngrams(
    model: KatzModel, partition: int, questions: np.ndarray
) -> np.ndarray:
    order, bucket = divmod(partition, model.buckets)
    query_keys, inverse = arrays.factorise(exchange.extract_short_keys(questions))
    partition_dir = f"order={order}/bucket={bucket}"

    def lookup_values(keys: np.ndarray, values: np.ndarray, default: int) -> np.ndarray:
        stored_keys = exchange.extract_short_keys(
            exchange.to_short_key_records(keys, _REQUEST_DTYPE)
        )
        sort_idx = arrays.stable_argsort(stored_keys)
        stored_keys = np.append(stored_keys[sort_idx], -1)
        values = np.append(values[sort_idx], default)
        positions = np.searchsorted(stored_keys[:-1], query_keys)
        return np.where(
            stored_keys[positions] == query_keys, values[positions], default
        )[inverse]

    responses = np.empty(len(questions), model.answer_type(order))
    contexts, suffixes, counts = _read_partition(
        f"{model.path}/grams/{partition_dir}", "context", "suffix", "count"
    )
    keys = _ngram_key(order, contexts.view(np.uint64), suffixes.view(np.uint64))
    responses["count"] = lookup_values(keys, counts, 0)
    if order < model.order:
        keys, backoffs = _read_partition(
            f"{model.path}/backoffs/{partition_dir}", "key", "backoff"
        )
        responses["backoff"] = lookup_values(keys.view(np.uint64), backoffs, 1)
    return responses


def _read_partition(partition: str, *columns: str) -> list[np.ndarray]:
    """Read columns from one table partition. An empty partition has no directory."""
    filesystem, path = resolve_file_system(partition)
    chunks = [[np.empty(0, np.int64)] * len(columns)]
    for entry in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if entry.extension == "parquet":
            with pq.ParquetFile(entry.path, filesystem=filesystem) as file:
                table = file.read(columns, use_threads=False)
            chunks.append([table[name].to_numpy() for name in columns])
    return list(map(np.concatenate, zip(*chunks, strict=True)))


def _score_block(
    model: KatzModel, block: pa.RecordBatch, answered: np.ndarray
) -> pa.Table:
    """Score a block in small batches. `answered` holds the subset of the model that it needs."""
    tokens, offsets = _tokenize(block["text"])
    model_subset = {}
    for order, keys in _distinct_keys(model, tokens, offsets).items():
        dtype = model.answer_type(order)
        responses, answered = np.split(answered, [len(keys) * dtype.itemsize])
        model_subset[order] = keys, responses.view(dtype)
    scored_batches = []
    for span in arrays.slice_by_weight(np.diff(offsets), _TOKENS_PER_BATCH):
        batch_offsets = offsets[span.start : span.stop + 1]
        scores = _compute_scores(
            model,
            model_subset,
            tokens[batch_offsets[0] : batch_offsets[-1] + 1],
            batch_offsets - batch_offsets[0],
        )
        scored_batches.append(
            pa.record_batch({"doc_id": block["doc_id"][span], **scores})
        )
    return pa.Table.from_batches(scored_batches)


def _compute_scores(
    model: KatzModel,
    model_subset: Mapping[int, tuple],
    tokens: np.ndarray,
    offsets: np.ndarray,
) -> dict[str, np.ndarray]:
    # Per order, the count and backoff of the n-gram that ends at each token; entry 0 is a boundary.
    counts, backoffs = {}, {}
    for ngrams in _iter_ngrams(tokens, offsets, model.order):
        (keys, responses), (query_keys, inverse) = model_subset[
            ngrams.order
        ], arrays.factorise(ngrams.keys())
        responses = responses[np.searchsorted(keys, query_keys)]
        for name, values_by_order, default in (
            ("count", counts, 0),
            ("backoff", backoffs, 1.0),
        ):
            if name in responses.dtype.names:
                values = values_by_order[ngrams.order] = np.full(len(tokens), default)
                values[1:][ngrams.ends] = responses[name][inverse]
                values[0] = values[-1]

    def compute_probs(order: int, positions: np.ndarray) -> np.ndarray:
        """Return the probability of each token at `positions`, given the previous `order - 1`."""
        seen = counts[order][positions] > 0
        probs = np.empty(len(positions))
        seen_idx = positions[seen]
        unseen_idx = positions[~seen]
        total = counts[order - 1][seen_idx - 1] if order > 1 else model.tokens
        probs[seen] = model.discounted(order, counts[order][seen_idx]) / total
        if order > 1:
            probs[~seen] = backoffs[order - 1][unseen_idx - 1] * compute_probs(
                order - 1, unseen_idx
            )
        else:
            probs[~seen] = model.unseen_mass / model.unseen_words
        return probs

    probs = compute_probs(model.order, np.arange(1, len(tokens)))
    word_counts = counts[1][1:]
    unigram_probs = (word_counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
    return {
        "n_tokens": np.diff(offsets),
        "n_known": arrays.sums(word_counts > 0, offsets, np.int64),
        "base_score": arrays.sums(np.log10(unigram_probs), offsets),
        "score": arrays.sums(np.log10(probs), offsets),
    }

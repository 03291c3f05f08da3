"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded
sample with FTRL-Proximal (McMahan et al., 2013), whose L1 penalty leaves most of them at zero.
Probabilities are calibrated by temperature scaling on a held-out set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    ROW_BYTES,
    distinct,
    parent_indices,
    run_offsets,
    stable_argsort,
    slice_by_weight,
    to_struct_array,
    sums,
    text_sizes,
)
from kerbside.llm.batches import make_text_udf
from kerbside.llm.workspace import ship_package

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
# Keep batches small enough that a text index and a feature index can be packed into 32 bits.
_TEXT_BYTES_PER_BATCH = 2**17
_MIN_EXCERPT_CHARS = 12
_ROWS_PER_STEP = 32
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the language classifier.

    Weights are fitted on at most `sample_rows` excerpts of at most `excerpt_chars` characters.
    `alpha` and `beta` set FTRL's per-weight learning rate; `l1` and `l2` are elastic net penalties.
    """

    sample_rows: int = 16_000
    excerpt_chars: int = 2_000
    epochs: int = 2
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    seed: int = 0


class _SparseVectors(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights_per_entry: np.ndarray) -> np.ndarray:
        return sums(weights_per_entry * self.values[:, None], self.bounds, np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `weights[slots[feature]]` has one weight per language; all unused features share slot 0.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `lang_pred` and `score` for each text."""
        predictions = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        for span in _batch_slices(texts) if self.languages else ():
            vectors = _tf_idf(texts[span], self.idf)
            logits = vectors.times(self.weights[self.slots[vectors.features]])
            probs = _softmax(logits / self.temperature)
            predictions[span], scores[span] = probs.argmax(axis=1) + 1, probs.max(
                axis=1
            )
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        labels = pa.array([UNDETERMINED, *self.languages])
        return to_struct_array(
            lang_pred=labels.take(predictions * has_letter), score=scores * has_letter
        )


def train(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on rows with a non-null `lang` and at least one letter in `text`.

    If there are no such rows, return an empty model that predicts `und` for every text.
    """
    labelled_df = documents.select(
        "lang", F.make_valid_utf8("text").alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    lang_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(lang_counts))
    slots = np.zeros(_NUM_FEATURES, np.int32)
    if not languages:
        return LanguageModel(
            (), np.ones(_NUM_FEATURES, np.float32), slots, np.zeros((1, 0)), 1.0
        )

    inverse_freq = (1 + sum(lang_counts.values())) / (
        1 + _document_frequencies(labelled_df)
    )
    idf = (1 + np.log(inverse_freq)).astype(np.float32)
    texts, labels = _sample_excerpts(labelled_df, lang_counts, config)
    one_hot = np.eye(len(languages), dtype=np.float32)[
        [languages.index(lang) for lang in labels]
    ]
    batches = [
        (_tf_idf(texts[i : i + _ROWS_PER_STEP], idf), one_hot[i : i + _ROWS_PER_STEP])
        for i in range(0, len(texts), _ROWS_PER_STEP)
    ]
    held_out = batches[: len(batches) // 6]
    train_batches = batches[len(batches) // 6 :]
    features, weights = _fit(train_batches, config)
    nonzero = weights.any(axis=1)
    slots[features[nonzero]] = 1 + np.arange(nonzero.sum())
    weights = np.vstack([np.zeros((1, len(languages)), np.float32), weights[nonzero]])
    calibration_batches = [
        (vectors.times(weights[slots[vectors.features]]), targets)
        for vectors, targets in held_out
    ]
    return LanguageModel(
        languages, idf, slots, weights, _fit_temperature(calibration_batches)
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, using the full `text`.

    Null texts and texts without letters get `und` with a score of 0. Texts in a script not seen
    during training get a uniform distribution over the languages, and therefore a low score.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    scored_df = documents.withColumn("score", predict_udf(F.make_valid_utf8("text")))
    return scored_df.withColumns(
        {name: F.col("score")[name] for name in ("lang_pred", "score")}
    )


def filter_known_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows whose `text` is in a known language with a probability of at least `min_score`."""
    scored_df = identify_language(
        documents.select(F.struct("*").alias("row"), "text"), model
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return scored_df.filter(is_confident).select("row.*")


def _batch_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_weight(text_sizes(texts) + ROW_BYTES, _TEXT_BYTES_PER_BATCH)


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count hashed n-grams per text, after lowercasing and padding both ends with a space."""
    padded = [f" {text or ''} ".lower() for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lengths = np.array(list(map(len, padded)))
    first_keys = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
    row_prefixes = np.repeat(first_keys[:-1], lengths)
    ends = np.cumsum(lengths)

    keys = np.empty((_MAX_NGRAM_LENGTH, len(code_points)), np.uint32)
    hashes = np.zeros_like(code_points)
    for offset, ngram_keys in enumerate(keys):
        hashes[: len(hashes) - offset] += code_points[offset:]
        hashes *= 0x9E3779B1
        hashes ^= hashes >> 15
        np.bitwise_or(row_prefixes, hashes & _NUM_FEATURES - 1, out=ngram_keys)
        # N-grams that run past the end of their text get a sentinel key that sorts last.
        ngram_keys[(ends[:, None] - np.arange(1, offset + 1)).ravel()] = first_keys[-1]
    keys = keys.ravel()
    keys.sort()
    runs = run_offsets(keys[: np.searchsorted(keys, first_keys[-1])])
    keys = keys[runs[:-1]]
    features = (keys & _NUM_FEATURES - 1).astype(np.int64)
    return _SparseVectors(features, np.diff(runs), np.searchsorted(keys, first_keys))


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    """Return L2-normalised TF-IDF vectors.

    Counts are not scaled sublinearly, so each language is weighted by its share of the text.
    """
    features, counts, offsets = _count_ngrams(texts)
    values = counts.astype(np.float32) * idf[features]
    norms = np.sqrt(sums(values * values, offsets))
    return _SparseVectors(
        features, values / np.repeat(norms, np.diff(offsets)), offsets
    )


def _document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for span in _batch_slices(batch["text"]):
                np.add.at(counts, _count_ngrams(batch["text"][span]).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    ship_package(labelled_df.sparkSession)
    partial_df = labelled_df.select("text").mapInArrow(
        count_partition, "feature long, texts long"
    )
    totals = partial_df.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    return np.bincount(totals["feature"], totals["texts"], _NUM_FEATURES)


def _sample_excerpts(
    labelled_df: DataFrame, lang_counts: dict, config: TrainingConfig
) -> tuple[pa.Array, list[str]]:
    """Return shuffled excerpts and their labels, balanced across languages where data allows.

    Excerpt lengths are log-uniform: full texts are too easy to classify, so they provide little
    training signal for short texts and no errors to calibrate on.
    """

    def uniform(salt: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64("draw", F.lit(salt)), 11) / 2.0**53

    lang_count = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    scale = F.pow(config.excerpt_chars / _MIN_EXCERPT_CHARS, uniform("length"))
    length = (_MIN_EXCERPT_CHARS * scale).cast("int")
    start = 1 + (
        uniform("start") * F.greatest(F.length("text") - length, F.lit(0))
    ).cast("int")
    rows = (
        labelled_df.withColumn("draw", F.xxhash64("text", F.lit(config.seed)))
        .withColumn("turn", uniform("turn") * lang_count)
        .filter(F.col("turn") <= config.sample_rows / len(lang_counts))
        .select("turn", "lang", F.col("text").substr(start, length).alias("text"))
        .distinct()
        .orderBy("turn", "lang")
        .limit(config.sample_rows)
        .collect()
    )
    np.random.default_rng(config.seed).shuffle(rows)
    return pa.array([row.text for row in rows], pa.string()), [row.lang for row in rows]


def _fit(
    batches: list[tuple[_SparseVectors, np.ndarray]], config: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Run mini-batch FTRL-Proximal and return the observed features and their weights."""
    if not batches:
        return np.empty(0, np.int64), np.empty((0, 1), np.float32)
    features = distinct(np.concatenate([vectors.features for vectors, _ in batches]))
    linear_acc = np.zeros((len(features), batches[0][1].shape[1]), np.float32)
    grad_sq_sum = np.zeros_like(linear_acc)

    def compute_weights(slots: np.ndarray | slice) -> np.ndarray:
        thresholded = (
            np.clip(linear_acc[slots], -config.l1, config.l1) - linear_acc[slots]
        )
        inverse_lr = (config.beta + np.sqrt(grad_sq_sum[slots])) / config.alpha
        return thresholded / (inverse_lr + config.l2)

    for vectors, targets in batches * config.epochs:
        order = stable_argsort(vectors.features)
        runs = run_offsets(vectors.features[order])
        slots = np.searchsorted(features, vectors.features[order[runs[:-1]]])
        weights = compute_weights(slots)
        weights_per_entry = np.empty((len(order), weights.shape[1]), np.float32)
        weights_per_entry[order] = np.repeat(weights, np.diff(runs), axis=0)
        errors = (_softmax(vectors.times(weights_per_entry)) - targets).astype(
            np.float32
        )
        gradient = sums(
            errors[parent_indices(vectors.bounds)[order]] * vectors.values[order, None],
            runs,
        )
        new_grad_sq_sum = grad_sq_sum[slots] + gradient * gradient
        sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum[slots])) / config.alpha
        linear_acc[slots] += gradient - sigma * weights
        grad_sq_sum[slots] = new_grad_sq_sum
    return features, compute_weights(slice(None))


def _fit_temperature(batches: list[tuple[np.ndarray, np.ndarray]]) -> float:
    """Return the temperature that minimises the Brier score.

    The Brier score is more robust to a few mislabelled rows than log loss. Labels are smoothed
    with a pseudo-count of one, in case the model made no errors.
    """
    if not batches:
        return 1.0
    logits, one_hot = (np.vstack(parts) for parts in zip(*batches, strict=True))
    targets = (one_hot * len(one_hot) + 1 / one_hot.shape[1]) / (len(one_hot) + 1)
    losses = [np.square(_softmax(logits / t) - targets).sum() for t in _TEMPERATURES]
    return float(_TEMPERATURES[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

"""Embedding deduplication using binary quantisation with error bounds (RaBitQ; Gao and Long, 2024).

Each unit vector is randomly rotated and encoded as its sign bits plus a correction factor, the
inner product of the code and the vector. Dividing a query's inner product with the code by that
factor gives an unbiased estimate of cosine similarity with a known confidence bound. Only pairs
whose upper bound reaches the threshold are recomputed in double precision.

Identical vectors are deduplicated before comparison. If a label fits in a few tasks, all its pairs
are estimated. Larger labels are first bucketed by random-hyperplane LSH, with enough independent
bands to meet the configured false negative rate at the threshold. Skewed buckets are split into
tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm import arrays, links
from kerbside.llm.batches import replicate_to_tiles, scale_capacity
from kerbside.llm.lookups import with_group_aggregates
from kerbside.llm.workspace import Workspace, ship_package, stage

_VECTORS_PER_PART = 4_096
# With fewer bits, the bands together produce nearly as many pairs as a brute-force comparison.
_MIN_BAND_BITS = 4
_QUERIES_PER_BATCH = 256
_BUCKET_COLUMNS = ["label", "dimensions", "band", "bucket"]


@dataclass(frozen=True)
class SearchConfig:
    """Cosine similarity search settings.

    `confidence` is the width of the error bound in standard deviations for an unrelated pair.
    Similar pairs vary far less: at a cosine of 0.98, the default exceeds twelve standard deviations.
    `band_miss` is the probability that a pair at the threshold shares no bucket in a large label.
    """

    threshold: float = 0.98
    confidence: float = 2.5
    band_miss: float = 1e-6
    seed: int = 0


def link_similar(
    vectors_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) that share a label and meet the cosine threshold.

    Returns one row per input row: `vec_id`, `n_links` (number of directly linked rows),
    `component_id` (minimum ID in the connected component) and `kept` (whether that is the row's ID).

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions never link. Duplicate rows link to each
    other. Rows with a null ID link normally, but null is never chosen as a component's ID.
    """
    spark = vectors_df.sparkSession
    vector = F.col("embedding")
    ship_package(spark)
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    is_valid = (
        F.col("label").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "label", vector)), 16, "0")
        for salt in (1, 2)
    )
    keyed_df = vectors_df.select("vec_id", "label", "embedding").withColumn(
        "node", F.when(is_valid, F.unhex(F.concat(*hex_hashes)))
    )
    with Workspace(spark) as workspace:
        first_values = (F.first(name).alias(name) for name in ("label", "embedding"))
        nodes_df = (
            keyed_df.filter(is_valid)
            .groupBy("node")
            .agg(F.count("*").alias("copies"), *first_values)
        )
        quantized_df = workspace.stage(
            _with_codes(_with_bands(workspace.stage(nodes_df), config), config)
        )
        links_df = (
            _build_tiles(quantized_df)
            .groupBy(*_BUCKET_COLUMNS, "tile")
            .applyInArrow(lambda tile: _compare_tile(config, tile), links.LINK_SCHEMA)
        )
        components_df = links.with_components(
            stage(keyed_df.select("vec_id", "node")), "vec_id", links_df
        )
    is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return components_df.select(
        "vec_id", "n_links", "component_id", is_canonical.alias("kept")
    )


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """L2-normalise and randomly rotate vectors, rounding the dimension up to a multiple of 64."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors.astype(np.float32) @ _rotation_matrix(vectors.shape[1], seed)


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factor of each rotated vector."""
    return (
        np.packbits(rotated > 0, axis=1),
        np.abs(rotated).sum(axis=1) / rotated.shape[1] ** 0.5,
    )


def build_cosine_estimators(
    codes: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an estimator vector and its standard deviation for each code.

    The dot product of a rotated query and an estimator approximates the cosine similarity.
    """
    signs = 2 * np.unpackbits(codes, axis=1).astype(np.float32) - 1
    num_bits = signs.shape[1]
    std_devs = np.sqrt(np.maximum(1 - factors**2, 0) / (num_bits - 1)) / factors
    return signs / (factors[:, None] * num_bits**0.5), std_devs


@lru_cache(maxsize=4)
def _rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    gaussian = np.random.default_rng(seed).standard_normal(
        (-(-dimensions // 64) * 64, dimensions)
    )
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(np.diag(r))).T.astype(np.float32)


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack same-dimension vectors as doubles, scaled by powers of two so squares cannot overflow."""
    vectors = np.asarray(embeddings.flatten(), np.float64).reshape(len(embeddings), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _with_bands(nodes_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Add the LSH parameters for each row's label: `bits` per bucket key and number of `bands`."""
    required_bits = F.ceil(
        F.log2(
            F.col("count") / scale_capacity(nodes_df.sparkSession, _VECTORS_PER_PART)
        )
    )
    bits = F.when(required_bits >= _MIN_BAND_BITS, required_bits).otherwise(0)
    collision_prob = F.pow(1 - float(np.arccos(config.threshold)) / np.pi, bits)
    bands = F.when(
        collision_prob < 1,
        F.ceil(float(np.log(config.band_miss)) / F.log1p(-collision_prob)),
    )
    counted_df = with_group_aggregates(nodes_df, "label", F.count("*").alias("count"))
    return counted_df.withColumns({"bits": bits, "bands": bands.otherwise(1)})


def _with_codes(nodes_df: DataFrame, config: SearchConfig) -> DataFrame:
    schema = "code binary, factor float, buckets array<long>"
    quantize_udf = F.arrow_udf(
        lambda *columns: _quantize_embeddings(config.seed, *columns), schema
    )
    quantized_df = nodes_df.withColumn(
        "coded", quantize_udf("embedding", "bits", "bands")
    )
    return quantized_df.select("node", "copies", "label", "embedding", "coded.*")


def _quantize_embeddings(
    seed: int, embeddings: pa.Array, bits: pa.Array, bands: pa.Array
) -> pa.Array:
    shapes = np.column_stack([pc.list_value_length(embeddings), bits, bands])
    shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
    chunks = []
    for shape_id, (dimensions, key_bits, num_bands) in enumerate(shapes):
        vectors = _to_scaled_matrix(embeddings.filter(shape_ids == shape_id))
        codes, factors = encode(rotate(vectors, seed))
        buckets = np.zeros((len(vectors), num_bands), np.int64)
        rng = np.random.default_rng([seed, 1])
        for hyperplanes in rng.standard_normal((key_bits, dimensions, num_bands)):
            buckets = 2 * buckets + (vectors @ hyperplanes > 0)
        row_offsets = np.arange(len(vectors) + 1)
        chunks.append(
            arrays.to_struct_array(
                code=arrays.to_binary_array(
                    codes.ravel(), row_offsets * codes.shape[1]
                ),
                factor=factors,
                buckets=arrays.to_list_array(buckets.ravel(), row_offsets * num_bands),
            )
        )
    return pa.concat_arrays(chunks).take(
        np.argsort(np.argsort(shape_ids, kind="stable"))
    )


def _build_tiles(quantized_df: DataFrame) -> DataFrame:
    bucketed_df = quantized_df.select(
        "*",
        F.size("embedding").alias("dimensions"),
        F.posexplode("buckets").alias("band", "bucket"),
    )
    num_salts = F.ceil(
        F.count("*") / scale_capacity(quantized_df.sparkSession, _VECTORS_PER_PART)
    )
    prior_buckets = F.slice("buckets", 1, F.col("band"))
    bucketed_df = bucketed_df.withColumns(
        {"buckets": prior_buckets, "crowd": F.xxhash64(*_BUCKET_COLUMNS)}
    )
    return replicate_to_tiles(
        with_group_aggregates(bucketed_df, "crowd", num_salts.alias("parts")),
        F.col("parts"),
        "node",
    )


def _compare_tile(config: SearchConfig, tile: pa.Table) -> pa.Table:
    nodes = arrays.to_byte_buffer(tile["node"])[0].view(links.NODE_DTYPE)
    copies = tile["copies"].to_numpy()
    return pa.table(
        links.to_record_batch(
            links.summarise_links(nodes, copies, _find_similar_pairs(config, tile))
        )
    )


def _find_similar_pairs(
    config: SearchConfig, tile: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    side = tile["side"].to_numpy()
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    queries = np.flatnonzero(side <= 0)
    targets = np.flatnonzero(side >= 0)
    codes = arrays.to_byte_buffer(tile["code"])[0].reshape(len(tile), -1)
    estimators, std_devs = build_cosine_estimators(
        codes[targets], tile["factor"].to_numpy()[targets]
    )
    min_estimate = config.threshold - config.confidence * std_devs
    rotated = rotate(vectors, config.seed)
    norms = np.linalg.norm(vectors, axis=1)
    prior_buckets = np.asarray(tile["buckets"].combine_chunks().flatten()).reshape(
        len(tile), -1
    )

    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        query_batch = queries[start : start + _QUERIES_PER_BATCH]
        is_candidate = rotated[query_batch] @ estimators.T >= min_estimate
        a, b = np.divmod(np.flatnonzero(is_candidate), max(len(targets), 1))
        a, b = query_batch[a], targets[b]
        dedup_mask = (a < b) | (side[a] != side[b])
        # Emit each pair only in the first band where it shares a bucket.
        for buckets in prior_buckets.T:
            dedup_mask &= buckets[a] != buckets[b]
        a, b = a[dedup_mask], b[dedup_mask]
        (unique_a, inverse_a), (unique_b, inverse_b) = arrays.factorise(
            a
        ), arrays.factorise(b)
        dot_products = (vectors[unique_a] @ vectors[unique_b].T)[inverse_a, inverse_b]
        is_similar = dot_products / (norms[a] * norms[b]) >= config.threshold
        yield a[is_similar], b[is_similar]

"""Test that binary codes give unbiased cosine estimates and links match an all-pairs search."""

from collections import Counter

import numpy as np
import pytest

from kerbside.llm import embedding_dedup, queries
from kerbside.llm.batches import BATCH_SCALE_KEY
from tests.llm.corpora import connected_components, table

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_adversarial_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(12, 48))
    large_cluster = centroids[0] + rng.normal(size=(120, 48)) * 0.15
    small_clusters = centroids.repeat(8, axis=0) + rng.normal(size=(96, 48)) * 0.14
    chain = centroids[1] + np.cumsum(rng.normal(size=(40, 48)) * 0.15, axis=0)
    vectors = np.vstack(
        [
            large_cluster,
            small_clusters,
            chain,
            [centroids[2]] * 20,
            [centroids[2] * 1e300],
        ]
    ).tolist()
    vectors += 2 * [
        None,
        [],
        [0.0] * 48,
        [None, 1.0],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [3.0, 4.0],
        [1.0],
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector, None if vec_id % 41 == 0 else int(vec_id % 9 == 0))
        for vec_id, vector in zip(ids, vectors, strict=True)
    ]
    return [*rows, *rows[:2], (None, vectors[5], 0)]


def brute_force(rows: list[tuple]) -> Counter:
    def to_unit_vector(vector: list | None) -> np.ndarray | None:
        values = np.array(vector or [0], float)
        if not (np.isfinite(values).all() and values.any()):
            return None
        values /= np.abs(values).max()
        return values / np.linalg.norm(values)

    def is_linked(a: int, b: int) -> bool:
        is_valid = (
            labels[a] is not None
            and unit_vectors[a] is not None
            and unit_vectors[b] is not None
        )
        is_comparable = is_valid and (labels[a], len(unit_vectors[a])) == (
            labels[b],
            len(unit_vectors[b]),
        )
        return is_comparable and unit_vectors[a] @ unit_vectors[b] >= 0.98

    ids, vectors, labels = zip(*rows, strict=True)
    unit_vectors = list(map(to_unit_vector, vectors))
    return Counter(
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, n_links, component_id in zip(
            ids, *connected_components(ids, is_linked), strict=True
        )
    )


@pytest.mark.parametrize(
    "scale", [1, 0.015, 0.004], ids=["one task", "tiles", "bands and tiles"]
)
def test_links_match_brute_force(spark, in_small_portions, scale):
    spark.conf.set(BATCH_SCALE_KEY, str(scale))
    rows = make_adversarial_rows()
    actual = embedding_dedup.link_similar(table(spark, rows, SCHEMA)).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows)


def test_cosine_estimates_are_unbiased_and_within_error_bound():
    pair = np.array([[1.0, 0.0], [0.6, 0.8]]).repeat(32, axis=1)
    errors, bounds = [], []
    for seed in range(400):
        stored, query = np.split(embedding_dedup.rotate(pair, seed), 2)
        estimator, deviation = embedding_dedup.build_cosine_estimators(
            *embedding_dedup.encode(stored)
        )
        errors.append((query @ estimator.T).item() - 0.6)
        bounds.append(embedding_dedup.SearchConfig().confidence * deviation.item())
    assert abs(np.mean(errors)) < 3 * np.std(errors) / 20
    assert np.mean(np.abs(errors) <= bounds) > 0.98


def test_similar_embeddings_returns_one_row_per_vector(spark, sample_dir):
    result_df = queries.similar_embeddings(spark, sample_dir)
    assert result_df.dtypes[1:] == [
        ("n_links", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert (
        result_df.count() == queries.read_table(spark, sample_dir, "embeddings").count()
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_dedup.link_similar(table(spark, [], SCHEMA)).count() == 0

"""Test that the Jaccard join finds exactly the same links as an all-pairs comparison."""

from collections import Counter
from random import Random

import pytest

from kerbside.llm import jaccard_join, queries
from kerbside.llm.batches import BATCH_SCALE_KEY
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    connected_components,
    apply_random_edits,
    generate_text,
    table,
)


def brute_force(rows: list[tuple], shingle_size: int, threshold_pct: int) -> Counter:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            b" ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + bool(words))
        }

    def is_linked(a: int, b: int) -> bool:
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        overlap = (
            len(shingle_sets[a] & shingle_sets[b])
            if 100 * min_size >= threshold_pct * max_size
            else 0
        )
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            min_size + max_size - overlap
        )

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text) for _, text in rows]
    n_links, component_ids = connected_components(ids, is_linked)
    return Counter(
        zip(ids, map(len, shingle_sets), component_ids, n_links, strict=True)
    )


def make_adversarial_rows() -> list[tuple]:
    rng = Random(4)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two WORDS",
        long_text,
        apply_random_edits(rng, long_text, 100),
        *[original] * 30,
    ]
    texts += [apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(80)]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 12))}" for _ in range(40)]
    texts += [generate_text(rng, rng.randint(1, 60), vocabulary=2) for _ in range(60)]
    texts.append(generate_text(rng, 100))
    for _ in range(50):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [*rows, *rows[:3], (None, original), (None, "all alone"), (7, passage)]


def test_similar_documents_matches_brute_force(spark, sample_dir, sample_documents):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    actual = queries.similar_documents(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows, 3, 90)


@pytest.mark.parametrize(
    ("width", "percent", "scale"), [(3, 90, 0.002), (5, 80, 0.03), (1, 50, 1)]
)
def test_handles_skewed_groups_chains_and_edge_cases(
    spark, in_small_portions, width, percent, scale
):
    spark.conf.set(BATCH_SCALE_KEY, str(scale))
    rows = make_adversarial_rows()
    actual = jaccard_join.link_similar(
        table(spark, rows), width, percent / 100
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows, width, percent)


def test_keeps_one_document_per_component_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    ten_shingles, eight_shingles, six_shingles = (
        " ".join(words[:count]) for count in (14, 12, 10)
    )
    rows = [
        (5, ten_shingles),
        (5, ten_shingles),
        (None, ten_shingles),
        (2, eight_shingles),
        (9, six_shingles),
        (3, None),
        (4, None),
        (4, None),
    ]
    documents_df = table(spark, rows)
    deduplicated_df = jaccard_join.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 3, 4, 9]


def test_large_cluster_stays_connected_without_all_pairs_comparison(
    spark, in_small_portions, monkeypatch
):
    spark.conf.set(BATCH_SCALE_KEY, "0.01")
    rng = Random(6)
    original = generate_text(rng, 150)
    texts = [apply_random_edits(rng, original, 1) for _ in range(400)]
    # Each chain starts at one near-duplicate, which may be its only link to the cluster.
    for tail in texts[:3]:
        texts += [tail := apply_random_edits(rng, tail, 3) for _ in range(4)]
    texts += [apply_random_edits(rng, original, 5) for _ in range(4)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))

    input_counts, find_links = [], jaccard_join._links

    def find_links_spy(families, pairs, rule):
        input_counts.append((families.count(), pairs.count()))
        return find_links(families, pairs, rule)

    monkeypatch.setattr(jaccard_join, "_links", find_links_spy)
    deduplicated = jaccard_join.drop_near_duplicates(table(spark, rows)).collect()
    component_ids = {component_id for _, _, component_id, _ in brute_force(rows, 5, 80)}
    assert sorted(row.doc_id for row in deduplicated) == sorted(component_ids)
    assert len(input_counts) == 2
    assert all(
        num_groups > 80 and num_pairs < 10 * num_groups
        for num_groups, num_pairs in input_counts
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.link_similar(table(spark, [])).count() == 0

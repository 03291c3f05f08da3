"""Test source mixing: target sizes, epochs and weighted sampling."""

import math
from collections import Counter
from random import Random

import pytest

from kerbside.llm import mixing, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, table

SCHEMA = "doc_id long, source string, size long, quality double"


def test_redistributes_excess_from_capped_sources_and_samples_by_quality(
    spark, in_small_portions
):
    doc_counts = {"B": 20, "a": 2_000, "c": 100, "é": 0, None: 300}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, 10, 1 + 9.0 * (doc_id % 2))
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (None, "é", None, None),
        (None, "é", None, None),
        (-1, "a", 0, math.nan),
        (-2, "a", 0, -1.0),
    ]

    def run_mixing(rows: list[tuple]):
        documents_df = table(spark, rows, SCHEMA)
        return mixing.compute_mixture(
            documents_df, mixing.assign_cyclic_weights(documents_df, [5, 2, 1])
        ).toPandas()

    result = run_mixing(rows)
    totals = (
        result.fillna({"source": "null"})
        .groupby("source")
        .agg({"target": "max", "taken": "sum"})
    )
    # "B", "c" and null are capped at three epochs, leaving 11,600 of the 24,200 budget for "a".
    assert totals.target.to_dict() == {
        "B": 600,
        "a": 11_600,
        "c": 3_000,
        "é": 0,
        "null": 9_000,
    }
    assert totals.taken.tolist() == totals.target.tolist()
    assert len(result) == len(rows) and set(result["key"]) == {"extra"}

    sample_rates = result[result.source == "a"].groupby("quality").copies.mean()
    assert sample_rates[10] > 0.85 and 1 - sample_rates[10] == pytest.approx(
        (1 - sample_rates[1]) ** 10, abs=0.05
    )
    shuffled_result = run_mixing(Random(1).sample(rows, len(rows)))
    assert (
        shuffled_result.sort_values("doc_id").taken.tolist()
        == result.sort_values("doc_id").taken.tolist()
    )


def test_source_mix_takes_full_epochs_first_and_approximates_targets(
    spark, sample_dir, sample_documents
):
    result = queries.source_mix(spark, sample_dir).toPandas()
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split()) for row in sample_documents
    }
    assert dict(zip(result.doc_id, result["size"], strict=True)) == word_counts
    weights = [(5, 2, 1)[rank % 3] for rank in range(result.source.nunique())]
    for weight, (_, rows) in zip(weights, result.groupby("source"), strict=True):
        target = sum(word_counts.values()) * weight / sum(weights)
        assert rows.target.tolist() == pytest.approx([target] * len(rows))
        assert abs(rows.taken.sum() - target) <= rows["size"].max() / 2
        assert set(rows.copies - target // rows["size"].sum()) <= {0, 1}


def test_upsampling_repeats_documents_unchanged(spark):
    rows = [
        *((doc_id, text, "kept") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (9, "a b", "unweighted"),
    ]
    documents_df = table(
        spark, [*rows, rows[4]], "doc_id long, text string, source string"
    )
    weights_df = spark.createDataFrame([("kept", 1.0)], "source string, weight double")
    actual = mixing.mixed_documents(
        documents_df, weights_df, budget=1e9, max_epochs=2
    ).collect()
    assert Counter(actual) == Counter(
        2 * [row for row in documents_df.collect() if row.source == "kept"]
    )


def test_empty_input_returns_no_rows(spark):
    documents_df = table(spark, [], SCHEMA)
    assert (
        mixing.compute_mixture(
            documents_df, mixing.assign_cyclic_weights(documents_df, [1])
        ).collect()
        == []
    )

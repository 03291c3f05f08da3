"""Test leak detection against a dynamic programming reference, and recall at maximum distance."""

from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import decontamination, queries
from kerbside.llm.edit_sketches import find_best_match
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, generate_text, table

ITEM_SCHEMA = "item_id long, text string"


def min_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev[j] + (pattern_token != text_token),
                    prev[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text)[0] == min_edit_distance(pattern, text)


def test_finds_edited_items_with_exact_distance_and_no_false_positives(spark):
    rng = Random(1)
    items = [
        generate_text(rng, rng.choice([5, 9, 15, 23, 37, 59, 61, 150]))
        for _ in range(200)
    ]
    rows, expected = [], set()
    for doc_id in range(1_200):
        item_id = doc_id % len(items)
        max_distance = len(words := items[item_id].split()) // 5
        edited_item = apply_random_edits(
            rng, items[item_id], max_distance + (doc_id >= 1_000) * 2
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, doc_id % 3 * 20)} {edited_item} {generate_text(rng, doc_id % 2 * 20)}",
            )
        )
        if (distance := min_edit_distance(words, rows[-1][1].split())) <= max_distance:
            expected.add((doc_id, item_id, distance))
    leaks_df = decontamination.find_leaks(
        table(spark, rows), table(spark, list(enumerate(items)), ITEM_SCHEMA)
    )
    actual = {
        (row.doc_id, leak.item_id, leak.edit_distance)
        for row in leaks_df.collect()
        for leak in row.leaks
    }
    assert actual <= expected and len(actual) >= 0.99 * len(expected)


def test_benchmark_leaks_flags_documents_containing_an_item(spark, large_sample_dir):
    documents, items = (
        pq.read_table(f"{large_sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    items = [text.lower() for text in items["text"].to_pylist()]
    texts = ((row["doc_id"], row["text"].lower()) for row in documents.to_pylist())
    expected = {doc_id: any(item in text for item in items) for doc_id, text in texts}
    actual = (
        queries.benchmark_leaks(spark, large_sample_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert dict(actual) == expected


def test_handles_edge_cases_and_multi_pass_benchmark(spark, in_small_portions):
    rng = Random(2)
    items = [generate_text(rng, 30) for _ in range(40)]
    benchmark = [
        *enumerate(items),
        (0, items[0]),
        (None, items[1]),
        (50, None),
        (51, ""),
        (52, "Two words"),
    ]
    first_half = " ".join(items[2].split()[:15])
    second_half = " ".join(items[2].split()[15:])
    contaminated = [
        f"{generate_text(rng, 100_000)} {items[0]}",
        items[1].upper().replace(" ", "!\n"),
        " ".join(items[3:]),
    ]
    documents_df = table(
        spark,
        [
            (None, text)
            for text in (
                *contaminated,
                first_half,
                second_half,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            )
        ],
    )
    actual = decontamination.find_leaks(
        documents_df, table(spark, benchmark, ITEM_SCHEMA)
    ).collect()
    leaks = {row.text: row.leaks for row in actual if row.leaks}
    assert len(actual) == documents_df.count() and leaks.keys() == set(contaminated)
    assert list(map(tuple, leaks[contaminated[0]])) == [(0, 0, 100_030)]
    assert [leak.item_id for text in contaminated[1:] for leak in leaks[text]] == [
        None,
        1,
        *range(3, 40),
    ]


@pytest.mark.parametrize(
    ("documents", "items", "kept"), [(0, 1, 0), (2, 0, 2), (2, 1, 0)]
)
def test_drop_contaminated_handles_empty_tables(spark, documents, items, kept):
    row = (1, "one two three four five")
    input_df = table(spark, [row] * documents)
    clean_df = decontamination.drop_contaminated(
        input_df, table(spark, [row] * items, ITEM_SCHEMA)
    )
    assert clean_df.collect() == input_df.collect()[:kept]

"""Test suffix sorting and substring deduplication against pure-Python reference implementations."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import queries, suffix_dedup
from kerbside.llm.difference_cover import suffix_array
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, generate_text, table


def brute_force(rows: list[tuple], window: int) -> dict:
    """Return the removed spans and remaining bytes for each document id."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = (
            tuple(run.span() for run in re.finditer(b"\1+", duplicate_mask)),
            kept_bytes,
        )
    return results


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=60), st.sampled_from([1, 2**28]))
def test_suffix_array_matches_naive_sort(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


def test_repeated_strings_matches_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force(
        [(row["doc_id"], row["text"]) for row in sample_documents], 100
    )
    actual = queries.repeated_strings(spark, sample_dir).collect()
    assert len(actual) == len(expected)
    for doc_id, *stats in actual:
        spans, kept_bytes = expected[doc_id]
        num_removed = sum(end - start for start, end in spans)
        assert stats == [
            len(kept_bytes) + num_removed,
            num_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]


@pytest.mark.parametrize("window", [100, 9])
def test_handles_frequent_passages_periodic_text_and_edge_cases(
    spark, in_small_portions, window
):
    rng = Random(5)
    passage = generate_text(rng, 40)
    long_text = generate_text(rng, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 400,
        "é" * 99,
        long_text,
        long_text[30_000:36_000],
        *[passage] * 20,
    ]
    texts += [
        f"{generate_text(rng, 9)} {apply_random_edits(rng, passage, 1)} {generate_text(rng, 9)}"
        for _ in range(60)
    ]
    # A substring split across adjacent documents must not count as an occurrence.
    full_text = generate_text(rng, 30)[:150]
    rng.shuffle(texts)
    rows = list(
        enumerate(
            [
                *texts,
                full_text[:75],
                full_text[75:],
                full_text,
                full_text[:100],
                full_text[1:100],
            ],
            -3,
        )
    )
    rows += [rows[-2], rows[-3], (None, passage)]
    expected = brute_force(rows, window)
    rng.shuffle(rows)
    result_rows = suffix_dedup.remove_duplicate_substrings(
        table(spark, rows), window
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result_rows
    ]
    assert Counter(actual) == Counter((doc_id, *expected[doc_id]) for doc_id, _ in rows)
    assert {row["rank"] for row in result_rows} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert suffix_dedup.remove_duplicate_substrings(table(spark, [])).collect() == []

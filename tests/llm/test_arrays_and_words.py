"""Test the vectorised helpers against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import arrays
from kerbside.llm.batches import rebatch_by_text_size
from kerbside.llm.words import count_words, split_normalized_words, split_words

TEXTS = st.lists(
    st.none()
    | st.text("aAbÉé \n\x0b\x1c\x00\xa0", max_size=30)
    | st.text("ab", max_size=90)
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        for text in texts
    ]
    column = pa.array(["cut off", *texts], pa.string())[1:]
    hashes, offsets = split_words(column)
    assert (
        np.diff(offsets).tolist()
        == count_words(column).tolist()
        == list(map(len, expected))
    )
    words = [word for text in expected for word in text]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_normalized_words_ignore_case_and_punctuation():
    hashes, offsets = split_normalized_words(
        pa.array(["“L’ÉTÉ”—\xa0ok! 日本。a", "l'été ok 日 本 a"])
    )
    assert offsets.tolist() == [0, 6, 12]
    assert hashes[:6].tolist() == hashes[6:].tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_stable_argsort_matches_numpy(values):
    keys = np.array(values, np.uint64)
    assert (
        arrays.stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    )


def test_rebatching_is_independent_of_input_batch_size():
    rows = pa.record_batch({"text": ["x" * (size * 37 % 500) for size in range(200)]})
    batch_sizes = [
        [
            len(batch)
            for batch in rebatch_by_text_size(
                (rows[i : i + step] for i in range(0, 200, step)), 1_000
            )
        ]
        for step in (1, 7, 200)
    ]
    assert (
        batch_sizes[0] == batch_sizes[1] == batch_sizes[2]
        and sum(batch_sizes[0]) == 200
    )

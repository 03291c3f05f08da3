"""Tests that bit packing is lossless and token files match the tokenizer output."""

import os
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbside.llm import queries, token_files, tokenizer
from kerbside.llm.workspace import open_file
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table

TEXT_FRAGMENTS = [*"   \n\xa0\N{EM SPACE}\x85\x1caé7!日", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> tokenizer.Encoder:
    return tokenizer.Encoder(Path(tokenizer_file).read_text("utf-8"))


@pytest.mark.parametrize("width", [1, 3, 8, 15, 16, 17, 31, 32])
def test_pack_uses_exact_bit_width_and_round_trips(width):
    for count in (0, 1, 63, 64, 1_001):
        ids = (
            np.random.default_rng(count).integers(0, 2**width, count).astype(np.uint32)
        )
        expected_bits = sum(
            int(value) << width * index for index, value in enumerate(ids)
        )
        packed = token_files.pack(ids, width)
        assert packed == expected_bits.to_bytes((count * width + 7) // 8, "little")
        assert token_files.unpack(packed, width, count).tolist() == ids.tolist()


@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()
    )
)
def test_word_cache_preserves_token_ids(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == list(
        map(encode, texts)
    )


def test_cache_eviction_preserves_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 500)
    for text in (generate_text(Random(seed), 600, vocabulary=900) for seed in range(5)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Two  WORDS, école\n!"
    ids, _ = tokenizer.Encoder(path.read_text("utf-8")).encode(pa.array([None, text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )


def test_packed_tokens_query_matches_tokenizer(
    spark, sample_dir, sample_documents, encode
):
    expected, start = [], 0
    for row in sorted(sample_documents, key=lambda row: row["doc_id"]):
        ids = np.array([*encode(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.packed_tokens(spark, sample_dir).collect()))
        == expected
    )


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, in_small_portions, tmp_path, tokenizer_file, encode
):
    rng, eos_id = Random(6), 2**16
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, 300) for _ in range(30)),
    ]
    rows = [*enumerate(texts, -3), (90, "twice"), (90, "twice"), (None, "last")]
    documents_df = table(spark, rng.sample(rows, len(rows)))
    shards_df = token_files.write_tokens(
        documents_df, str(tmp_path), tokenizer_file, eos_id, 2_000, 100
    )
    stored = token_files.read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    expected = [(doc_id, [*encode(text), eos_id]) for doc_id, text in rows]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored
    ] == expected
    assert [row.start + row.n_tokens for row in stored[:-1]] == [
        row.start for row in stored[1:]
    ]

    first_shard_path = tmp_path / shards_df.orderBy("sequence").first().shard
    with open_file(str(first_shard_path)) as file:
        reader = token_files.ShardReader(file)
        assert (reader.width, reader.document(5).tolist()) == (17, expected[5][1])
        all_ids = [token for _, ids in expected for token in ids]
        assert reader.ids(95, 1_234).tolist() == all_ids[95:1_234]
    first_shard_path.write_bytes(b"made-up damage" + first_shard_path.read_bytes()[14:])
    with open_file(str(first_shard_path)) as file, pytest.raises(
        ValueError, match="damaged"
    ):
        token_files.ShardReader(file).document(0)


def test_empty_table_writes_no_shards(spark, tmp_path, tokenizer_file):
    assert (
        token_files.write_tokens(
            table(spark, []), str(tmp_path), tokenizer_file, 0
        ).count()
        == 0
    )
    assert token_files.read_tokens(spark, str(tmp_path)).count() == 0

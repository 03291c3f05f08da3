"""Vectorized word tokenization and hashing for batches of text."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbside.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_byte_buffer,
    mix64,
    slice_by_weight,
    text_sizes,
)

_SPACE = ord(" ")
_LONG_WORD_BYTES = 64
_CHUNK_BYTES = 2**18
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(separators: str) -> bytes:
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)


class HashedWords(NamedTuple):
    """A flat array of 64-bit word hashes, with the offsets that delimit each text's words."""

    hashes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> HashedWords:
    """Split on ASCII whitespace, lowercase A-Z and hash each word. Null texts yield no words."""
    # Process in chunks, because the intermediate arrays are many times larger than the text.
    hashes = [np.empty(0, np.uint64)]
    counts = [np.empty(0, np.int64)]
    for chunk_slice in slice_by_weight(text_sizes(texts), _CHUNK_BYTES):
        data, offsets = to_byte_buffer(texts[chunk_slice])
        words = _words(_translate_bytes(data, _WHITESPACE_TABLE), offsets, offsets)
        hashes.append(words.hashes)
        counts.append(np.diff(words.bounds))
    return HashedWords(
        np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, using the same tokenization as `split_words`."""
    data, offsets = to_byte_buffer(texts)
    starts, _ = _find_word_spans(_translate_bytes(data, _WHITESPACE_TABLE), offsets)
    return np.diff(np.searchsorted(starts, offsets))


def split_normalized_words(texts: pa.Array) -> HashedWords:
    """Lowercase, split on whitespace and punctuation, and hash each word.

    Each kana or CJK ideograph counts as a separate word.
    """
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    data = _translate_bytes(data, _PUNCTUATION_TABLE)
    lead_idx = np.flatnonzero((data == 0xC2) | (data >= 0xE2))
    first_byte = data[lead_idx]
    second_byte = data[lead_idx + 1]
    # Match by UTF-8 prefix: Latin-1 symbols, general and CJK punctuation, and kana through ideographs.
    symbol_idx = lead_idx[first_byte == 0xC2]
    punct_idx = lead_idx[
        ((first_byte == 0xE2) | (first_byte == 0xE3)) & (second_byte == 0x80)
    ]
    cjk_idx = lead_idx[(first_byte >= 0xE3) & (first_byte <= 0xE9)]
    data[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = _SPACE
    return _words(data, offsets, np.concatenate([offsets, cjk_idx, cjk_idx + 3]))


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def _words(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> HashedWords:
    starts, ends = _find_word_spans(data, split_points)
    return HashedWords(
        _hash_words(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def _find_word_spans(
    data: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.concatenate([[False], data != _SPACE, [False]])
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[split_points] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    windows = sliding_uint64_windows(data)
    first_chunk = windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunk + lengths.view(np.uint64) * GOLDEN_RATIO_64)
    pending_idx = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending_idx] - offset
        chunk = (
            windows[starts[pending_idx] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_idx] = mix64(hashes[pending_idx] ^ chunk)
        pending_idx = pending_idx[remaining_bytes > 8]
    for i in pending_idx:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes

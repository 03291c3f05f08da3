"""Text encoding with a `tokenizers` file, cached so that each distinct word is encoded once."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kerbside.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    ranges,
    slice_by_weight,
    text_sizes,
)

_REMEMBERED_BYTES = 8 * 2**20
_BYTES_PER_CALL = 2**17
_WORDS_PER_TEXT = 256
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, untruncated.

    A plain byte-level BPE starts a new token at every space followed by a visible character, so
    texts are split there and token ids are cached per word. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        config = json.loads(definition)
        self._by_word = _starts_tokens_at_spaces(config)

        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._begins_word = np.arange(256) > ord(" ")
        self._begins_word[_WHITESPACE_LEAD_BYTES] = False
        for token in config["added_tokens"]:
            content = token["content"].encode()
            self._token_bytes[token["id"]] = len(content)
            self._begins_word[content[0]] = False

        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if not self._by_word:
            return self._encode_whole(texts.fill_null(""))
        data, offsets = to_byte_buffer(texts)
        splits = self._word_starts(data)
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        cache_indices = self._remember(to_binary_array(data, splits))
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return (
            self._ids[ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(splits, offsets)],
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start[spaces] = self._begins_word[data[spaces + 1]]
        return is_word_start

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, then return the cache index of each word."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            n_kept = len(self._words) // 2
            self._words, self._bounds = self._words[:n_kept], self._bounds[: n_kept + 1]
            self._ids = self._ids[: self._bounds[-1]]
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_array.dictionary

        # Words starting on a token boundary can be encoded as one text, then split by token length.
        data, offsets = to_byte_buffer(self._words[n_cached:])
        split_mask = ~self._word_starts(data)[offsets]
        split_mask[:-1] |= np.diff(offsets) == 1
        split_mask[::_WORDS_PER_TEXT] = True
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[split_mask]).cast(pa.string())
        )
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        return dict_array.indices.to_numpy()[n_cached:].astype(np.int64)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(encoding.ids, np.uint32)
            for span in slice_by_weight(text_sizes(texts), _BYTES_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[span].to_pylist(), add_special_tokens=False
            )
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *encoded])
        return ids, lengths_to_offsets(list(map(len, encoded)))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's encoder, whose word cache is reused across tasks.

    Tokenizer parallelism is disabled by default because each task has one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _starts_tokens_at_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(map(model.get, unsupported_options))
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )

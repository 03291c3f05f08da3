"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np

from kerbside.llm.arrays import factorise, stable_argsort


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of a positive integer sequence, in lexicographic order."""
    length = len(symbols)
    if length < 2:
        return np.arange(length)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = max(int(text.max()), length) + 2
    pairs = text[:-1] * (int(text.max()) + 1) + text[1:]
    if (int(pairs.max()) + 1) * base >= 2**63:
        pairs = factorise(pairs)[1]

    sample = _sort_sample_suffixes(text, pairs, length)
    rank = np.zeros(length + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Two suffixes both reach sample positions after one or two symbols, where ranks break the tie.
    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * base + rank[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * base + rank[starts + 2]

    non_sample = 3 * stable_argsort(one_symbol_key(np.arange(0, length, 3)))
    is_mod1 = sample % 3 == 1
    merge_positions = np.arange(len(non_sample))
    merge_positions += np.searchsorted(
        one_symbol_key(sample[is_mod1]), one_symbol_key(non_sample)
    )
    merge_positions += np.searchsorted(
        two_symbol_key(sample[~is_mod1]), two_symbol_key(non_sample)
    )
    merged = np.full(length, -1)
    merged[merge_positions] = non_sample
    merged[merged < 0] = sample
    return merged


def _sort_sample_suffixes(
    text: np.ndarray, pairs: np.ndarray, length: int
) -> np.ndarray:
    """Return the positions not divisible by three, sorted by suffix."""
    # The mod-1 positions extend into the padding, so the rank of their last triple is a sentinel.
    sample = np.concatenate([np.arange(1, length + 1, 3), np.arange(2, length, 3)])
    triples, ranks = factorise(pairs[sample] * (int(text.max()) + 1) + text[sample + 2])
    order = (
        stable_argsort(ranks)
        if len(triples) == len(sample)
        else suffix_array(ranks + 1)
    )
    sorted_sample = sample[order]
    return sorted_sample[sorted_sample < length]

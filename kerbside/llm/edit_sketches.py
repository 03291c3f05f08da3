"""Locality-sensitive hashing (LSH) and exact computation of edit distance for symbol sequences.

The embedding of Chakraborty, Goldenberg and Koucký (CGK, 2016) is a random walk over a sequence.
Each step emits the current symbol, and a random bit derived from the step and symbol decides whether
to advance. Walks over similar sequences diverge at an edit and realign by chance, so their outputs
are close in Hamming distance. Each LSH key samples a few coordinates of one walk.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from kerbside.llm.arrays import GOLDEN_RATIO_64

PADDING = 0
_KEYS_PER_WALK = 8
_COORDINATES = 3
_TRIALS = 500
_MAX_WALKS = 512


@dataclass(frozen=True)
class Sketcher:
    """Computes CGK embeddings and LSH keys for fixed-width windows.

    `coins[step, walk]` holds the odd hash multipliers that decide whether a walk advances.
    `samples[coordinate, key, walk]` holds the steps sampled for each key.
    """

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def random(cls, width: int, num_walks: int, rng: np.random.Generator) -> "Sketcher":
        # A walk averages two steps per symbol, so further steps would mostly emit padding.
        num_steps = 2 * width
        multipliers = rng.integers(0, 2**32, (num_steps, num_walks), np.uint32) | 1
        # Stratify the coordinates over the walk so that they rarely sample the same symbol.
        strata = np.arange(_COORDINATES)[:, None, None]
        fractions = (
            strata + rng.random((_COORDINATES, _KEYS_PER_WALK, num_walks))
        ) / _COORDINATES
        return cls(multipliers, (fractions * num_steps).astype(np.int64))

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings of rows of 32-bit symbols, indexed by `[step, walk, row]`."""
        num_windows, width = windows.shape
        num_steps, num_walks = self.coins.shape
        padded = np.pad(
            windows, ((0, 0), (0, num_steps - width)), constant_values=PADDING
        ).ravel()
        positions = np.tile(np.arange(num_windows) * num_steps, (num_walks, 1))
        embeddings = np.empty((num_steps, num_walks, num_windows), np.uint32)
        for symbols, multipliers in zip(embeddings, self.coins, strict=True):
            np.take(padded, positions, out=symbols, mode="clip")
            positions += symbols * multipliers[:, None] >> 31
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return 64-bit LSH keys indexed by `[key, row]`. Similar rows likely share at least one."""
        embeddings = self.embed(windows)
        walk_ids = np.arange(embeddings.shape[1])
        table_ids = np.arange(self.samples[0].size, dtype=np.uint64).reshape(
            -1, len(walk_ids), 1
        )
        keys = table_ids * GOLDEN_RATIO_64
        for steps in self.samples:
            keys = (keys ^ embeddings[steps, walk_ids]) * GOLDEN_RATIO_64
        return keys.reshape(-1, len(windows))


@cache
def calibrated(width: int, edits: int, recall: float, seed: int) -> Sketcher:
    """Return a sketcher with enough walks to reach `recall` on windows with `edits` random edits."""
    rng = np.random.default_rng([seed, width, edits])
    originals = rng.integers(1, 2**32, (_TRIALS, width), np.uint32)
    edited = np.array(
        [_apply_random_edits(row.tolist(), edits, rng) for row in originals], np.uint32
    )
    num_walks = 2
    while num_walks <= _MAX_WALKS:
        sketcher = Sketcher.random(width, num_walks, rng)
        if (sketcher.keys(originals) == sketcher.keys(edited)).any(
            axis=0
        ).mean() >= recall:
            return sketcher
        num_walks += num_walks // 2
    raise ValueError(
        f"a recall of {recall} is out of reach with {edits} edits in {width} words"
    )


def find_best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of `text` closest to `pattern`.

    Uses the bit-parallel algorithm of Myers (1999), with one bit per pattern symbol.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    last_bit = len(pattern) - 1
    vert_pos = all_ones = (2 << last_bit) - 1
    vert_neg, distance = 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_ones
        vert_neg = diag_zero & horiz_pos << 1 & all_ones
        best = min(best, (distance, end))
    return best


def _apply_random_edits(
    symbols: list[int], edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random insertions, deletions and substitutions; return a window of the original width."""
    width = len(symbols)
    new_symbols = rng.integers(1, 2**32, 2 * edits).tolist()
    positions = sorted(rng.permutation(width)[:edits].tolist(), reverse=True)
    for position, symbol in zip(positions, new_symbols[:edits], strict=True):
        removed, added = ((0, 1), (1, 0), (1, 1))[symbol % 3]
        symbols[position : position + removed] = [symbol] * added
    return (symbols + new_symbols[edits:])[:width]

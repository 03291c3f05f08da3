"""Data skipping filters that read only the part of a stored table a batch can affect.

The table must be sorted by an integer `slot` column derived from a time or a hash. The batch's
slots are collapsed into a few ranges, and Parquet statistics are used to skip pages outside them.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_COLUMN = "slot"

_NUM_HASH_SLOTS = 2**20
_MAX_COLLECTED_SLOTS = 2**14
_MAX_RANGES = 64


def hash_slot(key: str) -> Column:
    """Return a hash-based slot for rows that are looked up by key rather than by time."""
    return F.pmod(F.xxhash64(key), _NUM_HASH_SLOTS).alias(SLOT_COLUMN)


def build_slot_filter(
    batch_df: DataFrame, reach: int = 0, first_slot: str = SLOT_COLUMN
) -> Column:
    """Build a filter matching a superset of the stored rows within `reach` of any batch slot.

    For rows spanning several slots, `first_slot` names the start column and `slot` is the end.
    """
    predicates = [
        f"{SLOT_COLUMN} >= {low - reach} AND {first_slot} <= {high + reach}"
        for low, high in _compute_slot_ranges(batch_df)
    ]
    return F.expr(" OR ".join(predicates) or "false")


def _compute_slot_ranges(batch_df: DataFrame) -> list[tuple[int, int]]:
    """Return ranges covering the slots, split at the widest gaps and coarsened for many slots."""
    for shift in range(0, 64, 6):
        coarse_slots_df = (
            batch_df.select(F.shiftright(SLOT_COLUMN, shift))
            .distinct()
            .limit(_MAX_COLLECTED_SLOTS + 1)
        )
        if (
            len(slots := sorted(slot for (slot,) in coarse_slots_df.collect()))
            <= _MAX_COLLECTED_SLOTS
        ):
            break
    gaps = [(before, after) for before, after in pairwise(slots) if after > before + 1]
    gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1])
    lows = slots[:1] + [gap[1] for gap in gaps]
    highs = [gap[0] for gap in gaps] + slots[-1:]
    return [
        (low << shift, (high + 1 << shift) - 1)
        for low, high in zip(lows, highs, strict=True)
    ]

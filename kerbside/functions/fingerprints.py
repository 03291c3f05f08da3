"""Compact row hashes for detecting duplicates without shuffling entire rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ["_fingerprint_a", "_fingerprint_b"]


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two deterministic 64-bit hashes of the columns, aliased to `FINGERPRINT_COLUMNS`.

    A single hash is not enough: across a trillion rows, 64 bits yield thousands of collisions,
    whereas the probability of any collision with 128 bits is about one in 10**15.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_input = F.struct(*columns, *map(F.isnull, columns))
    return [
        F.xxhash64(F.lit(seed), hash_input).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]

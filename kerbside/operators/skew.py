"""Hot key detection and salted joins that avoid straggler tasks."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_THRESHOLD_KEY = "spark.kerbside.hotKeyRows"
_DEFAULT_HOT_KEY_THRESHOLD = 100_000
_NUM_BUCKETS = 16_384
_SALT_COLUMN = "_salt"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_KEY, str(_DEFAULT_HOT_KEY_THRESHOLD)))


def _hash_bucket(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), _NUM_BUCKETS)


@dataclass(frozen=True)
class HotKeys:
    """Hash buckets containing hot keys, each mapped to the number of tasks to spread it over.

    This only affects the execution plan: results are the same whichever keys are treated as hot.
    """

    spread: Mapping[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, key: Column | str, counts: str | None = None
    ) -> "HotKeys":
        """Detect hot keys, including null, by counting rows per hash bucket in a single pass.

        A bucket is hot if it exceeds both `spark.kerbside.hotKeyRows` and four times the mean
        bucket size, so any other key is either small or holds under 1/4000 of the rows. For
        pre-aggregated input, pass the name of the count column as `counts`.
        """
        min_threshold = get_hot_key_threshold(df.sparkSession)
        buckets_df = df.groupBy(_hash_bucket(key)).agg(
            F.sum(counts or F.lit(1)).alias("count")
        )
        bucket_sizes = dict(buckets_df.filter(F.col("count") > min_threshold).collect())
        threshold = max(min_threshold, 4 * sum(bucket_sizes.values()) / _NUM_BUCKETS)
        return cls(
            {
                bucket: math.ceil(n / threshold)
                for bucket, n in bucket_sizes.items()
                if n > threshold
            }
        )

    def __bool__(self) -> bool:
        return bool(self.spread)

    @property
    def tasks(self) -> int:
        """The total number of tasks needed for all hot keys."""
        return sum(self.spread.values())

    def holds(self, key: str) -> Column:
        """Return whether a row's key is in a hot bucket. Never null."""
        return _hash_bucket(key).isin(*self.spread)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: str,
        how: str = "inner",
        by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join to a lookup table with few rows per key."""
        salted_df = self.scatter(df, key, by)
        return salted_df.join(
            self.replicate(lookup_df, key), self.salted(key), how
        ).drop(_SALT_COLUMN)

    def salted(self, key: str) -> list[str]:
        """Return the join keys, including the salt column if there are hot keys."""
        return [key, _SALT_COLUMN] if self else [key]

    def scatter(
        self, df: DataFrame, key: str, by: Sequence[str] | None = None
    ) -> DataFrame:
        """Salt hot keys by hashing the partition ID and the `by` columns (all columns by default).

        The salt is deterministic, so a retried task produces the same values.
        """
        if not self:
            return df
        row_hash = F.xxhash64(
            F.spark_partition_id(), *(df.columns if by is None else by)
        )
        return df.withColumn(
            _SALT_COLUMN, F.pmod(row_hash, self._parts(key)).cast("int")
        )

    def replicate(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Replicate lookup rows in hot buckets once per salt. The table grows by at most 50%."""
        if not self:
            return lookup_df
        return lookup_df.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._parts(key) - 1))
        )

    def _parts(self, key: str) -> Column:
        salt_counts = F.create_map(
            *map(F.lit, chain.from_iterable(self.spread.items()))
        )
        return F.when(
            self.holds(key), salt_counts[_hash_bucket(key).cast("int")]
        ).otherwise(1)

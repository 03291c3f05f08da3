"""Grouped sums and means, defined once and computed either in full or incrementally."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Sum:
    """The sum of the non-null values; null if there are none."""

    value: Column


@dataclass(frozen=True)
class Mean:
    """The mean of the non-null values; null if there are none."""

    value: Column


@dataclass(frozen=True)
class Summary:
    """An aggregate table with one row per combination of `keys` and one column per measure."""

    keys: Mapping[str, Column]
    measures: Mapping[str, Sum | Mean]

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.measures]

    def compute(self, df: DataFrame) -> DataFrame:
        """Compute the final table. Map-side aggregation keeps large groups from causing skew."""
        return self.mergeable(df).select(*self.columns)

    def mergeable(self, df: DataFrame) -> DataFrame:
        """Compute the table, including the sum and count that `merge` needs for each mean."""
        agg_exprs = []
        for name, measure in self.measures.items():
            if isinstance(measure, Mean):
                agg_exprs.append(F.sum(measure.value).alias(f"{name}_sum"))
                agg_exprs.append(F.count(measure.value).alias(f"{name}_count"))
            else:
                agg_exprs.append(F.sum(measure.value).alias(name))
        keys = (key.alias(name) for name, key in self.keys.items())
        return self._with_means(df.groupBy(*keys).agg(*agg_exprs))

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates as if their inputs had been aggregated together."""
        sums = (F.sum(name).alias(name) for name in self._parts)
        return self._with_means(partials_df.groupBy(*self.keys).agg(*sums))

    def can_merge(self, df: DataFrame) -> bool:
        """Return whether `df` has the sum and count columns that `merge` needs."""
        return set(self._parts) <= set(df.columns)

    @property
    def _means(self) -> list[str]:
        return [
            name for name, measure in self.measures.items() if isinstance(measure, Mean)
        ]

    @property
    def _mean_parts(self) -> list[str]:
        return [
            f"{name}_{suffix}" for name in self._means for suffix in ("sum", "count")
        ]

    @property
    def _parts(self) -> list[str]:
        return [
            name for name in self.measures if name not in self._means
        ] + self._mean_parts

    def _with_means(self, totals_df: DataFrame) -> DataFrame:
        means = {
            name: F.try_divide(f"{name}_sum", f"{name}_count") for name in self._means
        }
        return totals_df.withColumns(means).select(*self.columns, *self._mean_parts)

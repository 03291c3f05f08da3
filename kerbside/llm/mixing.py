"""Mix sources to target weights, using full epochs plus weighted sampling for the remainder.

Sampling follows Efraimidis and Spirakis (2006): each document gets an exponential key divided by
its quality, and a source's documents are selected in key order until its budget is reached. Keys
are derived from hashes, so results are deterministic across reruns and task retries.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import to_byte_buffer, to_struct_array, sums
from kerbside.llm.batches import make_text_udf
from kerbside.llm.lookups import with_lookup_column
from kerbside.llm.words import count_words
from kerbside.llm.workspace import Workspace, stage
from kerbside.operators.scans import scan_in_ranges, sum_before
from kerbside.operators.skew import HotKeys

_MIN_QUALITY = 1e-9


def with_size_and_quality(documents: DataFrame) -> DataFrame:
    """Add `size`, the word count of `text` split on ASCII whitespace, and a heuristic `quality`.

    Quality is the fourth power of the fraction of bytes that are spaces, lowercase letters or
    non-ASCII: near 1 for prose, much lower for all-caps or symbol-heavy text. Both columns are 0
    for null text.
    """
    metrics_udf = make_text_udf(
        documents.sparkSession, _compute_size_and_quality, "size long, quality double"
    )
    metrics_df = documents.withColumn("size", metrics_udf(F.col("text").cast("string")))
    return metrics_df.withColumns(
        {name: F.col("size")[name] for name in ("size", "quality")}
    )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return a `weight` per `source`, cycling through `pattern` in code point order, nulls last."""
    sources = documents.select(
        F.col("source").isNull().alias("last"), "source"
    ).distinct()
    ranked_df = scan_in_ranges(
        sources, [], ["last", "source"], rank=sum_before(F.lit(1))
    )
    weight = F.lit([float(value) for value in pattern])[
        (F.col("rank") % len(pattern)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))


def compute_mixture(
    documents: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row from its `doc_id`, `source`, `size` and `quality`.

    `budget` defaults to the sum of all sizes and is split across sources in proportion to `weights`
    (`source`, `weight`). Each target is capped at `max_epochs` times the source size, and the
    excess is redistributed to the other sources. Adds `source_size`, `target`, `copies` and `taken`
    (`copies` times `size`). Each source ends up within half a document of its target.

    Null is treated as a regular source; sources without a weight get no copies. A null size counts
    as 0. Documents without a positive quality are sampled last. Rows that match on all four columns
    are sampled as one document and get the same number of copies.
    """
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    sample_key = _exponential_key(seed)
    with Workspace(documents.sparkSession) as workspace:
        candidates = documents.groupBy(
            _source_key().alias("group"), sample_key.alias("key")
        )
        candidates = workspace.stage(candidates.agg(F.sum(size).alias("size")))
        quotas = _allocate_quotas(
            workspace.stage(_aggregate_sources(candidates, weights)), budget, max_epochs
        )
        cumulative_df = scan_in_ranges(
            candidates, ["group"], ["key"], before=sum_before(F.col("size"))
        )
        cutoff_keys = (
            HotKeys.of(candidates, "group")
            .join(cumulative_df, quotas, "group")
            .filter(F.col("before") + F.col("size") / 2 < F.col("remainder"))
            .groupBy("group")
            .agg(F.max("key").alias("last_key"))
        )
        # One row per source determines all of its copy counts, which avoids sorting the texts.
        sampling_plan = stage(quotas.join(cutoff_keys, "group", "left"))

    source_plan = F.col("target")
    copies = source_plan["epochs"] + F.when(
        sample_key <= source_plan["last_key"], 1
    ).otherwise(0)
    source_columns = {
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
    }
    joined_df = with_lookup_column(
        documents, "target", _source_key(), sampling_plan.select("group", F.struct("*"))
    )
    return joined_df.withColumns(
        source_columns | {"copies": copies, "taken": copies * size}
    )


def mixed_documents(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Score rows with `with_size_and_quality` and resample them according to `compute_mixture`."""
    packed_df = documents.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    sampled_df = compute_mixture(
        with_size_and_quality(packed_df), weights, **options
    ).filter(F.col("copies") > 0)
    return sampled_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _compute_size_and_quality(texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    is_prose_byte = (data - ord("a") < 26) | (data == ord(" ")) | (data > 127)
    prose_ratio = sums(is_prose_byte, offsets, np.int32) / np.maximum(
        np.diff(offsets), 1
    )
    return to_struct_array(
        size=count_words(texts), quality=np.square(np.square(prose_ratio))
    )


def _source_key() -> Column:
    """Encode `source` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _exponential_key(seed: int) -> Column:
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "size", "quality")
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    quality = F.nanvl(F.col("quality").cast("double"), F.lit(0.0))
    return -F.log(uniform) / F.greatest(quality, F.lit(_MIN_QUALITY))


def _aggregate_sources(candidates: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = candidates.groupBy("group").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_key().alias("group")).agg(
        F.sum("weight").alias("weight")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    return source_sizes.join(source_weights, "group", "left").withColumn(
        "weight", weight
    )


def _allocate_quotas(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Allocate quotas by water-filling until the budget is exhausted or all sources are capped."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = (max_epochs * size).cast("double")
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        next_size_per_weight = (
            (total_size if budget is None else budget) - (capped_size or 0)
        ) / uncapped_weight
        if next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = F.least(weight * size_per_weight, cap)
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    remainder = target - epochs * size
    return sources.withColumns(
        {"target": target, "epochs": epochs, "remainder": remainder}
    )

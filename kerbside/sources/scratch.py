"""Intermediate data, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.files import Location


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kerbside-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/kerbside/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a path from `new_scratch_path` and delete it recursively on exit."""
    folder = new_scratch_path(spark, "work")
    try:
        yield folder
    finally:
        parent, _, name = folder.rpartition("/")
        Location(spark, parent).remove(name)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the rows and truncate their lineage so executor loss cannot change them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_to_parquet(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize the rows like `checkpoint`, but as Parquet for accurate size statistics.

    A checkpoint inherits the size estimate of its source plan. In iterative joins those estimates
    compound until query planning takes longer than execution.
    """
    path = (
        f"{folder}/{uuid.uuid4().hex}"
        if folder
        else new_scratch_path(rows.sparkSession, "staged")
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a `with` block. Lost cache blocks are recomputed.

    If `eager`, populate the cache immediately so that joins are planned with its actual size.
    """
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()

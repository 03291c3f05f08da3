"""Publish copies of the lake's tables in open formats that any tool can read by path."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.plans import gold
from kerbside.plans.lake import SILVER_TABLE_NAME, Lake
from kerbside.schemas import BRONZE_SCHEMA
from kerbside.session import DEFAULT_CONF, session_settings
from kerbside.sources.files import PARQUET_OPTIONS, Location
from kerbside.sources.tables import DeltaTable, UnsupportedTableError

OPEN_FORMATS = ("parquet", "delta")
TABLE_PATHS = (
    "bronze/rides",
    f"silver/{SILVER_TABLE_NAME}",
    *(f"gold/{name}" for name in gold.TABLES),
)

_PUBLISHED_MARKER = "_published"
_TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"


def publish(lake: Lake, root: str, table_format: str = "parquet") -> None:
    """Write the current rows and declared columns of all five tables to `TABLE_PATHS` under `root`.

    Parquet output is staged and replaces the previous version only after all tables are written.
    The swap takes two renames per table, so use Delta on storage that implements rename as a copy.
    Previous versions are kept in `root/_superseded`, which needs a lifecycle rule to expire them.
    If the format's connector is missing, the call fails before making any changes.
    """
    if table_format not in OPEN_FORMATS:
        raise UnsupportedTableError(
            f"cannot publish as {table_format!r}; choose from {OPEN_FORMATS}"
        )
    gold_dfs = (
        lake.gold[name].read().select(summary().columns)
        for name, summary in gold.TABLES.items()
    )
    dfs = (
        lake.bronze.read().select(BRONZE_SCHEMA.names),
        lake.silver.read(),
        *gold_dfs,
    )
    tables = dict(zip(TABLE_PATHS, dfs, strict=True))
    if table_format == "parquet":
        _publish_parquet(lake.silver.spark, tables, root)
    else:
        for path, df in tables.items():
            DeltaTable(df.sparkSession, f"{root}/{path}").overwrite(df)


def describe(
    spark: SparkSession, root: str, table_format: str = "parquet"
) -> DataFrame:
    """Profile the published tables through `spark.read`: column types, row and null counts."""

    def profile_table(path: str) -> DataFrame:
        df = spark.read.load(f"{root}/{path}", table_format)
        column_stats = (
            F.struct(
                F.lit(path).alias("table_path"),
                F.lit(name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_if(F.col(name).isNull()).alias("null_count"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, 1)
        )
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return reduce(DataFrame.union, map(profile_table, TABLE_PATHS))


def _publish_parquet(
    spark: SparkSession, tables: dict[str, DataFrame], root: str
) -> None:
    root_dir = Location(spark, root)
    run_id = uuid.uuid4().hex
    for path in tables:
        if root_dir.exists(path) and not root_dir.exists(f"{path}/{_PUBLISHED_MARKER}"):
            raise UnsupportedTableError(
                f"{root}/{path} holds something other than a publication"
            )
    with session_settings(
        spark, {_TIMESTAMP_TYPE_KEY: DEFAULT_CONF[_TIMESTAMP_TYPE_KEY]}
    ):
        for path, df in tables.items():
            df.write.options(**PARQUET_OPTIONS).parquet(
                f"{root}/_drafts/{run_id}/{path}"
            )
            root_dir.create_text(f"_drafts/{run_id}/{path}/{_PUBLISHED_MARKER}", run_id)
    for path in tables:
        _swap_in_draft(
            root_dir, path, f"_drafts/{run_id}/{path}", f"_superseded/{run_id}/{path}"
        )
    root_dir.remove(f"_drafts/{run_id}")


def _swap_in_draft(
    root_dir: Location, path: str, staging_path: str, backup_path: str
) -> None:
    if root_dir.exists(path):
        root_dir.move(path, backup_path)
    try:
        root_dir.move(staging_path, path)
    finally:
        if root_dir.exists(backup_path) and not root_dir.exists(path):
            root_dir.move(backup_path, path)

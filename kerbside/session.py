"""Central SparkSession configuration."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyspark
from pyspark.sql import SparkSession

# These settings do not affect results; they make output readable and jobs cheaper.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# The Maven coordinates of the connectors.
CONNECTORS = {
    "kafka": f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}",
    "delta": "io.delta:delta-spark_2.13:4.1.0",
}

# The SQL extension and catalog classes that enable Delta Lake.
_DELTA_CONF = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def build_session(
    app_name: str, *, delta: bool = False, packages: Sequence[str] = ()
) -> SparkSession:
    """Get or create a SparkSession. Master and resources come from `spark-submit`.

    `packages` lists connectors to fetch, as Maven coordinates or the aliases `kafka` and `delta`.
    """
    settings = {**DEFAULT_CONF, **(_DELTA_CONF if delta or "delta" in packages else {})}
    if packages:
        settings["spark.jars.packages"] = ",".join(
            CONNECTORS.get(name, name) for name in packages
        )
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

"""Validated, all-or-nothing loading of an input batch into bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.plans.bronze import is_malformed, with_timestamps
from kerbside.schemas import TIME_FIELDS
from kerbside.sources.scratch import checkpoint
from kerbside.sources.tables import SnapshotTable
from kerbside.sources.versioned import Batch


def validate_timestamps(events: DataFrame) -> DataFrame:
    """Report null, valid and malformed counts and the min/max value of each timestamp field."""
    field_stats = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.count_if(F.col(name).isNull()).alias("null_rows"),
            F.count(f"{name}_ts").alias("valid_rows"),
            F.count_if(is_malformed(name)).alias("malformed_rows"),
            F.min(f"{name}_ts").alias("earliest"),
            F.max(f"{name}_ts").alias("latest"),
        )
        for name in TIME_FIELDS
    )
    load_allowed = F.forall("fields", lambda field: field["malformed_rows"] == 0)
    return (
        with_timestamps(events)
        .agg(F.array(*field_stats).alias("fields"))
        .select(F.inline("fields"), load_allowed.alias("load_allowed"))
    )


def validate_and_load(
    events: DataFrame, bronze: SnapshotTable, batch: Batch
) -> DataFrame:
    """Append the events if no timestamp is malformed. Return the `validate_timestamps` report."""
    report_df = checkpoint(validate_timestamps(events))
    if report_df.first().load_allowed:
        bronze.append(with_timestamps(events), batch)
    return report_df

"""Bronze table maintenance: deduplication and small-file compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.fingerprints import fingerprint
from kerbside.functions.nulls import sum_or_zero
from kerbside.schemas import BRONZE_SCHEMA
from kerbside.session import session_settings
from kerbside.sources.versioned import VersionedTable

TARGET_FILE_BYTES = 256 * 2**20


class CompactionError(RuntimeError):
    """The compacted files do not match the original rows, so the compaction was not committed."""


def deduplicate(bronze: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its occurrence count in `copies`."""
    return bronze.groupBy(*BRONZE_SCHEMA.names).agg(F.count("*").alias("copies"))


def require_same_rows(before: DataFrame, after: DataFrame) -> None:
    """Raise if row counts or order-independent checksums differ. Does not shuffle the rows."""

    def compute_signed_checksums(df: DataFrame, sign: int) -> DataFrame:
        checksum = fingerprint(df.columns)[0].cast("decimal(20, 0)") * sign
        return df.select(F.lit(sign).alias("rows"), checksum.alias("checksum"))

    combined_df = compute_signed_checksums(before, -1).union(
        compute_signed_checksums(after, 1)
    )
    count_diff, checksum_diff = combined_df.agg(
        sum_or_zero("rows"), sum_or_zero("checksum")
    ).first()
    if count_diff or checksum_diff:
        raise CompactionError(
            f"the rewritten table differs from the old one ({count_diff:+d} rows)"
        )


def compact_by_date(
    bronze: VersionedTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact newly ingested data into large files by event date, and commit after verification.

    Previously compacted dates are not rewritten, so cost scales with the data added since the last
    run. Ingestion can run concurrently. The target size is measured before Parquet compression.
    """
    bronze.by_date_of = "created_at_ts"
    aqe_conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_file_bytes),
    }
    with session_settings(bronze.spark, aqe_conf):
        bronze.compact(max_folders=1, verify=require_same_rows)

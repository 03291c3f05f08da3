"""Primary-key tables that support upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.nulls import is_false_or_null
from kerbside.operators.joins import anti_join
from kerbside.sources.versioned import Batch, Version, VersionedTable

_CHANGES = "changes"


class KeyedTable(VersionedTable):
    """A versioned merge-on-read table whose upserts write only the changed rows.

    Write cost scales with batch size rather than table size. Reads merge the changes with the
    base rows, and the changes are compacted into the base once they match it in size. Key
    comparisons are null-safe.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def append(
        self, rows: DataFrame, batch: Batch | None = None, add_columns: bool = False
    ) -> DataFrame:
        """Delegate to `upsert` to keep keys unique. `add_columns` is ignored."""
        self.upsert(rows, batch)
        return rows

    def upsert(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        delete: DataFrame | None = None,
    ) -> None:
        """Delete the keys in `delete`, then upsert `rows`, which must have unique keys."""
        if self.has_applied(batch):
            return
        if not self.current().folders:
            self.overwrite(rows, batch)
            return
        rows = self._conformed(rows)
        changes = rows.withColumn("_deleted", F.lit(False))
        if delete is not None:
            tombstones = delete.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn(
            "_version", F.lit(self.current().number).cast("long")
        )
        self._publish(rows, self._write(changes, _CHANGES), replaced=[], batch=batch)
        self.tidy()

    def _rows(
        self,
        columns: dict[str, str],
        folders: Sequence[str],
        condition: Column | str = "true",
    ) -> DataFrame:
        change_folders = [name for name in folders if name.startswith(_CHANGES)]
        base_rows = super()._rows(
            columns, [name for name in folders if name not in change_folders], condition
        )
        if not change_folders:
            return base_rows
        unchanged = anti_join(
            base_rows, super()._rows(columns, change_folders, condition), self.keys
        )
        upserted = self._latest_changes(columns, change_folders).filter(
            is_false_or_null(F.col("_deleted"))
        )
        return unchanged.unionByName(upserted.filter(condition).select(*columns))

    def _latest_changes(
        self, columns: dict[str, str], folders: Sequence[str]
    ) -> DataFrame:
        changes = self._scan(
            {**columns, "_deleted": "boolean", "_version": "bigint"}, folders
        )
        key_window = Window.partitionBy(*self.keys).orderBy(
            F.desc("_version"), "_deleted"
        )
        ranked = changes.withColumn("_rank", F.row_number().over(key_window))
        return ranked.filter(F.col("_rank") == 1).drop("_rank")

    def _merge(self, snapshot: Version, folders: list[str]) -> list[str]:
        """Write base rows for a full compaction, or deduplicated changes for a partial one."""
        if folders == snapshot.folders:
            return super()._merge(snapshot, folders)
        changes = self._latest_changes(snapshot.columns, folders)
        return self._write(self._in_large_files(changes), _CHANGES)

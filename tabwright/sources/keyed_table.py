"""Merge-on-read upserts on plain Parquet: versions store changed rows, and readers merge them by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from tabwright.runtime import union_all
from tabwright.sources.folders import Version, VersionedFolder

# Write a full snapshot at this interval to bound the number of versions a reader must merge.
SNAPSHOT_INTERVAL = 16


class UpsertTable:
    """A persisted table that keeps the latest row for each key.

    ``partition_by`` is a subset of the key columns; filters on them benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.folder = VersionedFolder(spark, path)
        self.key = list(key)
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        self.folder.current("table")
        return self._merged(self.layers())

    def layers(self, schema: StructType | None = None) -> list[DataFrame]:
        """Return the latest snapshot and subsequent deltas, oldest first.

        An empty partitioned layer has no data files, so reading it requires an explicit ``schema``.
        """
        latest = self.folder.latest()
        if latest is None:
            return []
        snapshot_number = latest.number - (latest.number - 1) % SNAPSHOT_INTERVAL
        return [
            self.folder.numbered(number).read("rows", schema)
            for number in range(snapshot_number, latest.number + 1)
        ]

    def has(self, label: str) -> bool:
        """Return whether changes with this label have been committed."""
        return self.folder.has(label)

    def add(self, rows: DataFrame, label: str) -> None:
        """Upsert rows, which must have unique keys. No-op if ``label`` is already committed."""
        if self.has(label):
            return
        with self.folder.new_version(label) as version:
            if _is_snapshot(version):
                rows = self._merged([*self.layers(rows.schema), rows])
            if self.partition_by:
                rows = rows.hint("rebalance", *self.partition_by)
            rows.write.partitionBy(*self.partition_by).parquet(version.path_of("rows"))

    def _merged(self, layers: Sequence[DataFrame]) -> DataFrame:
        if len(layers) == 1:
            return layers[0]
        columns = layers[-1].columns
        union_df = union_all(
            layer.withColumn("_layer", lit(index)) for index, layer in enumerate(layers)
        )
        return self._merge_rows(
            union_df, [name for name in columns if name not in self.key]
        ).select(columns)

    def _merge_rows(self, union_df: DataFrame, values: Sequence[str]) -> DataFrame:
        latest_df = union_df.groupBy(*self.key).agg(
            max_by(struct(*values), "_layer").alias("_values")
        )
        return latest_df.select(*self.key, "_values.*")


class CountTable(UpsertTable):
    """An ``UpsertTable`` that merges rows with the same key by summing their values."""

    def _merge_rows(self, union_df: DataFrame, values: Sequence[str]) -> DataFrame:
        return union_df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in values)
        )


def _is_snapshot(version: Version) -> bool:
    return version.number % SNAPSHOT_INTERVAL == 1

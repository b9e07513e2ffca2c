"""Persisted group statistics, updated incrementally without rereading earlier batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tabwright.operators.group_stats import roll_up, statistic_columns, value_counts
from tabwright.operators.lookup import (
    SALT_COLUMN,
    attach,
    find_hot_keys,
    build_lookup,
    with_salt,
)
from tabwright.runtime import collect_distinct_values, compute_num_partitions, union_all
from tabwright.sources.keyed_table import CountTable, UpsertTable

# These rows compress so well in Parquet that file split size is a poor estimate of their memory use.
COUNTS_PER_TASK = 2_000_000


class GroupStatsStore:
    """Stores statistics grouped by ``keys`` and ``period``, with value counts to keep ``nunique`` exact.

    The counts are partitioned by period, so each batch reads only the partitions for its own periods.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        period: str,
        measures: Sequence[str],
    ):
        self.keys = [*keys, period]
        self.period = period
        self.measures = list(measures)
        self.counts = CountTable(
            spark, f"{path}/value_counts", [*self.keys, "measure", "value"], [period]
        )
        self.stats = UpsertTable(spark, f"{path}/statistics", self.keys)

    def has(self, batch_id: str) -> bool:
        """Return whether this batch has already been applied to the statistics."""
        return self.stats.has(batch_id)

    def add(self, rows: DataFrame, batch_id: str) -> None:
        """Upsert the statistics of the groups affected by a batch.

        Both tables track the batches they have applied, so this is idempotent. If an attempt fails
        between the two writes, a retry completes the update.
        """
        if self.has(batch_id):
            return
        valid_df = rows.dropna(subset=self.keys)
        num_partitions = compute_num_partitions(
            rows.sparkSession,
            valid_df.count() * (len(self.measures) + 1),
            COUNTS_PER_TASK,
        )
        projected_df = valid_df.select(*dict.fromkeys([*self.keys, *self.measures]))
        salted_df = with_salt(
            projected_df, self.keys, find_hot_keys(projected_df, self.keys)
        ).repartition(num_partitions, *self.keys, SALT_COLUMN)
        self.counts.add(value_counts(salted_df, self.keys, self.measures), batch_id)
        self.stats.add(
            self.touched_groups(valid_df).withColumn("delivery", lit(batch_id)),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the statistics, with each group's ``status`` after the latest batch."""
        latest_batch_id = self.stats.folder.current("statistics table").label
        status = (
            when(col("delivery") != latest_batch_id, "unchanged")
            .when(col("delivered_rows") == col("row_count"), "inserted")
            .otherwise("updated")
        )
        return self.stats.read().select(
            *self.keys,
            status.alias("status"),
            "row_count",
            *statistic_columns(self.measures),
        )

    def touched_groups(self, rows: DataFrame) -> DataFrame:
        """Recompute statistics from the stored counts for the groups present in ``rows``."""
        affected_groups = build_lookup(
            rows.groupBy(*self.keys).agg(count("*").alias("delivered_rows")), self.keys
        )
        stored_counts = union_all(
            self.counts.layers(value_counts(rows, self.keys, self.measures).schema)
        )
        period_counts = stored_counts.filter(
            col(self.period).isin(
                collect_distinct_values(affected_groups.rows, self.period)
            )
        )
        num_partitions = compute_num_partitions(
            rows.sparkSession, period_counts.count(), COUNTS_PER_TASK
        )
        counts = attach(period_counts, affected_groups, how="inner").repartition(
            num_partitions, *self.keys, "measure", "value"
        )
        return roll_up(counts, [*self.keys, "delivered_rows"], self.measures)

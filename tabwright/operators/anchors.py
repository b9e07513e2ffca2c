"""Repartition once for all groupings that share a high-cardinality key.

These groups are small, so partial aggregation barely reduces the data and each grouping would shuffle
roughly the whole table. Once the rows are partitioned by that key, none of them needs another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count, xxhash64

from tabwright.functions.numbers import named
from tabwright.runtime import compute_num_partitions

PARTITION_COLUMN = "_place"
# Number of aggregation entries that fit in one task's hash tables, even if all their keys are distinct.
ENTRIES_PER_TASK = 3_000_000
APPROX_DISTINCT_RSD = 0.15


@dataclass(frozen=True)
class AnchorPartitioning:
    """Rows partitioned by the highest-cardinality ``key``.

    ``is_hot`` matches key values with more than one task's share of the rows. ``placed`` contains all
    other rows, so an aggregation whose grouping includes ``PARTITION_COLUMN`` needs no shuffle. The few
    hot keys are handled by regular partial aggregation.
    """

    key: str
    is_hot: Column
    placed: DataFrame
    tasks: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], entries_per_row: int
    ) -> AnchorPartitioning:
        """Profile and repartition ``df``, allowing for up to ``entries_per_row`` aggregation entries per row."""
        key, num_rows = find_highest_cardinality_key(df, keys)
        num_partitions = compute_num_partitions(
            df.sparkSession, num_rows * entries_per_row, ENTRIES_PER_TASK
        )
        key_hash = xxhash64(named(key))
        key_counts = df.groupBy(key_hash.alias(PARTITION_COLUMN)).count()
        is_hot = key_hash.isin(
            [
                row[PARTITION_COLUMN]
                for row in key_counts.filter(
                    col("count") > num_rows / num_partitions
                ).collect()
            ]
        )
        return cls(
            key,
            is_hot,
            df.filter(~is_hot)
            .withColumn(PARTITION_COLUMN, key_hash)
            .repartition(num_partitions, PARTITION_COLUMN),
            num_partitions,
        )


def find_highest_cardinality_key(df: DataFrame, keys: Sequence[str]) -> tuple[str, int]:
    """Return the key with the highest approximate distinct count, and the total row count."""
    num_rows, *distinct_counts = df.agg(
        count("*"),
        *(approx_count_distinct(named(key), APPROX_DISTINCT_RSD) for key in keys),
    ).first()
    return keys[distinct_counts.index(max(distinct_counts))], num_rows

"""Approximate aggregations using mergeable sketches, for when exact distinct counts are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tabwright.functions.numbers import normalize_double
from tabwright.operators.anchors import ENTRIES_PER_TASK, find_highest_cardinality_key
from tabwright.operators.key_sets import KeySet, expand, keys_of
from tabwright.operators.lookup import SALT_COLUMN, find_hot_keys, with_salt
from tabwright.runtime import get_parallelism, compute_num_partitions

# 2**13 HyperLogLog registers give a standard error of about 1%; small sets are stored exactly.
HLL_PRECISION = 13
# A frequent-items sketch tracking m items has an error of at most FREQUENT_ITEMS_ERROR * total / m.
FREQUENT_ITEMS_ERROR = 3.5


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_PRECISION)


def approx_distinct_by_key_set(
    df: DataFrame, key_sets: Sequence[KeySet], measures: Sequence[str]
) -> DataFrame:
    """Return ``keys, measure, value_count, distinct_estimate`` for every group of every key set.

    Sketches are built once, grouped by all keys, and only the sketches are replicated per key set.
    Partitioning by the highest-cardinality key lets replicas of its small groups merge before the shuffle.
    """
    keys = keys_of(key_sets)
    measure_indices = range(len(measures))
    values_df = df.select(
        *keys,
        *(normalize_double(measures[i]).alias(f"_value_{i}") for i in measure_indices),
    )
    partition_key, count = find_highest_cardinality_key(values_df, keys)
    num_partitions = compute_num_partitions(
        df.sparkSession, count * len(key_sets), ENTRIES_PER_TASK
    )
    salted_df = with_salt(
        values_df, [partition_key], find_hot_keys(values_df, [partition_key])
    ).repartition(num_partitions, partition_key, SALT_COLUMN)

    def build_sketch(index: int) -> Column:
        value = col(f"_value_{index}")
        sketch = when(F.count(value) > 0, distinct_sketch(value))
        return struct(F.count(value).alias("n"), sketch.alias("sketch")).alias(
            f"_cell_{index}"
        )

    def merge_sketches(index: int) -> Column:
        return struct(
            lit(measures[index]).alias("measure"),
            F.sum(f"_cell_{index}.n").alias("value_count"),
            hll_sketch_estimate(hll_union_agg(f"_cell_{index}.sketch")).alias(
                "distinct_estimate"
            ),
        )

    partial_sketches = salted_df.groupBy(*keys, SALT_COLUMN).agg(
        *map(build_sketch, measure_indices)
    )
    estimates = (
        expand(partial_sketches, keys, key_sets)
        .groupBy(*keys)
        .agg(array(*map(merge_sketches, measure_indices)).alias("_estimates"))
    )
    return estimates.select(*keys, inline("_estimates"))


def frequent_items(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return ``item, count_estimate, total`` for values with a relative frequency of at least ``min_support``.

    There are no false negatives, and counts are overestimated by at most ``min_support * total / 2``.
    Each task keeps a fixed-size sketch, so the long tail is never shuffled. The sketches are merged
    with a two-level tree aggregation.
    """
    max_items_tracked = math.ceil(2 * FREQUENT_ITEMS_ERROR / min_support)
    num_branches = math.isqrt(get_parallelism(df.sparkSession))
    items = df.select(
        col(column).alias("item"), (spark_partition_id() % num_branches).alias("branch")
    )
    partial_sketches = (
        items.dropna()
        .groupBy("branch")
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an untyped sketch.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})")
    estimates = merged_sketch.select(
        inline(top_items).alias("item", "count_estimate"), "total"
    )
    return estimates.filter(
        col("count_estimate") >= min_support * col("total") * (1 - 1e-12)
    )

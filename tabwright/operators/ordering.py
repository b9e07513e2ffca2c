"""Row numbers, running totals, top-k and exact-size samples without single-task bottlenecks.

A window over a whole table, or over a heavily skewed group, runs in a single task. These operators
instead split each group into *blocks* of consecutive rows. Each block is processed independently
and then offset by the total of the preceding blocks in its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tabwright.operators.lookup import attach, build_lookup
from tabwright.runtime import materialize, materialize_with_aggregates

SortKeys = Sequence[Column | str]

# An aggregated DataFrame known to have at most this many rows can use a plain window function.
MOST_ROWS_IN_A_WINDOW = 300_000

# Unique positions that differ only in their low 16 bits form a block of at most 65,536 rows.
SPAN_BITS = 16

# The top 12 bits of the hash define 4,096 buckets, one of which contains the sample cutoff.
BAND_BITS = 12


def add_row_number(
    rows: DataFrame,
    name: str,
    order_by: SortKeys,
    within: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add a row number within each group. ``order_by`` can be any ordering without ties.

    The blocks are range partitions, so the rows are sorted and materialized.
    """
    sorted_df = _range_partition_and_sort(rows, within, order_by)
    block_keys = [*within, "_range"]
    blocks_df = sorted_df.groupBy(*block_keys).agg(
        F.count("*").alias("_size"), F.min("_slot").alias("_first")
    )
    offset = _exclusive_running_sum("_size", ["_range"], within) - col("_first") + start
    offset_lookup = build_lookup(
        blocks_df.select(*block_keys, offset.alias("_shift")),
        block_keys,
        null_safe=True,
    )
    numbered_df = attach(sorted_df, offset_lookup).withColumn(
        name, col("_slot") + col("_shift")
    )
    return numbered_df.drop("_range", "_slot", "_shift")


def add_row_number_to_aggregate(
    summary: DataFrame,
    name: str,
    order_by: SortKeys,
    within: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Like ``add_row_number``, for aggregation results that are expensive to recompute and often small."""
    materialized_df, is_small = _materialize_and_check_size(summary)
    if not is_small:
        return add_row_number(materialized_df, name, order_by, within, start)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return materialized_df.withColumn(name, row_number.cast("long") + (start - 1))


def add_contiguous_index(
    rows: DataFrame, name: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based row number within each group when the last sort key is an integer, such as a line number.

    The blocks are derived from that integer, so the rows are shuffled once and never materialized.
    """
    *leading_keys, position_col = order_by
    block_keys = [*within, *leading_keys, "_span"]
    keyed_df = rows.withColumn("_span", shiftright(position_col, SPAN_BITS))
    blocks_df = keyed_df.groupBy(*block_keys).agg(F.count("*").alias("_size"))
    totals_df = add_running_total(blocks_df, "_size", [*leading_keys, "_span"], within)
    offset_lookup = build_lookup(
        totals_df.select(*block_keys, col("before").alias("_offset")),
        block_keys,
        null_safe=True,
    )
    local_index_df = keyed_df.withColumn(
        name, F.row_number().over(Window.partitionBy(*block_keys).orderBy(position_col))
    )
    numbered_df = attach(local_index_df, offset_lookup).withColumn(
        name, col("_offset") + col(name) - 1
    )
    return numbered_df.drop("_span", "_offset")


def add_running_total(
    summary: DataFrame, weight_col: str, order_by: SortKeys, within: Sequence[str]
) -> DataFrame:
    """Add each group's exclusive running sum of ``weight_col`` as ``before`` and its full sum as ``total``."""
    materialized_df, is_small = _materialize_and_check_size(summary)
    total = F.sum(weight_col).over(Window.partitionBy(*within))
    if is_small:
        return materialized_df.withColumns(
            {
                "total": total,
                "before": _exclusive_running_sum(weight_col, order_by, within),
            }
        )

    sorted_df = _range_partition_and_sort(materialized_df, within, order_by)
    block_keys = [*within, "_range"]
    blocks_df = sorted_df.groupBy(*block_keys).agg(F.sum(weight_col).alias(weight_col))
    offsets_df = blocks_df.withColumns(
        {
            "total": total,
            "_offset": _exclusive_running_sum(weight_col, ["_range"], within),
        }
    )
    joined_df = attach(
        sorted_df, build_lookup(offsets_df.drop(weight_col), block_keys, null_safe=True)
    )
    running_sum = col("_offset") + _exclusive_running_sum(
        weight_col, ["_slot"], block_keys
    )
    return joined_df.withColumn("before", running_sum).drop(
        "_range", "_slot", "_offset"
    )


def top_k_by_count(
    rows: DataFrame, item_col: str, count: str, k: int, within: str, name: str
) -> DataFrame:
    """Return each group's top ``k`` items by descending count with a 1-based rank, breaking ties by item.

    The long tail is pruned before sorting, using a histogram of the counts. The histogram is small
    because at most ``sqrt(2n)`` distinct counts can sum to ``n``.
    """
    counts_df = materialize(rows)
    histogram_df = counts_df.groupBy(within, count).agg(F.count("*").alias("_items"))
    num_preceding = _exclusive_running_sum("_items", [desc(count)], [within])
    top_counts_df = histogram_df.withColumn("_ahead", num_preceding).filter(
        col("_ahead") < k
    )
    threshold_lookup = build_lookup(
        top_counts_df.groupBy(within).agg(F.min(count).alias("_least")), [within]
    )
    candidates_df = (
        attach(counts_df, threshold_lookup)
        .filter(col(count) >= col("_least"))
        .drop("_least")
    )
    ranked_df = add_row_number_to_aggregate(
        candidates_df, name, [desc(count), item_col], [within], start=1
    )
    return ranked_df.filter(col(name) <= k).withColumn(name, col(name).cast("int"))


def random_sort_keys(key: Sequence[str], seed: int) -> list[Column | str]:
    """Return sort keys for a pseudorandom order that depends only on the seed and each row's unique key."""
    return [xxhash64(lit(seed), *key), *key]


def exact_sample(
    rows: DataFrame, fraction: float, key: Sequence[str], seed: int
) -> DataFrame:
    """Sample exactly ``round(fraction * n)`` rows without replacement, regardless of input order.

    Selects the first rows in ``random_sort_keys`` order. Only the keys in the bucket containing the
    cutoff are sorted; the sample itself is a filter.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The fraction to sample must lie between 0 and 1, not {fraction}."
        )
    if fraction == 1:
        return rows
    sort_keys = random_sort_keys(key, seed)
    composite_key = struct(*sort_keys)
    bucket = shiftright(sort_keys[0], 64 - BAND_BITS)
    bucket_counts = sorted(rows.groupBy(bucket).count().collect())
    remaining = round(fraction * sum(size for _, size in bucket_counts))
    for bucket_id, size in bucket_counts:
        if remaining < size:
            bucket_df = add_row_number_to_aggregate(
                rows.filter(bucket == bucket_id).select(composite_key.alias("draw")),
                "place",
                ["draw"],
            )
            first_excluded_key = bucket_df.filter(col("place") == remaining).first()[
                "draw"
            ]
            cutoff = struct(*map(lit, first_excluded_key)).cast(
                bucket_df.schema["draw"].dataType
            )
            return rows.filter(composite_key < cutoff)
        remaining -= size
    return rows


def _materialize_and_check_size(summary: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized ``summary`` and whether it is small enough for a plain window function."""
    materialized_df, (row_count,) = materialize_with_aggregates(summary, [F.count("*")])
    return materialized_df, row_count <= MOST_ROWS_IN_A_WINDOW


def _range_partition_and_sort(
    rows: DataFrame, within: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Sort globally, adding the partition ID (``_range``) and a row ID consecutive within it (``_slot``).

    Range boundaries come from a sample, so the result is checkpointed before anything uses them.
    """
    sorted_df = rows.orderBy(*within, *order_by).withColumns(
        {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
    )
    return materialize(sorted_df)


def _exclusive_running_sum(
    weight_col: str, order_by: SortKeys, within: Sequence[str]
) -> Column:
    """Sum ``weight_col`` over a group's preceding rows. Uses a plain window, so group size must be bounded."""
    window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(weight_col).over(window))

"""Tests that compare sketch estimates with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, log2, when
from tabwright.operators.profiling import QUANTILES
from tabwright.operators.sketches import frequent_items
from tabwright.plans import reports
from tests.helpers import read_rows

PARAMETRIZE_DATASETS = pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])


def drop_missing_values(values):
    return [
        value
        for value in values
        if isinstance(value, str) or (value is not None and math.isfinite(value))
    ]


@PARAMETRIZE_DATASETS
def test_column_profile_estimates(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    splits = {
        1: read_rows(data_dir, "games_train"),
        0: read_rows(data_dir, "games_test"),
    }
    rows = reports.approx_column_profile(spark, data_dir).collect()
    assert Counter(row.is_train for row in rows) == {1: 16, 0: 11}
    for row in rows:
        values = sorted(
            drop_missing_values(game[row.column_name] for game in splits[row.is_train])
        )
        assert (row.value_count, row.missing_count) == (
            len(values),
            len(splits[row.is_train]) - len(values),
        )
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05)
        rank_tolerance = 0.001 * len(values) + 1
        for name, probability in QUANTILES.items():
            if not values or isinstance(values[0], str):
                assert row[name] is None
                continue
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * len(values)
                <= max_rank + rank_tolerance
            )


def assert_finds_frequent_items(rows, exact_counts, min_support):
    total = sum(exact_counts.values())
    estimates = {item: estimate for item, estimate, _ in rows}
    assert {row[2] for row in rows} == {total}
    assert {
        item for item, count in exact_counts.items() if count >= min_support * total
    } <= set(estimates)
    for item, estimate in estimates.items():
        assert exact_counts[item] >= min_support / 2 * total
        assert abs(estimate - exact_counts[item]) <= min_support / 2 * total


def test_frequent_items_when_long_tail_exceeds_sketch_capacity(spark):
    item_id = when(col("id") % 2 == 0, floor(log2(col("id") % 997 + 1))).otherwise(
        col("id") + 100
    )
    items_df = spark.range(0, 100_000, numPartitions=6).select(
        item_id.cast("string").alias("word")
    )
    exact_counts = dict(items_df.groupBy("word").count().collect())
    assert_finds_frequent_items(
        frequent_items(items_df, "word", 0.01).collect(), exact_counts, 0.01
    )
    assert frequent_items(items_df.filter("word = ''"), "word", 0.01).isEmpty()

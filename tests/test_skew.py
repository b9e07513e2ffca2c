"""Tests that skew-aware operators produce complete results and balanced partitions."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, concat, desc, floor, lit, sqrt, when

from tabwright.operators import ordering
from tabwright.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    attach,
    find_hot_keys,
    build_lookup,
)
from tabwright.operators.ordering import (
    add_contiguous_index,
    exact_sample,
    add_row_number,
)
from tabwright.operators.profiling import QUANTILES, exact_quantiles

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark, session_setting):
    """Return a DataFrame where a third of the keys are 0, a third are null and the rest are evenly distributed."""
    session_setting("spark.sql.shuffle.partitions", "16")
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 1000 + 1)
    return spark.range(NUM_ROWS).withColumn("key", key)


def largest_task_share(df):
    sizes = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(sizes) / sum(sizes)


def test_only_keys_exceeding_average_partition_size_are_hot(skewed):
    assert len(find_hot_keys(skewed, ["key"])) == 2
    assert find_hot_keys(skewed, ["id"]) == {}
    assert find_hot_keys(skewed.limit(0), ["key"]) == {}


@pytest.mark.parametrize("null_safe", [False, True])
def test_large_lookup_join_produces_balanced_partitions(
    spark, skewed, session_setting, null_safe
):
    session_setting(BROADCAST_LIMIT_SETTING, "100")
    names_df = spark.createDataFrame(
        [(key, f"name {key}") for key in [None, *range(900)]], "key int, name string"
    )
    joined_df = attach(skewed, build_lookup(names_df, ["key"], null_safe))

    has_match = (col("key") < 900) | (col("key").isNull() & lit(null_safe))
    expected = when(
        has_match,
        concat(lit("name "), coalesce(col("key").cast("string"), lit("None"))),
    )
    assert joined_df.columns == ["id", "key", "name"]
    assert (
        joined_df.count()
        == joined_df.where(col("name").eqNullSafe(expected)).distinct().count()
        == NUM_ROWS
    )
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize(
    ("limit", "join"), [("100", "SortMergeJoin"), ("100000", "BroadcastHashJoin")]
)
def test_measured_lookup_size_determines_join_strategy(
    spark, session_setting, capsys, limit, join
):
    session_setting(BROADCAST_LIMIT_SETTING, limit)
    attach(
        spark.range(50),
        build_lookup(spark.range(50).withColumn("twice", col("id") * 2), ["id"]),
    ).explain()
    assert join in capsys.readouterr().out


def test_row_numbering_splits_hot_keys_across_partitions(skewed):
    numbered_df = add_row_number(skewed, "place", [desc("id")], within=["key"], start=1)
    actual = numbered_df.toPandas()
    assert len(actual) == NUM_ROWS
    assert (
        actual["place"]
        == actual.groupby("key", dropna=False)["id"].rank(ascending=False)
    ).all()
    assert largest_task_share(numbered_df) < 0.2


@pytest.mark.parametrize("gap", [100, 10**14])
def test_contiguous_index_removes_gaps_across_partitions(skewed, gap):
    df = skewed.withColumn("position", (col("id") - 999) * gap)
    indexed_df = add_contiguous_index(df, "place", ["position"], within=["key"])
    actual = indexed_df.toPandas()
    assert len(actual) == NUM_ROWS
    assert (
        actual["place"] == actual.groupby("key", dropna=False)["id"].rank() - 1
    ).all()
    assert largest_task_share(indexed_df) < 0.2


def test_exact_quantiles_for_group_spanning_partitions(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "MOST_ROWS_IN_A_WINDOW", 100)
    values_df = skewed.where("key = 0").withColumn("value", floor(sqrt("id") * 7) / 3)
    expected = np.quantile(values_df.toPandas()["value"], list(QUANTILES.values()))
    assert exact_quantiles(values_df, ["key"]).first()[1:] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("rows", "size"), [(10, 2), (14, 4), (0, 0), (1, 0), (100_002, 25_000)]
)
def test_sample_size_rounds_half_to_even(spark, rows, size):
    assert exact_sample(spark.range(rows), 0.25, ["id"], seed=1).count() == size


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, seed):
        return set(exact_sample(df, 0.3, ["id"], seed).collect())

    df = spark.range(200)
    assert (
        collect_sample(df, 1)
        == collect_sample(df.repartition(7), 1)
        != collect_sample(df, 2)
    )

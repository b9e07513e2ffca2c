"""Tests for the checkpoint directory, driver collection limits and partition sizing."""

from types import SimpleNamespace

import pytest

from tabwright.runtime import (
    collect_distinct_values,
    resolve_output_dir,
    get_checkpoint_dir,
    spread,
    compute_num_partitions,
)


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert resolve_output_dir(spark, None, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert resolve_output_dir(spark, None, "job") != resolve_output_dir(
        spark, None, "job"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_collect_distinct_values_raises_above_pivot_limit(spark, session_setting):
    session_setting("spark.sql.pivotMaxValues", "3")
    assert collect_distinct_values(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="pivotMaxValues"):
        collect_distinct_values(spark.range(4), "id")


def test_partition_count_scales_with_workload(spark, session_setting):
    session_setting("spark.sql.shuffle.partitions", "200")
    assert (
        compute_num_partitions(spark, 10, most_per_task=1000)
        == 3 * spark.sparkContext.defaultParallelism
    )
    assert compute_num_partitions(spark, 10**7, most_per_task=1000) == 10_000


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    df = spark.range(1000, numPartitions=100)
    assert spread(df) is df
    assert (
        spread(df.coalesce(1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )

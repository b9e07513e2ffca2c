"""Tests that query plans avoid unnecessary reads and shuffles and tolerate executor loss."""

import re

import pytest

from tabwright.operators.ordering import add_row_number


def test_reliable_checkpoint_pins_sampled_range_boundaries(spark):
    numbered_df = add_row_number(spark.range(100).repartition(3), "place", ["id"])
    lineage = numbered_df.rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert "ShuffledRowRDD" not in lineage

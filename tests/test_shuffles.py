"""Tests that the shuffle volume of aggregations does not grow with the number of groupings."""

import re
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tabwright.operators import associations, stored_stats
from tests.helpers import physical_plan

NUM_ROWS = 2000


def measure_shuffle_records(spark, query):
    """Collect ``query()`` and return its rows and the total shuffle records written by its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        rows = query().collect()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stages = {
        stage
        for job_id in job_ids
        for stage in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    return rows, sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    )


def purchases(spark):
    """Return purchases with two rows per buyer and otherwise low-cardinality attributes."""
    row_id = col("id")
    categories = {
        "buyer": floor(row_id / 2),
        "shop": row_id % 2,
        "day": row_id % 3,
        "till": row_id % 5,
    }
    columns = {name: value.cast("string") for name, value in categories.items()}
    return spark.range(NUM_ROWS, numPartitions=1).withColumns(
        {**columns, "price": row_id % 4, "items": row_id % 3}
    )


def test_stored_counts_are_merged_in_bounded_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_stats, "COUNTS_PER_TASK", 400)
    store = stored_stats.GroupStatsStore(
        spark, str(tmp_path), ["buyer"], "items", ["price"]
    )
    store.add(purchases(spark), "first")
    assert tuple(store.read().agg(F.sum("row_count"), F.sum("price_sum")).first()) == (
        NUM_ROWS,
        1.5 * NUM_ROWS,
    )
    assert re.search(
        r"hashpartitioning\(.*value#\d+, 10\)",
        physical_plan(store.touched_groups(purchases(spark))),
    )


def test_high_cardinality_column_is_not_shuffled_per_association(spark):
    df = purchases(spark)
    categorical_cols = ["shop", "buyer", "day", "till"]
    rows, shuffle_records = measure_shuffle_records(
        spark, lambda: associations.uncertainty_coefficients(df, categorical_cols)
    )
    assert {row[:2]: row.uncertainty for row in rows}["shop", "buyer"] == pytest.approx(
        0, abs=1e-9
    )
    assert shuffle_records < 1.2 * NUM_ROWS
    numeric_cols = ["price", "items", "id"]
    rows, shuffle_records = measure_shuffle_records(
        spark,
        lambda: associations.correlation_ratios(df, categorical_cols, numeric_cols),
    )
    assert {row[:2]: row[2:] for row in rows}["buyer", "price"] == pytest.approx(
        (NUM_ROWS, NUM_ROWS / 2, 0.8**0.5)
    )
    assert shuffle_records < 1.2 * NUM_ROWS

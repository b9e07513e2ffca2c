"""Tests that in-memory copies and transfers of fitted matrices are kept to a minimum."""

import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from tabwright.functions.kernels import add_sparse_product
from tabwright.functions.vectors import sparse_vector
from tabwright.operators import matrices, svd
from tabwright.runtime import run_concurrently, materialize
from tabwright.sources.folders import Folder


def test_matrices_are_saved_without_local_dataframe(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark, "createDataFrame", None)
    folder = Folder(spark, str(tmp_path))
    basis = np.random.default_rng(0).random((500, 200))
    matrices.save_matrices(folder, "fit", {"basis": basis})
    np.testing.assert_array_equal(matrices.load_matrices(folder, "fit")["basis"], basis)


def make_axis_aligned_vectors(spark, num_rows, num_features, num_partitions):
    """Return a DataFrame of sparse one-hot vectors of size ``num_features``."""
    one_hot = sparse_vector(
        num_features, array(col("id") % num_features), array(lit(1.0))
    )
    return materialize(
        spark.range(num_rows, numPartitions=num_partitions).select(
            one_hot.alias("vector")
        )
    )


def test_large_basis_fits_run_sequentially(spark, monkeypatch):
    df = make_axis_aligned_vectors(spark, 3000, 3000, 1)
    events = []

    def fake_iterate(basis, *_):
        events.append("start")
        time.sleep(1)
        events.append("end")
        return basis, None

    monkeypatch.setattr(svd, "_iterate", fake_iterate)
    run_concurrently(
        spark,
        lambda seed: svd.fit_projection(df, "vector", 3000, 400, seed, 0.005),
        [1, 2],
    )
    assert events == ["start", "end"] * 2


def test_svd_pass_produces_at_most_one_partial_sum_per_core(
    spark, session_setting, monkeypatch
):
    session_setting("spark.sql.shuffle.partitions", "40")
    partition_counts = set()

    def spy_sum_matrices(df, *args):
        partition_counts.add(df.rdd.getNumPartitions())
        matrices.sum_matrices(df, *args)

    monkeypatch.setattr(svd, "sum_matrices", spy_sum_matrices)
    svd.fit_projection(
        make_axis_aligned_vectors(spark, 2000, 3, 12), "vector", 3, 2, 1, 0.005
    )
    assert partition_counts == {spark.sparkContext.defaultParallelism}


def test_sparse_product_of_long_row_does_not_copy_basis():
    rng = np.random.default_rng(0)
    basis = rng.random((20_000, 100))
    weights = rng.random(20_000)
    total = np.zeros((1, 100))
    tracemalloc.start()
    add_sparse_product(
        total, np.zeros(len(basis), int), np.arange(len(basis)), weights, basis
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(total[0], weights @ basis)
    assert peak_bytes < basis.nbytes / 4


def test_large_partial_sums_are_merged_before_collection(spark, monkeypatch):
    df = spark.range(4, numPartitions=4)
    total = np.zeros(1_000_000)
    collected = []
    to_arrow = type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda sums_df: collected.append(to_arrow(sums_df)) or collected[-1],
    )
    matrices.sum_matrices(
        df, lambda batch, acc: np.add(acc, len(batch), out=acc), total
    )
    assert (total == 4).all()
    assert sum(table.nbytes for table in collected) < 1.1 * total.nbytes


def test_large_basis_is_broadcast_in_panels(spark, monkeypatch):
    indices = array(col("id") % 7, 7 + col("id") % 193)
    vector = sparse_vector(
        200, indices, array(col("id") % 7 + 5.0, col("id") % 3 + 1.0)
    )
    df = materialize(spark.range(600, numPartitions=2).select(vector.alias("vector")))
    expected = svd.fit_projection(df, "vector", 200, 4, 1, 0.005)
    sizes = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: sizes.append(value.nbytes) or broadcast(value),
    )
    monkeypatch.setattr(svd, "PANEL_BYTES", 16_000)
    actual = svd.fit_projection(df, "vector", 200, 4, 1, 0.005)
    assert max(sizes) <= 16_000 < expected.basis.nbytes
    np.testing.assert_allclose(
        actual.basis @ actual.rotation, expected.basis @ expected.rotation, atol=1e-9
    )


def measure_retained_memory(func):
    """Call ``func`` and return its result and the number of bytes that remain allocated."""
    tracemalloc.start()
    result = func()
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return result, retained_bytes


def test_large_fitted_basis_is_not_retained_in_memory(spark, monkeypatch):
    df = make_axis_aligned_vectors(spark, 6000, 6000, 1)
    monkeypatch.setattr(svd, "_iterate", lambda basis, *_: (np.ones_like(basis), None))
    projection, retained_bytes = measure_retained_memory(
        lambda: svd.fit_projection(df, "vector", 6000, 400, 1, 0.005)
    )
    assert (projection.basis == 1).all()
    assert retained_bytes < projection.basis.nbytes / 2


def test_large_loaded_basis_is_not_retained_in_memory(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    basis = np.random.default_rng(0).random((400, 6000)).T
    matrices.save_matrices(folder, "fit", {"basis": basis})
    loaded, retained_bytes = measure_retained_memory(
        lambda: matrices.load_matrices(folder, "fit")
    )
    np.testing.assert_array_equal(loaded["basis"], basis)
    assert retained_bytes < basis.nbytes / 2

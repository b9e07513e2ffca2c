"""Weighted k-means on array columns. The fitted state is a plain matrix of centroids."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    desc,
    get,
    lit,
    sequence,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import ArrayType

from tabwright.functions.kernels import find_nearest_centroids, to_matrix
from tabwright.functions.numbers import finite_or_null
from tabwright.runtime import materialize, warn_unconverged

MAX_ITERATIONS = 300
# Centroids have converged once they move less than this fraction of the points' spread.
CONVERGENCE_TOLERANCE = 0.005
# A point-to-centroid distance within this fraction of the spread is treated as rounding error.
DUPLICATE_POINT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Clustering:
    """K-means result: the input ``rows`` with a ``cluster`` column, and the ``centres`` in cluster order.

    ``spread`` is the square root of the sum of the per-dimension variances.
    """

    rows: DataFrame
    centres: np.ndarray
    spread: float


def k_means(
    df: DataFrame,
    vector_col: str,
    k: int,
    seed: int,
    weight_col: str | None = None,
    max_iter: int = MAX_ITERATIONS,
) -> Clustering:
    """Group rows into ``k`` non-empty clusters, or fewer if there are fewer than ``k`` distinct points.

    The input is computed only once. ``vector_col`` must hold arrays without nulls or dense MLlib
    vectors, and is returned as an array column.
    """
    if isinstance(df.schema[vector_col].dataType, ArrayType):
        df = df.withColumn(vector_col, array_to_vector(col(vector_col)))
    materialized_df = materialize(df)
    vector_values = unwrap_udt(vector_col)["values"]
    points_df = materialized_df.select(
        col(vector_col).alias("features"),
        vector_values.alias("point"),
        (col(weight_col) if weight_col else lit(1)).cast("double").alias("weight"),
    )
    centroids, spread = np.zeros((0, 0)), 0.0
    if not points_df.isEmpty():
        spread = float(
            np.sqrt(sum(points_df.agg(Summarizer.variance(col("features"))).first()[0]))
        )
        centroids = _fit_centroids(points_df, k, seed, spread, max_iter)
    array_df = materialized_df.withColumn(vector_col, vector_values)
    return Clustering(
        array_df.withColumn(
            "cluster", nearest_centroid(vector_col, centroids)["cluster"]
        ),
        centroids,
        spread,
    )


def nearest_centroid(vector_col: Column | str, centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's ``cluster`` ID and the Euclidean ``distance`` to it."""

    @arrow_udf("struct<cluster: int, distance: double>")
    def nearest(vectors: pa.Array) -> pa.Array:
        assignments = find_nearest_centroids(to_matrix(vectors), centroids)
        return pa.StructArray.from_arrays(assignments, ["cluster", "distance"])

    return nearest(vector_col)


def compute_cluster_means(
    df: DataFrame, vector_col: str, weight_col: Column
) -> dict[int, np.ndarray]:
    """Compute the weighted mean vector for each value of the ``cluster`` column."""
    mean = Summarizer.mean(array_to_vector(col(vector_col)), weight_col)
    means = df.groupBy("cluster").agg(mean).collect()
    return {
        cluster: centroid.toArray()
        for cluster, centroid in sorted(means, key=lambda row: row[0])
    }


def distance_to_cluster_mean(
    vector_col: str, cluster_col: str, means: dict[int, np.ndarray]
) -> Column:
    """Return each vector's Euclidean distance to its cluster mean from ``compute_cluster_means``."""
    cluster_ids = np.array(list(means))
    centroids = np.array(list(means.values()))

    @arrow_udf("double")
    def distance(vectors: pa.Array, clusters: pa.Array) -> pa.Array:
        assigned_centroids = centroids[
            np.searchsorted(cluster_ids, clusters.to_numpy())
        ]
        return pa.array(np.linalg.norm(to_matrix(vectors) - assigned_centroids, axis=1))

    return distance(vector_col, cluster_col)


def get_most_common_length(df: DataFrame, vector_col: str) -> int:
    """Return the most common length of the non-empty vectors (shortest on ties), or 0 if there are none."""
    lengths_df = df.select(array_size(vector_col).alias("length")).filter(
        col("length") > 0
    )
    mode_row = (
        lengths_df.groupBy("length").count().orderBy(desc("count"), "length").first()
    )
    return mode_row["length"] if mode_row else 0


def dense_vector(vector_col: Column | str, length: int) -> Column:
    """Truncate or pad a vector to ``length`` (at least 1), filling missing and non-finite values with 0."""
    indices = sequence(lit(0), lit(max(length, 1) - 1))
    return transform(
        indices, lambda i: coalesce(finite_or_null(get(vector_col, i)), lit(0.0))
    )


def _fit_centroids(
    points_df: DataFrame, k: int, seed: int, spread: float, max_iter: int
) -> np.ndarray:
    # The block solver fails when initialization finds fewer than k centroids.
    estimator = KMeans(
        k=k,
        seed=seed,
        weightCol="weight",
        maxIter=max_iter,
        tol=CONVERGENCE_TOLERANCE * spread,
        solver="row",
    )
    model = estimator.fit(points_df.drop("point"))
    if model.summary.numIter >= max_iter:
        warn_unconverged("K-means", max_iter)
    centroids = np.array(model.clusterCenters())[
        np.flatnonzero(model.summary.clusterSizes)
    ]
    if len(centroids) < k and spread:
        centroids = _add_missing_centroids(points_df, centroids, k, spread, max_iter)
    return centroids[np.lexsort(centroids.T[::-1])]


def _add_missing_centroids(
    points_df: DataFrame, centroids: np.ndarray, k: int, spread: float, max_iter: int
) -> np.ndarray:
    """Continue Lloyd's algorithm, adding the farthest point as a centroid while there are fewer than ``k``.

    MLlib's sampling-based initialization finds too few centroids when most rows are duplicates of
    a few points.
    """
    for _ in range(max_iter + k):
        nearest_df = points_df.withColumn(
            "nearest", nearest_centroid("point", centroids)
        )
        assigned_df = nearest_df.select("point", "weight", "nearest.*")
        new_centroids = np.array(
            list(compute_cluster_means(assigned_df, "point", col("weight")).values())
        )
        if len(new_centroids) < k:
            farthest = assigned_df.orderBy(desc("distance"), "point").first()
            if farthest["distance"] > DUPLICATE_POINT_TOLERANCE * spread:
                centroids = np.vstack([new_centroids, farthest["point"]])
                continue
        if (
            new_centroids.shape == centroids.shape
            and np.abs(new_centroids - centroids).max()
            <= DUPLICATE_POINT_TOLERANCE * spread
        ):
            return centroids
        centroids = new_centroids
    warn_unconverged("K-means", max_iter)
    return centroids

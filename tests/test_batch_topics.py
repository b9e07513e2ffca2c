"""Tests that topic models for large tables are fitted on deduplicated vectors, weighted by frequency."""

import numpy as np
from pyspark.sql.functions import col

from tabwright.functions.vectors import sparse_vector
from tabwright.operators import matrices, topics
from tabwright.runtime import materialize, create_small_dataframe


def exp_digamma(x):
    shifted = x + 50
    return np.exp(
        np.log(shifted)
        - 1 / (2 * shifted)
        - 1 / (12 * shifted**2)
        - sum(1 / (x + i) for i in range(50))
    )


def reference_topic_distributions(matrix, num_topics, seed, passes):
    """Compute topic distributions with standard variational Bayes, without deduplicating rows."""
    lambda_ = np.random.default_rng(seed).gamma(
        100, 1 / 100, (matrix.shape[1], num_topics)
    )
    for iteration in range(passes + 1):
        exp_elog_beta = exp_digamma(lambda_) / exp_digamma(lambda_.sum(axis=0))
        gamma = np.ones((len(matrix), num_topics))
        for _ in range(300):
            exp_elog_theta = exp_digamma(gamma)
            scale = matrix / (exp_elog_theta @ exp_elog_beta.T)
            gamma = 1 / num_topics + exp_elog_theta * (scale @ exp_elog_beta)
        lambda_ += (iteration + 2) ** -0.51 * (
            exp_elog_beta * (scale.T @ exp_elog_theta) + 1 / num_topics - lambda_
        )
    return gamma / gamma.sum(axis=1, keepdims=True)


def test_duplicate_vectors_are_weighted_and_inferred_once_per_pass(spark, monkeypatch):
    distinct = np.array(
        [
            [3, 2, 0, 0, 0],
            [1, 4, 0, 0, 1],
            [0, 0, 3, 3, 0],
            [0, 0, 0, 2, 4],
            [0, 0, 0, 0, 0],
        ],
        float,
    )
    matrix = distinct.repeat([40, 3, 20, 7, 2], axis=0)
    entries = [
        (i, np.flatnonzero(row).tolist(), row[row > 0].tolist())
        for i, row in enumerate(matrix)
    ]
    entries_df = create_small_dataframe(
        spark, entries, "id int, positions array<int>, weights array<double>"
    )
    df = materialize(
        entries_df.select(
            "id", sparse_vector(5, col("positions"), col("weights")).alias("vector")
        )
    )
    vector_counts = []

    def spy_sum_matrices(vectors_df, *args):
        vector_counts.append(vectors_df.count())
        matrices.sum_matrices(vectors_df, *args)

    monkeypatch.setattr(topics, "sum_matrices", spy_sum_matrices)
    monkeypatch.setattr(topics, "MOST_ROWS_ONE_BY_ONE", 10)
    actual = (
        topics.with_topics(df, "vector", 3, seed=1, passes=4).orderBy("id").collect()
    )
    assert vector_counts == [4] * 4
    np.testing.assert_allclose(
        [row.topics for row in actual],
        reference_topic_distributions(matrix, 3, 1, 4),
        atol=0.005,
    )
    assert actual[-1].topics == [1 / 3] * 3

"""Latent Dirichlet allocation (LDA) on sparse, non-negative rows, using full-batch variational Bayes.

MLlib broadcasts its topic-term matrix. When that would be too large, the same model is fitted with
the matrix stored as a DataFrame. MLlib also lacks sample weights and runs inference row by row, so
for large row counts its updates are applied to batches of deduplicated vectors, weighted by frequency.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    col,
    exp,
    lit,
    when,
    xxhash64,
)

from tabwright.functions.arrays import array_argmax
from tabwright.functions.kernels import exp_digamma, to_arrays, infer_topic_counts
from tabwright.functions.vectors import has_entries
from tabwright.operators.lookup import attach, build_lookups
from tabwright.operators.matrices import sum_matrices
from tabwright.runtime import materialize, materialize_columns, compute_num_partitions

PASSES = 10
MAX_TOPIC_BYTES = 128 * 1024 * 1024
# MLlib converges each row's topic mixture within a pass. The join-based fit runs this many joint updates instead.
UPDATES_PER_PASS = 4
MOST_ROWS_ONE_BY_ONE = 200_000
ROWS_PER_TASK = 1_000_000
# As in MLlib: the gamma shape for initialization, the learning rate decay and the per-row convergence tolerance.
START_SHAPE = 100.0
LEARNING_DECAY = 0.51
SETTLED_CHANGE = 1e-3


def topics_fit_broadcast(width: int, num_topics: int) -> bool:
    """Return whether the topic-term matrix is small enough for ``with_topics`` to broadcast."""
    return 8 * width * num_topics <= MAX_TOPIC_BYTES


def with_topics(
    rows: DataFrame, vector_col: str, num_topics: int, seed: int, passes: int = PASSES
) -> DataFrame:
    """Fit LDA on materialized rows and add the ``topics`` and ``top_topic`` columns.

    Each topic distribution sums to 1; empty vectors get a uniform distribution.
    """
    distribution = array_repeat(lit(1 / num_topics), num_topics)
    documents = rows.filter(has_entries(vector_col)).select(vector_col)
    count = documents.count()
    if count > MOST_ROWS_ONE_BY_ONE:
        topic_weights = _fit_in_batches(documents, count, num_topics, seed, passes)
        distribution = _infer_topic_distributions(rows, vector_col, topic_weights)
    elif count:
        estimator = LDA(
            k=num_topics,
            seed=seed,
            maxIter=passes,
            subsamplingRate=1.0,
            learningOffset=1.0,
            optimizeDocConcentration=False,
            featuresCol=vector_col,
            topicDistributionCol="topics",
        )
        rows = estimator.fit(documents).transform(rows)
        distribution = when(
            has_entries(vector_col), vector_to_array("topics")
        ).otherwise(distribution)
    return rows.withColumn("topics", distribution).withColumn(
        "top_topic", array_argmax("topics")
    )


def fit_topics_from_entries(
    entries: DataFrame, row_key: str, num_topics: int, seed: int, passes: int = PASSES
) -> DataFrame:
    """Fit LDA on a matrix of any width and return ``topics`` and ``top_topic`` per ``row_key``.

    ``entries`` should be materialized and have ``position``, ``weight`` and the column named by ``row_key``.
    Rows and topics stay distributed throughout. Each update joins every entry to its document's and
    term's topic counts, allocates its weight across the topics, and re-aggregates the counts.
    """
    topic_ids = range(num_topics)
    prior = 1 / num_topics
    width = entries.select("position").distinct().count()

    def aggregate_topic_counts(
        key: str, joined_df: DataFrame, topic_weights: list[Column]
    ) -> DataFrame:
        weighted_df = joined_df.select(
            key, "weight", array(*topic_weights).alias("affinity")
        )
        scale = col("weight") / sum(col("affinity")[i] for i in topic_ids)
        counts = array(*(F.sum(scale * col("affinity")[i]) for i in topic_ids))
        return weighted_df.groupBy(key).agg(counts.alias(f"_{key}_counts"))

    joined_df = entries
    topic_weights = [
        exp(xxhash64(lit(seed), lit(i), row_key) / 2.0**62) for i in topic_ids
    ]
    doc_topic_counts = col(f"_{row_key}_counts")
    term_topic_counts = col("_position_counts")
    for iteration in range(passes * UPDATES_PER_PASS):
        counts = (
            aggregate_topic_counts(key, joined_df, topic_weights)
            for key in (row_key, "position")
        )
        doc_lookup, term_lookup = build_lookups(
            *(
                counts
                if iteration % UPDATES_PER_PASS
                else map(materialize_columns, counts)
            )
        )
        topic_totals = term_lookup.rows.agg(
            *(F.sum(term_topic_counts[i]) for i in topic_ids)
        ).first()
        joined_df = attach(entries, doc_lookup, term_lookup)
        # The random initialization seeds only the term counts; otherwise documents would stay biased towards it.
        topic_weights = [
            (_exp_digamma(doc_topic_counts[i] + prior) if iteration else 1)
            * _exp_digamma(term_topic_counts[i] + prior)
            / _exp_digamma(lit(topic_totals[i]) + width * prior)
            for i in topic_ids
        ]
    doc_total = sum(doc_topic_counts[i] + prior for i in topic_ids)
    distribution = array(
        *((doc_topic_counts[i] + prior) / doc_total for i in topic_ids)
    ).alias("topics")
    return (
        aggregate_topic_counts(row_key, joined_df, topic_weights)
        .select(row_key, distribution)
        .withColumn("top_topic", array_argmax("topics"))
    )


def _fit_in_batches(
    documents: DataFrame, count: int, num_topics: int, seed: int, passes: int
) -> np.ndarray:
    """Fit each term's topic weights from a single-column DataFrame of non-empty vectors."""
    spark, (vector_col,) = documents.sparkSession, documents.columns
    vector_counts = documents.groupBy(vector_col).count()
    distinct_df = materialize(
        vector_counts.repartition(
            compute_num_partitions(spark, count, ROWS_PER_TASK), xxhash64(vector_col)
        )
    )

    def compute_topic_weights(counts: np.ndarray) -> np.ndarray:
        topic_weights = exp_digamma(counts) / exp_digamma(counts.sum(axis=0))
        # With very many topics, a rare term's weight would otherwise underflow in all of them.
        return np.maximum(topic_weights, 1e-100)

    def compute_expected_counts(topic_weights: np.ndarray) -> np.ndarray:
        broadcast_weights = spark.sparkContext.broadcast(topic_weights)
        expected_counts = np.zeros_like(topic_weights)

        def accumulate_batch(batch: pa.RecordBatch, total: np.ndarray) -> None:
            frequencies = batch[1].to_numpy()
            for doc_indices, term_indices, counts in infer_topic_counts(
                batch[0], broadcast_weights.value, 1 / num_topics, SETTLED_CHANGE
            ):
                flat_indices = term_indices[..., None] * num_topics + np.arange(
                    num_topics
                )
                np.add.at(
                    total.ravel(),
                    flat_indices.ravel(),
                    (counts * frequencies[doc_indices, None, None]).ravel(),
                )

        sum_matrices(distinct_df, accumulate_batch, expected_counts)
        broadcast_weights.destroy()
        return expected_counts

    counts = np.random.default_rng(seed).gamma(
        START_SHAPE, 1 / START_SHAPE, (len(distinct_df.first()[0]), num_topics)
    )
    for iteration in range(passes):
        learning_rate = (iteration + 2) ** -LEARNING_DECAY
        counts += learning_rate * (
            compute_expected_counts(compute_topic_weights(counts))
            + 1 / num_topics
            - counts
        )
    return compute_topic_weights(counts)


def _infer_topic_distributions(
    rows: DataFrame, vector_col: str, topic_weights: np.ndarray
) -> Column:
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(topic_weights)
    num_topics = topic_weights.shape[1]

    @arrow_udf("array<double>")
    def infer_distributions(vectors: pa.Array) -> pa.Array:
        distributions = np.full((len(vectors), num_topics), 1 / num_topics)
        for doc_indices, _, counts in infer_topic_counts(
            vectors, broadcast_weights.value, 1 / num_topics, SETTLED_CHANGE
        ):
            totals = counts.sum(axis=1) + 1 / num_topics
            distributions[doc_indices] = totals / totals.sum(axis=1, keepdims=True)
        return to_arrays(distributions)

    return infer_distributions(vector_col)


def _exp_digamma(value: Column) -> Column:
    """Approximate ``exp(digamma(value))`` to three digits using two recurrence steps and an asymptotic expansion."""
    return (value + 1.5 + 1 / (24 * (value + 1.5))) * exp(-1 / value - 1 / (value + 1))

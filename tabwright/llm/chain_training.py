"""Fit a ``ClassifierChain`` on a bounded sample of labelled documents.

Each model is a logistic regression on the terms that are significantly more frequent in its category,
scaled by their log-count ratio as in Wang and Manning, "Baselines and Bigrams" (2012). Term selection
and scaling are also done per fold to avoid label leakage.

Spark samples the documents, counts terms and vectorizes the sample with the selected ones. The result is one
sparse matrix, bounded in size by the settings, on which the dozen small models are then fitted in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import StructType

from tabwright.functions.kernels import to_coo_entries, to_sparse_vectors
from tabwright.llm.corpus import select_texts
from tabwright.llm.toxicity import (
    ClassifierChain,
    logistic,
    compute_term_features,
    terms_of,
)
from tabwright.llm.words import slice_batches, slice_texts, to_list_array
from tabwright.operators.lookup import attach, build_lookup
from tabwright.runtime import materialize, union_all, warn_unconverged

# A term is eligible if its positive rate is at least this many standard errors above the category's base rate.
MIN_TERM_EVIDENCE = 3.0
PRIOR_ROWS = 2
# Chained probabilities and the intercept are scaled like a predictive term, so they are regularised like one.
LINK_SCALE = 4.0
CANDIDATE_THRESHOLDS = np.linspace(0.05, 0.95, 19)

MAX_ITERATIONS = 500
LBFGS_HISTORY_SIZE = 10
MIN_IMPROVEMENT = 1e-5


@dataclass(frozen=True)
class ChainSettings:
    """Training settings. ``max_examples`` caps the labelled documents sampled, ``max_terms`` the terms per model."""

    max_examples: int = 20_000
    max_terms: int = 2_000
    folds: int = 5
    seed: int = 42


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], num_rows)

    def with_column(self, column: int, values: np.ndarray) -> _SparseMatrix:
        return _SparseMatrix(
            *map(
                np.append,
                self,
                (np.arange(len(values)), np.full(len(values), column), values),
            )
        )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit one model for each 0/1 column of ``labels`` listed in ``categories``, in that order.

    Each category's threshold maximises F1 on its out-of-fold predictions. A null label excludes the
    row from that category only, and a null id matches no document. Examples are deduplicated by id
    and by text, with conflicting labels resolved as positive. A category that lacks positive or
    negative labels, for example with empty inputs, flags nothing.
    """
    examples = _sample_examples(docs, labels, categories, settings)
    terms, scales = _compute_term_scales(examples, len(categories), settings)
    sample = _vectorize_examples(examples, terms).toArrow()
    folds = sample["fold"].to_numpy()
    label_matrix = (
        np.array(sample["labels"].to_pylist(), float).reshape(-1, len(categories)).T
    )
    # Column layout: terms, then one probability per category, then the intercept.
    features = _SparseMatrix(*to_coo_entries(sample["features"].combine_chunks()))
    features = features.with_column(len(terms) + len(categories), np.ones(len(folds)))

    models, thresholds = [], []
    for category, y_true in enumerate(label_matrix):
        # The last model holds out an empty fold, so it is trained on all rows.
        *fold_models, final_model = (
            _fit_logistic_regression(
                features, np.where(folds == held_out, np.nan, y_true), scale
            )
            for held_out, scale in enumerate(scales[category])
        )
        oof_probabilities = logistic(
            np.choose(
                folds, [features.times(model, len(folds)) for model in fold_models]
            )
        )
        features = features.with_column(len(terms) + category, oof_probabilities)
        models.append(final_model)
        thresholds.append(_find_best_threshold(oof_probabilities, y_true))
    weights, link_weights, intercepts = np.split(
        np.array(models), [len(terms), -1], axis=1
    )
    return ClassifierChain(
        tuple(categories),
        terms,
        weights,
        link_weights,
        intercepts[:, 0],
        np.array(thresholds),
    )


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings,
) -> DataFrame:
    """Return a deduplicated sample of labelled documents as ``text, labels, fold``."""
    flags = F.array(
        *(F.max(col(name).cast("double") > 0) for name in categories)
    ).alias("flags")
    labelled_df = labels.filter(col("doc_id").isNotNull()).groupBy("doc_id").agg(flags)
    sample_df = labelled_df.orderBy(xxhash64(lit(settings.seed), "doc_id")).limit(
        settings.max_examples
    )
    texts_df = attach(
        select_texts(docs), build_lookup(sample_df, ["doc_id"]), how="inner"
    )
    deduped_df = texts_df.groupBy("doc_id", "flags").agg(F.max("text").alias("text"))
    merged_labels = F.array(
        *(F.max(col("flags")[i]) for i in range(len(categories)))
    ).alias("labels")
    fold = pmod(F.hash(lit(settings.seed), "text"), lit(settings.folds)).alias("fold")
    return materialize(
        deduped_df.groupBy("text")
        .agg(merged_labels, fold)
        .repartition(_get_default_parallelism(docs))
    )


def _compute_term_scales(
    examples: DataFrame, num_categories: int, settings: ChainSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined vocabulary of all models, and the feature scales by category and held-out fold."""

    @arrow_udf("array<long>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        chunks = (
            np.split(terms, counts.cumsum()[:-1])
            for terms, counts in map(terms_of, slice_texts(texts))
        )
        return to_list_array(
            [np.unique(doc_terms) for chunk in chunks for doc_terms in chunk]
        )

    num_folds = settings.folds
    cells = np.arange(num_categories * num_folds * 2).reshape(
        num_categories, num_folds, 2
    )
    count_exprs = [
        count_if((col("fold") == fold) & (col("labels")[category] == bool(label)))
        for category, fold, label in np.ndindex(cells.shape)
    ]
    totals = np.array(examples.agg(*count_exprs).first())
    doc_terms_df = examples.select(
        "fold", "labels", explode(distinct_terms("text")).alias("term")
    )
    all_counts_df = doc_terms_df.groupBy("term").agg(
        F.array(*count_exprs).alias("n"), count("*").alias("holders")
    )
    counts_df = materialize(all_counts_df.filter(col("holders") > 1)).coalesce(
        _get_default_parallelism(examples)
    )

    def select_top_terms(category: int, held_out: int) -> DataFrame:
        train_cells = cells[category, np.arange(num_folds) != held_out]
        neg_count, pos_count = (
            expr(" + ".join(f"n[{i}]" for i in label_cells))
            for label_cells in train_cells.T
        )
        neg_total, pos_total = (totals[train_cells].sum(axis=0) + 0.5).tolist()
        base_rate = pos_total / (pos_total + neg_total)
        doc_freq = pos_count + neg_count
        z_score = (pos_count - base_rate * doc_freq) / sqrt(
            (doc_freq + PRIOR_ROWS) * base_rate * (1 - base_rate)
        )
        odds = (pos_count / base_rate + PRIOR_ROWS) / (
            neg_count / (1 - base_rate) + PRIOR_ROWS
        )
        top_df = (
            counts_df.filter(z_score >= MIN_TERM_EVIDENCE)
            .orderBy(z_score.desc(), "term")
            .limit(settings.max_terms)
        )
        return top_df.select(
            lit(category).alias("category"),
            lit(held_out).alias("fold"),
            "term",
            odds.alias("odds"),
        )

    selected = union_all(
        select_top_terms(*key) for key in np.ndindex(num_categories, num_folds + 1)
    ).toArrow()
    category, held_out, term, odds = (column.to_numpy() for column in selected.columns)
    terms, columns = np.unique(term, return_inverse=True)
    scales = np.zeros((num_categories, num_folds + 1, len(terms) + num_categories + 1))
    scales[category, held_out, columns] = np.log(odds)
    scales[..., len(terms) :] = LINK_SCALE
    return terms, scales


def _vectorize_examples(examples: DataFrame, terms: np.ndarray) -> DataFrame:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features = to_sparse_vectors(
                (len(batch), len(terms)), *compute_term_features(batch["text"], terms)
            )
            yield batch.select(["fold", "labels"]).append_column("features", features)

    schema = StructType.fromDDL("fold int, labels array<boolean>").add(
        "features", VectorUDT()
    )
    return examples.mapInArrow(vectorize, schema)


def _fit_logistic_regression(
    features: _SparseMatrix, y_true: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise log loss on labelled rows plus half the squared L2 norm of scaled weights."""
    is_labelled = ~np.isnan(y_true)
    mask = is_labelled[features.rows] & (scale[features.columns] > 0)
    rows, columns, values = (array[mask] for array in features)
    # Diagonal preconditioning evens out the curvature across weights, so the solver needs far fewer iterations.
    preconditioner = 1 / np.sqrt(
        1 + scale**2 * np.bincount(columns, values**2, len(scale)) / 100
    )
    scaled = _SparseMatrix(rows, columns, values * (scale * preconditioner)[columns])

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        margins = scaled.times(point, len(y_true))
        weights = preconditioner * point
        loss = (
            np.nansum(np.logaddexp(0, margins) - y_true * margins)
            + weights @ weights / 2
        )
        errors = logistic(margins) - y_true
        return (
            loss,
            np.bincount(columns, scaled.values * errors[rows], len(scale))
            + preconditioner * weights,
        )

    return _minimise_lbfgs(objective, np.zeros(len(scale))) * scale * preconditioner


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS. ``objective`` returns its value and gradient."""
    (loss, gradient), history = objective(point), []
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step -= alphas[-1] * delta_grad
        for delta_x, delta_grad in history[-1:]:
            step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        for delta_x, delta_grad in history:
            step += (
                alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)
            ) * delta_x
        if -step @ gradient <= MIN_IMPROVEMENT * loss:
            return point
        while (trial := objective(point + step))[0] > loss + step @ gradient / 100:
            step /= 2
        history = [*history[1 - LBFGS_HISTORY_SIZE :], (step, trial[1] - gradient)]
        point, (loss, gradient) = point + step, trial
    warn_unconverged("A model of the classifier chain", MAX_ITERATIONS)
    return point


def _find_best_threshold(probabilities: np.ndarray, y_true: np.ndarray) -> float:
    """Return the lower median of the thresholds with the best F1, or 1 if none beats the all-positive baseline."""
    is_labelled = ~np.isnan(y_true)
    y_pred = probabilities[is_labelled] > np.append(-1, CANDIDATE_THRESHOLDS)[:, None]
    labels = y_true[is_labelled]
    baseline_f1, *f1_scores = (
        2 * y_pred @ labels / np.maximum(y_pred.sum(axis=1) + labels.sum(), 1)
    )
    best_thresholds = CANDIDATE_THRESHOLDS[np.array(f1_scores) == max(f1_scores)]
    return (
        float(best_thresholds[(len(best_thresholds) - 1) // 2])
        if max(f1_scores) > baseline_f1
        else 1.0
    )


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism

"""Evaluate blends of runs by RMSLE on held-out rows and optimize the blend weights.

Both operate on *pivoted* rows: a ``label`` in log space and a ``predictions`` array on the
original scale, with one element per run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    isnan,
    lit,
    log1p,
    map_from_entries,
    struct,
    transform,
)

from tabwright.functions.kernels import to_matrix
from tabwright.operators.matrices import sum_matrices
from tabwright.runtime import (
    run_concurrently,
    materialize,
    create_small_dataframe,
    warn_unconverged,
)

MAX_PASSES = 50
STEP_FRACTIONS = (2, 1, 1 / 2, 1 / 4, 1 / 16, 1 / 256)
MIN_IMPROVEMENT = 1e-7
# Cap Jacobian entries to avoid overflow when squaring; a run that reaches the cap keeps its zero weight.
MAX_SLOPE = 1e100


def pivot_predictions(
    scored_df: DataFrame, run_col: str, runs: Sequence[str], key_col: str
) -> DataFrame:
    """Pivot each listed run's ``prediction`` into one array per ``key_col``, with NaN for missing predictions.

    ``scored_df`` has one row per run and key, so group size is bounded by the number of runs.
    """
    predictions_by_run = map_from_entries(collect_list(struct(run_col, "prediction")))
    grouped_df = scored_df.groupBy(key_col, "label").agg(
        predictions_by_run.alias("by_run")
    )
    predictions = transform(
        lit(list(runs)).cast("array<string>"),
        lambda name: coalesce(col("by_run")[name], lit(np.nan)),
    )
    return materialize(grouped_df.select("label", predictions.alias("predictions")))


def score_pairs(pivoted_df: DataFrame, runs: Sequence[str]) -> DataFrame:
    """For each pair of overlapping runs, compute the RMSLE of each run and of their mean on the shared rows."""

    def add_batch(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        label = batch["label"].to_numpy()[:, None]
        predictions = to_matrix(batch["predictions"])
        valid_mask = np.isfinite(predictions).astype(float)
        acc[0] += valid_mask.T @ valid_mask
        acc[1] += np.nan_to_num((np.log1p(predictions) - label) ** 2).T @ valid_mask
        for index, run_predictions in enumerate(predictions.T):
            blends = run_predictions[:, None] / 2 + predictions / 2
            acc[2, index] += np.nansum((np.log1p(blends) - label) ** 2, axis=0)

    sums = np.zeros((3, len(runs), len(runs)))
    sum_matrices(pivoted_df, add_batch, sums)
    shared_counts, run_sse, blend_sse = sums
    scores = [
        (runs[a], runs[b], int(shared_counts[a, b]))
        + tuple(
            np.sqrt(sse / shared_counts[a, b])
            for sse in (run_sse[a, b], run_sse[b, a], blend_sse[a, b])
        )
        for a, b in combinations(range(len(runs)), 2)
        if shared_counts[a, b]
    ]
    schema = (
        "run_a string, run_b string, shared_rows long, rmsle_a double, rmsle_b double"
    )
    return create_small_dataframe(
        pivoted_df.sparkSession, scores, f"{schema}, rmsle_blend double"
    )


@dataclass(frozen=True)
class BlendCandidate:
    """Blend weights, their sum of squared errors, and the local Gauss-Newton approximation of that loss."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_weights(
    pivoted_df: DataFrame, runs: Sequence[str], max_passes: int = MAX_PASSES
) -> DataFrame:
    """Fit non-negative blend weights on the rows shared by all runs, and return each run's RMSLE and weight.

    Each Gauss-Newton iteration evaluates several step sizes in a single pass over the data.
    """
    schema = "run_name string, shared_rows long, own_rmsle double, weight double, blend_rmsle double"
    complete_df = pivoted_df.filter(~exists("predictions", isnan))
    errors = [
        log1p(col("predictions")[index]) - col("label") for index in range(len(runs))
    ]
    num_rows, run_losses, biases = complete_df.agg(
        count("*"),
        array(*(F.sum(error * error) for error in errors)),
        array(*map(avg, errors)),
    ).first()
    if not num_rows:
        return create_small_dataframe(pivoted_df.sparkSession, [], schema)

    # The loss is non-convex, so start from both the best single run and a bias-corrected uniform blend.
    starts = [
        np.eye(len(runs))[np.argmin(run_losses)],
        np.exp(-np.array(biases)) / len(runs),
    ]
    solutions = run_concurrently(
        pivoted_df.sparkSession,
        lambda start: _run_gauss_newton(complete_df, start, max_passes),
        starts,
    )
    best = min(solutions, key=lambda candidate: candidate.loss)
    result_rows = [
        (
            name,
            num_rows,
            np.sqrt(loss / num_rows),
            weight,
            np.sqrt(best.loss / num_rows),
        )
        for name, loss, weight in zip(runs, run_losses, best.weights, strict=True)
    ]
    return create_small_dataframe(pivoted_df.sparkSession, result_rows, schema)


def _run_gauss_newton(
    pivoted_df: DataFrame, initial_weights: np.ndarray, max_passes: int
) -> BlendCandidate:
    best = _select_best_candidate(pivoted_df, [initial_weights])
    for _ in range(max_passes):
        step = _solve_non_negative_weights(best) - best.weights
        candidate = _select_best_candidate(
            pivoted_df,
            [np.maximum(best.weights + scale * step, 0) for scale in STEP_FRACTIONS],
        )
        if candidate.loss >= best.loss * (1 - MIN_IMPROVEMENT):
            return best
        best = candidate
    warn_unconverged("The search for blend weights", max_passes)
    return best


def _select_best_candidate(
    pivoted_df: DataFrame, candidates: Sequence[np.ndarray]
) -> BlendCandidate:
    def add_batch(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        label = batch["label"].to_numpy()
        predictions = to_matrix(batch["predictions"])
        for index, weights in enumerate(candidates):
            blend = predictions @ weights
            jacobian = np.minimum(predictions / (1 + blend[:, None]), MAX_SLOPE)
            jacobian_and_residuals = np.column_stack(
                [jacobian, np.log1p(blend) - label]
            )
            acc[index] += jacobian_and_residuals.T @ jacobian_and_residuals

    size = len(candidates[0]) + 1
    sums = np.zeros((len(candidates), size, size))
    sum_matrices(pivoted_df, add_batch, sums)
    best = int(np.nanargmin(sums[:, -1, -1]))
    return BlendCandidate(
        candidates[best], sums[best, -1, -1], sums[best, :-1, -1], sums[best, :-1, :-1]
    )


def _solve_non_negative_weights(
    candidate: BlendCandidate, max_iterations: int = 2000
) -> np.ndarray:
    """Minimize a candidate's quadratic approximation over non-negative weights by coordinate descent."""
    weights = candidate.weights.copy()
    jacobian_norms = np.sqrt(np.diag(candidate.curvature))
    free_indices = np.flatnonzero(
        (jacobian_norms > 0) & (jacobian_norms < MAX_SLOPE / 2)
    )
    for _ in range(max_iterations):
        previous_weights = weights.copy()
        for index in free_indices:
            gradient = candidate.gradient[index] + candidate.curvature[index] @ (
                weights - candidate.weights
            )
            weights[index] = max(
                0.0, weights[index] - gradient / candidate.curvature[index, index]
            )
        if np.allclose(weights, previous_weights, rtol=1e-10, atol=0):
            break
    return weights

"""Blending of prediction files that have no join key and are aligned by row position.

The input has one row per file and position: ``file_path``, ``id`` and ``prediction``. A blend is
a single aggregation by ``id``, where each group has one row per ensemble member (file).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, try_divide, when

from tabwright.functions.numbers import finite_or_null
from tabwright.operators.lookup import attach, build_lookup
from tabwright.runtime import create_small_dataframe


def blend_mean(predictions_df: DataFrame, files: Sequence[str]) -> DataFrame:
    """Average the predictions of all ``files`` at each row position of the first file in path order.

    Returns ``id, prediction, members``. The prediction is null if any member's value is missing,
    non-finite or past the end of its file. Empty files also count as members, so ``files`` cannot
    be inferred from the data.
    """
    num_members = len(files)
    blended_df = _sum_members(
        predictions_df,
        finite_or_null("prediction"),
        num_members,
        min(files, default=None),
    )
    return blended_df.withColumns(
        {
            "prediction": try_divide("prediction", lit(num_members)),
            "members": lit(num_members),
        }
    )


def blend_weighted(
    predictions_df: DataFrame, files: Sequence[str], weights: Sequence[float]
) -> DataFrame:
    """Compute the weighted sum of the listed files' predictions at each row position of the first file.

    Returns ``id, prediction``. Weights are not normalised, and a file listed twice counts twice.
    """
    if len(files) != len(weights):
        raise ValueError(f"Got {len(files)} files but {len(weights)} weights.")
    file_weights = defaultdict(float)
    for file, weight in zip(files, weights, strict=True):
        file_weights[file] += weight
    weights_df = create_small_dataframe(
        predictions_df.sparkSession,
        [
            (file, weight if math.isfinite(weight) else None)
            for file, weight in file_weights.items()
        ],
        "file_path string, weight double",
    )
    weighted_df = attach(
        predictions_df, build_lookup(weights_df, ["file_path"]), how="inner"
    )
    term = finite_or_null("prediction") * col("weight")
    return _sum_members(weighted_df, term, len(file_weights), next(iter(files), None))


def _sum_members(
    predictions_df: DataFrame, term: Column, num_members: int, first_file: str | None
) -> DataFrame:
    sums_df = predictions_df.groupBy("id").agg(
        when(count(term) == num_members, F.sum(term)).alias("prediction"),
        bool_or(col("file_path") == lit(first_file)).alias("in_first"),
    )
    return sums_df.filter("in_first").drop("in_first")

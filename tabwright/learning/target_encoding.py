"""Target encoding of categorical columns, computed out of fold to avoid label leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tabwright.operators.lookup import attach, build_lookups


def target_encode(
    df: DataFrame,
    columns: Sequence[str],
    num_folds: int,
    smoothing: float,
    output_pattern: str,
) -> DataFrame:
    """Add the smoothed out-of-fold mean ``label`` per category for each of ``columns``.

    Rows without a ``fold`` are encoded using all folds. The prior is the overall mean of the folds
    used. It has the weight of ``smoothing`` extra rows and is the fallback for null or unseen
    categories. ``output_pattern`` is a column name pattern such as ``"{}_mean"``.
    """
    labelled_df = df.dropna(subset=["fold", "label"])
    # Folds are 1-based, so element 0 excludes no rows.
    labels = [when(col("fold") != fold, col("label")) for fold in range(num_folds + 1)]
    priors = [
        lit(mean).cast("double") for mean in labelled_df.agg(*map(avg, labels)).first()
    ]

    def compute_smoothed_mean(label: Column, prior: Column) -> Column:
        return try_divide(F.sum(label) + smoothing * prior, count(label) + smoothing)

    means = array(*map(compute_smoothed_mean, labels, priors))
    encoding_dfs = (
        labelled_df.groupBy(column).agg(means.alias(output_pattern.format(column)))
        for column in columns
    )
    fold_id = zeroifnull("fold")
    return attach(df, *build_lookups(*encoding_dfs)).withColumns(
        {
            name: coalesce(col(name)[fold_id], array(*priors)[fold_id])
            for name in map(output_pattern.format, columns)
        }
    )

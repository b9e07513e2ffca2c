"""Group k-fold assignment, and splitters for custom cross-validation schemes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tabwright.operators.lookup import attach, build_lookup
from tabwright.operators.ordering import add_row_number_to_aggregate, random_sort_keys
from tabwright.operators.splits import SPLIT_COLUMN, split_train_test


class Split(NamedTuple):
    """Predicates that select one fold's training and validation rows. Null is treated as false."""

    train: Column
    validation: Column


# Maps each fold number to its split. A row may be in several validation sets, or in none.
Splitter = Mapping[int, Split]


def forward_splitter(period: Column, periods: Iterable[int]) -> Splitter:
    """Build an expanding-window splitter with one fold per listed period, trained on all earlier periods."""
    return {fold: Split(period < fold, period == fold) for fold in periods}


def require_disjoint(df: DataFrame, splitter: Splitter) -> None:
    """Raise ``ValueError`` if there are no folds, or if any fold's training and validation rows overlap."""
    if not splitter:
        raise ValueError("The splitter has no folds.")
    overlap_counts = df.agg(
        *(count_if(split.train & split.validation) for split in splitter.values())
    ).first()
    if leaking_folds := [
        fold for fold, count in zip(splitter, overlap_counts, strict=True) if count
    ]:
        raise ValueError(
            f"The training and validation rows overlap in folds {leaking_folds}."
        )


def assign_group_folds(
    df: DataFrame, group_col: str, num_folds: int, seed: int
) -> DataFrame:
    """Return ``group, group_rows, fold``, assigning randomly ordered groups round-robin to 1-based folds.

    Folds are balanced by group count, not row count. Null is treated as its own group.
    """
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {num_folds}.")
    groups_df = df.groupBy(group_col).agg(F.count("*").alias("group_rows"))
    shuffled_df = add_row_number_to_aggregate(
        groups_df, "place", random_sort_keys([group_col], seed)
    )
    return shuffled_df.withColumn(
        "fold", (col("place") % num_folds + 1).cast("int")
    ).drop("place")


def with_folds(df: DataFrame, group_col: str, num_folds: int, seed: int) -> DataFrame:
    """Add ``group_rows`` and ``fold`` to combined train and test rows. Test rows get a null fold."""
    train_df, _ = split_train_test(df)
    joined_df = attach(
        df,
        build_lookup(
            assign_group_folds(train_df, group_col, num_folds, seed),
            [group_col],
            null_safe=True,
        ),
    )
    return joined_df.withColumn("fold", when(col(SPLIT_COLUMN) == 1, col("fold")))


def split_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training rows (all other folds) and the validation rows for ``fold``."""
    return df.filter(col("fold") != fold), df.filter(col("fold") == fold)

"""Helpers to union and split train and test data, apply row fixes and select columns."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.types import DoubleType, FloatType

from tabwright.functions.numbers import nan_to_null
from tabwright.operators.lookup import attach, build_lookup

SPLIT_COLUMN = "is_train"


def union_train_test(
    train: DataFrame, test: DataFrame, target: str | None = None
) -> DataFrame:
    """Add an ``is_train`` flag to both tables and union them by column name.

    Columns missing from one side are filled with null, except ``target``, which is 0 in test rows.
    """
    if target:
        test = test.withColumn(target, lit(0.0))
    return train.select(lit(1).alias(SPLIT_COLUMN), "*").unionByName(
        test.select(lit(0).alias(SPLIT_COLUMN), "*"), allowMissingColumns=True
    )


def require_split_column(df: DataFrame) -> None:
    """Raise ``ValueError`` if the ``is_train`` column is missing."""
    if SPLIT_COLUMN not in df.columns:
        raise ValueError(
            f"The table has no {SPLIT_COLUMN} column to tell train rows from test rows."
        )


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a combined table into ``(train, test)`` by its ``is_train`` flag."""
    require_split_column(df)
    return df.filter(col(SPLIT_COLUMN) == 1), df.filter(col(SPLIT_COLUMN) == 0)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = find_matching_columns(df, types=(FloatType, DoubleType))
    return df.withColumns({column: nan_to_null(column) for column in float_columns})


def apply_fixes(
    df: DataFrame, fixes: DataFrame, join_key: str, blanks: dict[str, str]
) -> DataFrame:
    """Apply a table of ``(join_key, fix)`` pairs to the rows that match exactly on ``join_key``.

    The ``drop`` fix removes a row and takes precedence. ``blanks`` maps every other fix to the
    column it sets to null; a boolean column named after the fix flags the affected rows.
    """
    fix_flags = fixes.groupBy(join_key).agg(
        *(bool_or(col("fix") == fix).alias(fix) for fix in ("drop", *blanks))
    )
    flagged_df = attach(df, build_lookup(fix_flags, [join_key])).fillna(
        False, ["drop", *blanks]
    )
    filtered_df = flagged_df.filter(~col("drop")).drop("drop")
    return filtered_df.withColumns(
        {column: when(~col(fix), col(column)) for fix, column in blanks.items()}
    )


def find_matching_columns(
    df: DataFrame,
    prefixes: Sequence[str] = (),
    types: tuple[type, ...] = (),
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the non-excluded columns that match any of the name prefixes or types, in schema order."""
    return [
        field.name
        for field in df.schema
        if field.name not in exclude
        and (
            field.name.startswith(tuple(prefixes)) or isinstance(field.dataType, types)
        )
    ]


def select_features(
    available: Sequence[str],
    requested: Iterable[str] | None,
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the requested features that are available and not excluded, deduplicated. ``None`` requests all."""
    allowed = set(available).difference(exclude)
    return [
        name
        for name in dict.fromkeys(available if requested is None else requested)
        if name in allowed
    ]

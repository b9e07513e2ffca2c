"""Frequency and ordinal encoding.

An encoding dictionary is a single long-format table for all encoded columns, keyed by
``column_name`` and ``category`` (the value cast to string). It is an ordinary DataFrame, so it can
hold billions of distinct values, be saved, and be applied to new data later.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit, when
from pyspark.sql.types import NumericType

from tabwright.functions.arrays import explode_cells
from tabwright.operators.lookup import Lookup, attach, materialize_and_measure
from tabwright.operators.ordering import add_row_number_to_aggregate
from tabwright.operators.splits import find_matching_columns

DICTIONARY_KEY = ["column_name", "category"]
UNSEEN_CODE = -1
# Per-column dictionaries up to this size (about 40 entries) are inlined in the query plan.
INLINE_DICTIONARY_BYTES = 3000


def melt_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``category``, passing through the ``keep`` columns."""
    cells = [(lit(column), column) for column in columns]
    return df.select(
        *keep, explode_cells(cells, column_name="string", category="string")
    )


def count_categories(
    df: DataFrame, columns: Sequence[str], position_col: str | None = None
) -> DataFrame:
    """Compute the ``frequency`` of each distinct value in each column, including null.

    If ``position_col`` is given, also return each value's minimum position as ``first_position``.
    """
    aggregates = [count("*").alias("frequency")]
    if position_col:
        aggregates.append(F.min(position_col).alias("first_position"))
    keep = [position_col] if position_col else []
    return melt_categories(df, columns, keep).groupBy(*DICTIONARY_KEY).agg(*aggregates)


def fit_frequency_encoding(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a dictionary that maps each non-null value to its frequency."""
    return count_categories(df, columns).filter(col("category").isNotNull())


def fit_ordinal_encoding(
    df: DataFrame, columns: Sequence[str], position_col: str | None = None
) -> DataFrame:
    """Build a dictionary that maps each column's values to a 1-based ``code`` and a ``frequency``.

    Codes are assigned in sort order with nulls last, or in order of first appearance if
    ``position_col`` is given. Null gets a code but no frequency.
    """
    if position_col:
        sort_keys = ["first_position"]
    else:
        is_numeric = col("column_name").isin(
            find_matching_columns(df, types=(NumericType,))
        )
        numeric_value = when(is_numeric, col("category").try_cast("double"))
        sort_keys = [numeric_value.asc_nulls_last(), asc_nulls_last("category")]
    counts_df = count_categories(df, columns, position_col)
    codes_df = add_row_number_to_aggregate(
        counts_df, "code", sort_keys, within=["column_name"], start=1
    )
    frequency = when(col("category").isNotNull(), col("frequency"))
    return codes_df.select(*DICTIONARY_KEY, "code", frequency.alias("frequency"))


def encode(
    df: DataFrame,
    dictionary_df: DataFrame,
    columns: Sequence[str],
    outputs: Mapping[str, str],
    broadcast_share: float = 1.0,
) -> DataFrame:
    """Encode ``columns`` using a fitted dictionary.

    ``outputs`` maps ``code``, ``frequency`` or both to a name pattern such as ``"{}_code"``; the
    pattern ``"{}"`` replaces the column. An unseen value gets ``UNSEEN_CODE`` and a null frequency.
    """
    conditions = [col("column_name") == column for column in columns]
    materialized_df, sizes = materialize_and_measure(
        dictionary_df.select(*DICTIONARY_KEY, *outputs), conditions
    )
    size_by_column = dict(zip(columns, sizes, strict=True))
    inline_cols = [
        column
        for column in columns
        if size_by_column[column] <= INLINE_DICTIONARY_BYTES
    ]
    inline_entries = (
        materialized_df.filter(col("column_name").isin(inline_cols)).collect()
        if inline_cols
        else []
    )

    join_keys, lookups, output_cols = {}, [], {}
    for column in columns:
        category = col(column).cast("string")
        if column in inline_cols:
            column_entries = [
                entry for entry in inline_entries if entry.column_name == column
            ]
            encoded_values = {
                field: _inline_lookup(category, column_entries, field)
                for field in outputs
            }
        else:
            temp_names = {
                field: f"_{column}_{field}" for field in ("category", *outputs)
            }
            join_keys[temp_names["category"]] = category
            lookup_df = (
                materialized_df.filter(col("column_name") == column)
                .select(*temp_names)
                .toDF(*temp_names.values())
            )
            lookups.append(
                Lookup(
                    lookup_df,
                    (temp_names["category"],),
                    size_by_column[column],
                    null_safe=True,
                )
            )
            encoded_values = {field: col(temp_names[field]) for field in outputs}
        for field, pattern in outputs.items():
            default = lit(UNSEEN_CODE if field == "code" else None)
            output_cols[pattern.format(column)] = coalesce(
                encoded_values[field], default
            )
    encoded_df = attach(
        df.withColumns(join_keys), *lookups, broadcast_share=broadcast_share
    ).withColumns(output_cols)
    return encoded_df.select(*dict.fromkeys([*df.columns, *output_cols]))


def _inline_lookup(category: Column, entries: Sequence[Row], field: str) -> Column:
    """Build a CASE WHEN expression from a small dictionary to avoid a join."""
    case_expr = when(lit(False), None)
    for entry in entries:
        case_expr = case_expr.when(category.eqNullSafe(entry.category), entry[field])
    return case_expr.cast("long")

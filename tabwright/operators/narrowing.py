"""Downcasting of numeric columns to the smallest type that fits their range."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from tabwright.functions.numbers import finite_or_null
from tabwright.operators.splits import find_matching_columns

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
FLOAT16_MAX = 65504.0


class DowncastSpec(NamedTuple):
    """A column's finite range and target type. Spark has no float16, so ``fits_half`` is informational."""

    column_name: str
    min_value: float | None
    max_value: float | None
    narrow_type: str
    fits_half: bool | None


def plan_downcasts(df: DataFrame) -> list[DowncastSpec]:
    """Compute the range of all integer and floating-point columns in one pass and choose target types."""
    integer_cols = find_matching_columns(df, types=(IntegralType,))
    numeric_cols = find_matching_columns(
        df, types=(IntegralType, FloatType, DoubleType)
    )
    if not numeric_cols:
        return []
    values = [
        col(column) if column in integer_cols else finite_or_null(column)
        for column in numeric_cols
    ]
    ranges = df.agg(*(struct(F.min(value), F.max(value)) for value in values)).first()
    source_types = dict(df.dtypes)
    return [
        (
            _plan_integer_downcast(column, source_types[column], *bounds)
            if column in integer_cols
            else _plan_float_downcast(column, *bounds)
        )
        for column, bounds in zip(numeric_cols, ranges, strict=True)
    ]


def downcast_columns(df: DataFrame, specs: Sequence[DowncastSpec]) -> DataFrame:
    """Cast columns to the target types chosen by ``plan_downcasts``."""
    return df.withColumns(
        {
            spec.column_name: col(spec.column_name).cast(spec.narrow_type)
            for spec in specs
        }
    )


def _plan_integer_downcast(
    column: str, source_type: str, min_value: int | None, max_value: int | None
) -> DowncastSpec:
    if min_value is None:
        return DowncastSpec(column, None, None, source_type, None)
    candidate_types = (
        type_name
        for type_name, bits in INTEGER_BITS.items()
        if -(2 ** (bits - 1)) < min_value and max_value < 2 ** (bits - 1) - 1
    )
    return DowncastSpec(
        column,
        float(min_value),
        float(max_value),
        next(candidate_types, source_type),
        None,
    )


def _plan_float_downcast(
    column: str, min_value: float | None, max_value: float | None
) -> DowncastSpec:
    fits_half = (
        min_value is not None and -FLOAT16_MAX < min_value and max_value < FLOAT16_MAX
    )
    return DowncastSpec(column, min_value, max_value, "float", fits_half)

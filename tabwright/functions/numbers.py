"""Numeric expressions. Missing values are always SQL null, never NaN."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    floor,
    least,
    lit,
    log1p,
    nanvl,
    when,
)

UNSIGNED_NUMBER_PATTERN = r"\A[0-9]+([.][0-9]+)?\z"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return named(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def finite_or_null(column: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(column).cast("double")
    return when(F.abs(number) < math.inf, number)


def normalize_double(column: Column | str) -> Column:
    """Apply ``finite_or_null`` and normalize -0.0 to 0.0 so equal numbers hash and format identically."""
    return finite_or_null(column) + 0.0


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return nanvl(as_column(column), lit(None))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def safe_multiply(left: Column | str, right: Column | str) -> Column:
    """Multiply two columns, returning null if the product is null or non-finite."""
    return finite_or_null(as_column(left) * as_column(right))


def parse_number_with_sentinel(
    column: Column | str, sentinel: str, replacement: float
) -> Column:
    """Parse an unsigned decimal string, mapping ``sentinel`` to ``replacement`` and invalid input to null."""
    text = as_column(column)
    number = when(
        text.rlike(UNSIGNED_NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )
    return when(text == sentinel, float(replacement)).otherwise(number)


def right_closed_bin(column: Column | str, edges: Sequence[float]) -> Column:
    """Return the bin index ``i`` with ``edges[i] < value <= edges[i + 1]``, or null if out of range."""
    value = as_column(column)
    bins = [
        when((value > low) & (value <= high), index)
        for index, (low, high) in enumerate(pairwise(edges))
    ]
    return coalesce(*bins)


def equal_width_bin(
    column: Column | str, low: float, high: float, num_bins: int
) -> Column:
    """Return the equal-width bin index of a finite value; ``high`` falls in the last bin."""
    value = finite_or_null(column)
    if low == high:
        return when(value.isNotNull(), 0)
    index = floor(least(num_bins * (value - low) / (high - low), lit(num_bins - 1.0)))
    return when(value.isNotNull(), index.cast("int"))


def clip_negative(column: Column | str) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = as_column(column)
    return when(value < 0, 0.0).otherwise(value)


def to_log_target(column: Column | str) -> Column:
    """Transform a label to ``ln(1 + y)``; return null if it is negative, missing or non-finite."""
    label = finite_or_null(column)
    return when(label >= 0, log1p(label))


def from_log_target(column: Column | str) -> Column:
    """Convert a log-space prediction to the original scale, clipped at 0; return null on overflow."""
    return finite_or_null(expm1(clip_negative(finite_or_null(column))))

"""Aggregate expressions: error metrics and weighted moments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    log1p,
    raise_error,
    sqrt,
    try_divide,
    when,
)

from tabwright.functions.numbers import as_column, clip_negative, finite_or_null


def root_mean_square(column: Column | str) -> Column:
    """Compute the root mean square of the non-null values."""
    value = as_column(column)
    return sqrt(avg(value * value))


def log_error(log_label: Column | str, log_prediction: Column | str) -> Column:
    """Compute a row's log-space error, positive for overprediction; negative predictions are clipped to 0."""
    return clip_negative(finite_or_null(log_prediction)) - as_column(log_label)


def rmsle_of_logs(log_label: Column | str, log_prediction: Column | str) -> Column:
    """Compute the root mean squared logarithmic error from values already in log space."""
    return root_mean_square(log_error(log_label, log_prediction))


def rmsle(label: Column | str, prediction: Column | str) -> Column:
    """Compute the root mean squared logarithmic error; raise on null or non-finite values and negative labels."""
    label = finite_or_null(label)
    prediction = finite_or_null(prediction)
    error = log1p(clip_negative(prediction)) - log1p(label)
    validation_error = raise_error(
        "RMSLE needs finite predictions and finite, non-negative labels."
    )
    return root_mean_square(
        when((label >= 0) & prediction.isNotNull(), error).otherwise(validation_error)
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean of the non-null values."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def weighted_squared_deviations(value: Column, weight: Column) -> Column:
    """Compute the sum of ``weight * (value - weighted mean) ** 2`` in one pass.

    The naive sum-of-squares formula suffers catastrophic cancellation when the mean is large
    relative to the spread. The equivalent ``k * (cov(w * v, v) - mean * cov(w, v))`` over
    ``k`` rows avoids this because Spark accumulates covariances around running means.
    """
    mean_squared_deviation = covar_pop(value * weight, value) - weighted_mean(
        value, weight
    ) * covar_pop(weight, value)
    return when(F.min(value) == F.max(value), 0.0).otherwise(
        F.abs(count(value) * mean_squared_deviation)
    )

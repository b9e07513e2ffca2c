"""Array expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_size,
    coalesce,
    expr,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from tabwright.functions.numbers import as_column


def int_array(values: Iterable[int]) -> Column:
    """Build an ``array<int>`` literal in a single JVM call, regardless of its length."""
    return expr(
        f"cast(array({', '.join(str(int(value)) for value in values)}) as array<int>)"
    )


def bind_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda in ``func`` references it."""
    return get(transform(F.array(value), func), 0)


def select_elements(array: Column | str, indices: Column) -> Column:
    """Select the elements of ``array`` at the given zero-based indices."""
    return bind_once(
        array, lambda values: transform(indices, lambda index: get(values, index))
    )


def count_elements(array: Column | str) -> Column:
    """Return a ``value, count`` struct for each distinct element. The array must not contain nulls."""

    def run_length_encode(sorted_values: Column) -> Column:
        def is_run_end(end: Column) -> Column:
            return ~get(sorted_values, end).eqNullSafe(get(sorted_values, end - 1))

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, index: Column) -> Column:
                length = end - coalesce(get(run_ends, index - 1), lit(0))
                return struct(
                    get(sorted_values, end - 1).alias("value"),
                    length.cast("long").alias("count"),
                )

            return transform(run_ends, encode_run)

        return bind_once(
            F.filter(sequence(lit(1), array_size(sorted_values)), is_run_end),
            encode_runs,
        )

    return bind_once(sort_array(array), run_length_encode)


def array_argmax(array: Column | str) -> Column:
    """Return the zero-based index of the largest element, taking the first on ties."""
    return (array_position(array, array_max(array)) - 1).cast("int")


def explode_cells(
    output_rows: Iterable[Sequence[Column | str]], **column_types: str
) -> Column:
    """Explode each input row into ``output_rows`` with the given column names and types. Use in ``select``."""
    structs = [
        struct(
            *(
                as_column(value).cast(dtype).alias(name)
                for value, (name, dtype) in zip(row, column_types.items(), strict=True)
            )
        )
        for row in output_rows
    ]
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in column_types.items())
    return inline(
        F.array(*structs) if structs else F.array().cast(f"array<struct<{fields}>>")
    )

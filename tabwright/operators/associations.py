"""Pairwise association measures between the columns of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations, combinations_with_replacement, permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    get,
    lit,
    log,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tabwright.functions.aggregates import weighted_squared_deviations
from tabwright.functions.arrays import explode_cells, int_array
from tabwright.functions.numbers import finite_or_null, named
from tabwright.operators.anchors import PARTITION_COLUMN, AnchorPartitioning
from tabwright.operators.encoders import melt_categories
from tabwright.runtime import materialize, create_small_dataframe


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric columns over rows where both are finite.

    The correlation is null if either column is constant on those rows.
    """
    pairs = list(combinations(sorted(columns), 2))
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # Spark's corr fails on a constant column, even when guarded by a condition.
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    stats_df = (
        _melt_pairs(
            df, {column: finite_or_null(column) for column in columns}, pairs, "double"
        )
        .dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("pair_count"),
            when(both_vary, _clamp(pearson, -1.0)).alias("correlation"),
        )
    )
    pairs_df = create_small_dataframe(
        df.sparkSession,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "pair int, column_a string, column_b string",
    )
    return (
        pairs_df.join(stats_df, "pair", "left").drop("pair").fillna({"pair_count": 0})
    )


def uncertainty_coefficients(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the uncertainty coefficient (Theil's U) for each ordered pair of categorical columns.

    This is the fraction of one column's entropy explained by the other. Null is treated as a
    category, and a column with a single category counts as fully explained.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    string_cols = {column: named(column).cast("string") for column in columns}
    counts_df = _aggregate_melted(
        df,
        columns,
        len(pairs),
        melt=lambda input_df, keep: _melt_pairs(
            input_df, string_cols, pairs, "string", keep
        ),
        involves=lambda column: col("pair").isin(
            [i for i, pair in enumerate(pairs) if column in pair]
        ),
        keys=["pair", "a", "b"],
        aggregates=[count("*").alias("count")],
    )
    n = col("count")
    entropy = when(
        count("*") > 1, log(F.sum(n)) - F.sum(n * log(n)) / F.sum(n)
    ).otherwise(0.0)
    # The joint entropy of a column with itself is its marginal entropy.
    entropies_df = materialize(counts_df.groupBy("pair").agg(entropy))

    pair_index = {frozenset(pair): i for i, pair in enumerate(pairs)}
    ordered_pairs = [
        (
            target,
            given,
            *(
                pair_index[frozenset(names)]
                for names in ([target], [given], [target, given])
            ),
        )
        for target, given in permutations(columns, 2)
    ]
    schema = "explained_column string, given_column string, entropy_at int, given_at int, joint_at int"
    stats_df = create_small_dataframe(df.sparkSession, ordered_pairs, schema)
    for name in ("entropy", "given", "joint"):
        stats_df = stats_df.join(entropies_df.toDF(f"{name}_at", name), f"{name}_at")
    theils_u = 1 - zeroifnull(try_divide(col("joint") - col("given"), "entropy"))
    return stats_df.select(
        "explained_column",
        "given_column",
        "entropy",
        _clamp(theils_u, 0.0).alias("uncertainty"),
    )


def correlation_ratios(
    df: DataFrame, category_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Compute the correlation ratio (eta) for each pair of a categorical and a numeric column.

    This is the square root of between-category variance over total variance. Null is treated as
    a category, and only rows with a finite numeric value are included.
    """
    pair_keys = ["category_column", "numeric_column"]
    cells = [(lit(column), finite_or_null(column)) for column in numeric_cols]

    def melt(input_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        numeric_df = input_df.select(
            *keep,
            *map(named, category_cols),
            explode_cells(cells, numeric_column="string", _value="double"),
        )
        melted_df = melt_categories(
            numeric_df.dropna(subset=["_value"]),
            category_cols,
            [*keep, "numeric_column", "_value"],
        )
        return melted_df.withColumnRenamed("column_name", "category_column")

    category_stats_df = _aggregate_melted(
        df,
        category_cols,
        len(category_cols) * len(numeric_cols),
        melt=melt,
        involves=lambda column: col("category_column") == column,
        keys=[*pair_keys, "category"],
        aggregates=[
            count("*").alias("n"),
            avg("_value").alias("mean"),
            var_pop("_value").alias("variance"),
            F.min("_value").alias("low"),
            F.max("_value").alias("high"),
        ],
    )
    ss_between = weighted_squared_deviations(col("mean"), col("n"))
    ratio = sqrt(try_divide(ss_between, ss_between + F.sum(col("n") * col("variance"))))
    stats_df = category_stats_df.groupBy(*pair_keys).agg(
        F.sum("n").alias("row_count"),
        count("*").alias("categories"),
        when(F.min("low") < F.max("high"), ratio)
        .otherwise(0.0)
        .alias("correlation_ratio"),
    )
    pairs_df = create_small_dataframe(
        df.sparkSession,
        product(category_cols, numeric_cols),
        "category_column string, numeric_column string",
    )
    return pairs_df.join(stats_df, pair_keys, "left").fillna(
        0, ["row_count", "categories"]
    )


def _aggregate_melted(
    df: DataFrame,
    category_cols: Sequence[str],
    fanout: int,
    melt: Callable[[DataFrame, Sequence[str]], DataFrame],
    involves: Callable[[str], Column],
    keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Melt each row into ``fanout`` rows and aggregate them by ``keys``.

    ``melt`` takes a DataFrame and the columns to pass through. A high-cardinality column, such as
    a title, has nearly one group per row. The input is therefore partitioned by that column, so the
    melted rows that ``involves`` selects for it can be aggregated without a shuffle.
    """
    if not category_cols:
        return melt(df, []).groupBy(*keys).agg(*aggregates)
    anchor = AnchorPartitioning.of(df, category_cols, fanout)
    colocated_df = melt(anchor.placed, [PARTITION_COLUMN]).filter(involves(anchor.key))
    melted_df = melt(df.withColumn("_is_hot", anchor.is_hot), ["_is_hot"])
    shuffled_df = (
        melted_df.filter(col("_is_hot") | ~involves(anchor.key))
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return shuffled_df.unionByName(
        colocated_df.groupBy(PARTITION_COLUMN, *keys)
        .agg(*aggregates)
        .drop(PARTITION_COLUMN)
    )


def _melt_pairs(
    df: DataFrame,
    values: Mapping[str, Column],
    pairs: Sequence[tuple[str, str]],
    data_type: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode each row into one ``pair, a, b`` row per pair, without growing the query plan per pair."""
    value_index = {name: i for i, name in enumerate(values)}
    packed_df = df.select(
        *keep, array(*values.values()).cast(f"array<{data_type}>").alias("values")
    )
    exploded_df = packed_df.select(
        *keep, "values", explode(int_array(range(len(pairs)))).alias("pair")
    )
    pair_values = (
        get("values", get(int_array(value_index[pair[side]] for pair in pairs), "pair"))
        for side in (0, 1)
    )
    return exploded_df.select(*keep, "pair", *pair_values).toDF(*keep, "pair", "a", "b")


def _clamp(coefficient: Column, lower_bound: float) -> Column:
    """Clamp a coefficient to ``[lower_bound, 1]`` to correct for floating-point error."""
    return (
        when(coefficient > 1, 1.0)
        .when(coefficient < lower_bound, lower_bound)
        .otherwise(coefficient)
    )

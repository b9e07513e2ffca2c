"""Column-by-column comparison of a train and a test table.

Every function profiles all columns of its input tables: numeric columns as numbers and the rest as
text. To exclude columns, select a subset first. Non-finite numbers are treated as missing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count_if,
    desc,
    floor,
    hll_sketch_estimate,
    inline,
    kurtosis,
    least,
    lit,
    percentile_approx,
    row_number,
    skewness,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, NumericType

from tabwright.functions.arrays import explode_cells
from tabwright.functions.numbers import (
    normalize_double,
    equal_width_bin,
    finite_or_null,
    named,
)
from tabwright.operators.encoders import melt_categories
from tabwright.operators.lookup import attach, build_lookup
from tabwright.operators.ordering import add_running_total
from tabwright.operators.sketches import distinct_sketch
from tabwright.operators.splits import (
    SPLIT_COLUMN,
    find_matching_columns,
    union_train_test,
    replace_nan_with_null,
)
from tabwright.runtime import materialize, create_small_dataframe

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Approximate quantiles have a relative rank error of about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

COLUMN_KEY = [SPLIT_COLUMN, "column_name"]


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return find_matching_columns(rows, types=(NumericType,))


def text_columns(rows: DataFrame) -> list[str]:
    """Return the names of the non-numeric scalar columns, which are profiled as text."""
    return find_matching_columns(
        rows, types=(AtomicType,), exclude=numeric_columns(rows)
    )


def apply_per_split(
    train: DataFrame, test: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each split and union the results with an ``is_train`` flag."""
    return union_train_test(transform(train), transform(test))


def melt_numbers(rows: DataFrame) -> DataFrame:
    """Unpivot the numeric columns to ``column_name, value``, keeping only finite values."""
    cells = [(lit(column), finite_or_null(column)) for column in numeric_columns(rows)]
    return rows.select(
        explode_cells(cells, column_name="string", value="double")
    ).dropna()


def count_values_by_split(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return ``column_name, category, train_count, test_count`` per value, with null for missing values."""

    def melt_columns(rows: DataFrame) -> DataFrame:
        normalized_columns = {
            column: normalize_double(column) for column in numeric_columns(rows)
        }
        return melt_categories(rows.withColumns(normalized_columns), rows.columns)

    return (
        apply_per_split(train, test, melt_columns)
        .groupBy("column_name", "category")
        .agg(*_split_counts())
    )


def compare_columns(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return each train column's kind, per-split row, missing and distinct counts, and value overlap.

    Test metrics are null for columns that are absent from the test table.
    """
    is_not_null = col("category").isNotNull()
    metrics = {}
    for split in ("train", "test"):
        count = col(f"{split}_count")
        metrics[f"{split}_rows"] = F.sum(count)
        metrics[f"{split}_missing"] = F.sum(when(~is_not_null, count))
        metrics[f"{split}_distinct"] = count_if(is_not_null & (count > 0))
    metrics["shared_distinct"] = count_if(
        is_not_null & (least("train_count", "test_count") > 0)
    )
    totals = (
        count_values_by_split(train, test)
        .groupBy("column_name")
        .agg(*_alias_columns(metrics))
    )

    numeric_names = numeric_columns(train)
    columns_df = create_small_dataframe(
        train.sparkSession,
        [
            (name, "numeric" if name in numeric_names else "text")
            for name in train.columns
        ],
        "column_name string, kind string",
    )
    in_test = col("column_name").isin(test.columns)
    return columns_df.join(totals, "column_name", "left").withColumns(
        {
            name: when(in_test | name.startswith("train"), zeroifnull(name))
            for name in metrics
        }
    )


def describe_numeric_columns(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute counts, range, moments and exact interpolated quantiles per split and numeric column.

    Skewness and excess kurtosis are adjusted for sample bias.
    """
    values_df = apply_per_split(train, test, melt_numbers)
    value = col("value")
    n = F.count("*").cast("double")
    has_variance = F.min(value) < F.max(value)
    summary_stats = {
        "value_count": F.count("*"),
        "zero_count": count_if(value == 0),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean": avg(value),
        "std": when(has_variance, stddev_samp(value)).when(n > 1, 0.0),
    }
    shape_stats = {
        "skewness": when(
            has_variance & (n > 2), skewness(value) * sqrt(n * (n - 1)) / (n - 2)
        ),
        "kurtosis": when(
            has_variance & (n > 3),
            ((n + 1) * kurtosis(value) + 6) * (n - 1) / ((n - 2) * (n - 3)),
        ),
    }
    columns_df = create_small_dataframe(
        train.sparkSession,
        [
            (split, name)
            for split, df in ((1, train), (0, test))
            for name in numeric_columns(df)
        ],
        f"{SPLIT_COLUMN} int, column_name string",
    )
    return (
        columns_df.join(
            values_df.groupBy(*COLUMN_KEY).agg(
                *_alias_columns(summary_stats | shape_stats)
            ),
            COLUMN_KEY,
            "left",
        )
        .join(exact_quantiles(values_df, COLUMN_KEY), COLUMN_KEY, "left")
        .fillna(0, ["value_count", "zero_count"])
        .select(*COLUMN_KEY, *summary_stats, *QUANTILES, *shape_stats)
    )


def exact_quantiles(values_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``QUANTILES`` of the ``value`` column for each group.

    Spark's ``percentile`` collects all of a group's distinct values in one task. This keeps them
    distributed and uses a running total to find the two values around each quantile's position.
    """
    counts = values_df.groupBy(*group_keys, "value").agg(F.count("*").alias("n"))
    cumulative_counts = add_running_total(counts, "n", ["value"], group_keys)

    def get_value_at(position: Column) -> Column:
        contains_position = (col("before") <= position) & (
            position < col("before") + col("n")
        )
        return F.max(when(contains_position, col("value")))

    quantiles = {}
    for name, probability in QUANTILES.items():
        position = probability * (col("total") - 1)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        quantiles[name] = lower + (upper - lower) * F.max(position - floor(position))
    return cumulative_counts.groupBy(*group_keys).agg(*_alias_columns(quantiles))


def extreme_values(train: DataFrame, test: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` smallest, largest and most frequent values, with counts, per split and numeric column."""
    values_df = apply_per_split(train, test, melt_numbers)
    counts = values_df.groupBy(*COLUMN_KEY, "value").agg(
        F.count("*").alias("row_count")
    )
    scores = {
        "smallest": col("value"),
        "largest": -col("value"),
        "commonest": -col("row_count"),
    }
    cells = [(lit(kind), score) for kind, score in scores.items()]
    # The rank filter lets Spark keep only each partition's top-k rows before the window shuffle.
    rank_window = Window.partitionBy(*COLUMN_KEY, "kind").orderBy("score", "value")
    return (
        counts.select("*", explode_cells(cells, kind="string", score="double"))
        .select(
            *COLUMN_KEY,
            "kind",
            row_number().over(rank_window).alias("value_rank"),
            "value",
            "row_count",
        )
        .filter(col("value_rank") <= top_k)
    )


def estimate_columns(rows: DataFrame) -> DataFrame:
    """Compute each column's exact value and missing counts, and approximate distinct count and quantiles.

    Runs in a single pass and shuffles only fixed-size sketches.
    """
    numeric_names = numeric_columns(rows)
    summaries = []
    for column in rows.columns:
        value, quantiles = named(column), lit(None).cast("array<double>")
        if column in numeric_names:
            value = normalize_double(column)
            quantiles = percentile_approx(
                value, list(QUANTILES.values()), QUANTILE_ACCURACY
            )
        metrics = {
            "column_name": lit(column),
            "value_count": F.count(value),
            "missing_count": F.count("*") - F.count(value),
            "distinct_estimate": hll_sketch_estimate(distinct_sketch(value)),
            **{name: quantiles[i] for i, name in enumerate(QUANTILES)},
        }
        summaries.append(struct(*_alias_columns(metrics)))
    return rows.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def top_categories(train: DataFrame, test: DataFrame, top_k: int = 10) -> DataFrame:
    """Return counts and shares of each text column's ``top_k`` values by train count, plus a row for the rest."""
    value_counts = count_values_by_split(
        *(df.select(*map(named, text_columns(df))) for df in (train, test))
    )
    counts = materialize(value_counts.filter(col("category").isNotNull()))
    # The rank filter lets Spark keep only each partition's top-k rows before the window shuffle.
    rank_window = Window.partitionBy("column_name").orderBy(
        desc("train_count"), desc("test_count"), "category"
    )
    top_counts = counts.withColumn("value_rank", row_number().over(rank_window))
    top_counts = top_counts.filter(col("value_rank") <= top_k)

    signed_counts = counts.withColumn("sign", lit(1)).unionByName(
        top_counts.drop("value_rank").withColumn("sign", lit(-1))
    )
    remainder_sums = {
        name: F.sum(col(name) * col("sign")) for name in ("train_count", "test_count")
    }
    remainder_counts = (
        signed_counts.groupBy("column_name")
        .agg(*_alias_columns(remainder_sums), lit(top_k + 1).alias("value_rank"))
        .filter(col("train_count") + col("test_count") > 0)
    )
    ranked_counts = top_counts.unionByName(remainder_counts, allowMissingColumns=True)
    return _with_shares(
        ranked_counts.select("column_name", "value_rank", "category", *remainder_sums)
    )


def compute_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute per-column drift: train-only and test-only value counts, the share of test rows with an
    unseen value, and the total variation distance between the splits. Missing values are excluded.
    """
    counts = materialize(
        count_values_by_split(train, test).filter(col("category").isNotNull())
    )
    train_count = col("train_count")
    test_count = col("test_count")
    totals = counts.groupBy("column_name").agg(
        F.sum(train_count).alias("train_total"), F.sum(test_count).alias("test_total")
    )
    share_diff = F.abs(
        try_divide(train_count, "train_total") - try_divide(test_count, "test_total")
    )
    unseen_count = when(train_count == 0, test_count).otherwise(0)
    metrics = {
        "train_only_values": count_if(test_count == 0),
        "test_only_values": count_if(train_count == 0),
        "unseen_row_share": try_divide(F.sum(unseen_count), F.sum(test_count)),
        "total_variation": F.sum(share_diff) / 2,
    }
    counts_with_totals = attach(counts, build_lookup(totals, ["column_name"]))
    drift_df = counts_with_totals.groupBy("column_name").agg(*_alias_columns(metrics))
    columns_df = create_small_dataframe(
        train.sparkSession, zip(train.columns), "column_name string"
    )
    return columns_df.join(drift_df, "column_name", "left").fillna(0, list(metrics)[:2])


def compute_histograms(
    train: DataFrame, test: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute train and test counts and shares in equal-width bins over each numeric column's combined range."""
    ranges = finite_ranges(union_train_test(train, test).drop(SPLIT_COLUMN))

    def assign_bins(rows: DataFrame) -> DataFrame:
        cells = [
            (lit(column), equal_width_bin(column, *ranges[column], num_bins))
            for column in rows.columns
            if column in ranges
        ]
        return rows.select(explode_cells(cells, column_name="string", bin="int"))

    counts = (
        apply_per_split(train, test, assign_bins)
        .groupBy("column_name", "bin")
        .agg(*_split_counts())
    )
    bins_df = create_small_dataframe(
        train.sparkSession,
        [
            (
                column,
                i,
                low + i * (high - low) / num_bins,
                low + (i + 1) * (high - low) / num_bins,
            )
            for column, (low, high) in ranges.items()
            for i in range(num_bins)
        ],
        "column_name string, bin int, bin_low double, bin_high double",
    )
    histograms = bins_df.join(counts, ["column_name", "bin"], "left").fillna(
        0, ["train_count", "test_count"]
    )
    return _with_shares(histograms)


def target_means(rows: DataFrame, target: str, num_bins: int = 10) -> DataFrame:
    """Return ``column_name, bucket, row_count, mean_target`` over the rows with a finite target.

    A bucket is a text value or a numeric bin; missing values form the null bucket.
    """
    labelled_df = rows.filter(finite_or_null(target).isNotNull())
    features_df = labelled_df.drop(target)
    ranges = finite_ranges(features_df)
    bucketed_df = labelled_df.withColumns(
        {
            column: equal_width_bin(column, *ranges.get(column, (0, 0)), num_bins)
            for column in numeric_columns(features_df)
        }
    )
    return (
        melt_categories(
            bucketed_df.withColumnRenamed(target, "_target"),
            features_df.columns,
            keep=["_target"],
        )
        .groupBy("column_name", col("category").alias("bucket"))
        .agg(F.count("*").alias("row_count"), avg("_target").alias("mean_target"))
    )


def duplicate_rows(rows: DataFrame, position_col: str) -> DataFrame:
    """Return one row per duplicated record, ignoring ``position_col``, with ``copies``,
    ``first_{position_col}`` and ``last_{position_col}``. NaN is treated as null, and nulls compare equal.
    """
    record_columns = [column for column in rows.columns if column != position_col]
    record_counts = (
        replace_nan_with_null(rows)
        .groupBy(*map(named, record_columns))
        .agg(
            F.min(position_col).alias(f"first_{position_col}"),
            F.max(position_col).alias(f"last_{position_col}"),
            F.count("*").alias("copies"),
        )
    )
    return record_counts.filter(col("copies") > 1)


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``duplicate_rows``, which excludes first occurrences."""
    record_counts = (
        replace_nan_with_null(rows)
        .groupBy(*map(named, rows.columns))
        .agg(F.count("*").alias("_copies"))
    )
    total = zeroifnull(F.sum("_copies"))
    return record_counts.agg(
        total.alias("row_count"), (total - F.count("*")).alias("duplicate_rows")
    )


def finite_ranges(rows: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each numeric column's finite minimum and maximum, omitting columns with no finite values."""
    ranges = (
        melt_numbers(rows).groupBy("column_name").agg(F.min("value"), F.max("value"))
    )
    return {column: (low, high) for column, low, high in ranges.collect()}


def _split_counts() -> list[Column]:
    is_train = col(SPLIT_COLUMN) == 1
    return [
        count_if(is_train).alias("train_count"),
        count_if(~is_train).alias("test_count"),
    ]


def _with_shares(counts: DataFrame) -> DataFrame:
    """Add each row's share of its column's total. The input is aggregated, so window partitions are small."""
    column_window = Window.partitionBy("column_name")
    return counts.withColumns(
        {
            f"{split}_share": try_divide(
                f"{split}_count", F.sum(f"{split}_count").over(column_window)
            )
            for split in ("train", "test")
        }
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]

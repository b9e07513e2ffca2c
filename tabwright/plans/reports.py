"""Report jobs that profile and compare the train and test distributions."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.numbers import named
from tabwright.operators import associations, profiling
from tabwright.operators.profiling import numeric_columns, apply_per_split, text_columns
from tabwright.operators.splits import SPLIT_COLUMN
from tabwright.plans.encoding import CATEGORY_COLUMNS
from tabwright.plans.inputs import TARGET, YEAR, read_input, read_splits
from tabwright.runtime import run_concurrently, resolve_output_dir, spread
from tabwright.sources.folders import Version, VersionedFolder

SHARED_NUMERIC_COLUMNS = [YEAR, "critic_score", "critic_count", "user_count"]


def write_comparison(
    train: DataFrame,
    test: DataFrame,
    target: str,
    exclude_columns: Collection[str],
    output_dir: str,
) -> Version:
    """Compare any two DataFrames and write the report tables to a new version in ``output_dir``."""
    spark = train.sparkSession
    train, test = train.drop(*exclude_columns), test.drop(*exclude_columns)
    shared_columns = [
        named(column)
        for column in train.columns
        if column in test.columns and column != target
    ]

    def make_per_split_builder(
        transform: Callable[[DataFrame], DataFrame],
    ) -> Callable[[], DataFrame]:
        return lambda: apply_per_split(train, test, transform)

    section_builders = {
        "summary": lambda: profiling.compare_columns(train, test),
        "duplicate_rows": make_per_split_builder(profiling.count_duplicates),
        "numeric_summaries": lambda: profiling.describe_numeric_columns(train, test),
        "extreme_values": lambda: profiling.extreme_values(train, test),
        "top_categories": lambda: profiling.top_categories(train, test),
        "histograms": lambda: profiling.compute_histograms(
            train.select(shared_columns), test.select(shared_columns)
        ),
        "target_means": lambda: profiling.target_means(train, target),
        "correlations": make_per_split_builder(
            lambda df: associations.correlations(df, numeric_columns(df))
        ),
        "uncertainty_coefficients": make_per_split_builder(
            lambda df: associations.uncertainty_coefficients(df, text_columns(df))
        ),
        "correlation_ratios": make_per_split_builder(
            lambda df: associations.correlation_ratios(
                df, text_columns(df), numeric_columns(df)
            )
        ),
    }
    with VersionedFolder(spark, output_dir).new_version() as report:
        run_concurrently(
            spark,
            lambda name: report.write(name, section_builders[name]()),
            section_builders,
        )
    return report


def read_records(
    spark: SparkSession, data_dir: str, columns: list[str] | None = None
) -> tuple[DataFrame, ...]:
    """Read the given columns of the train and test games, defaulting to all except ``line_no``."""
    splits = read_splits(spark, data_dir)
    return tuple(df.select(columns) if columns else df.drop("line_no") for df in splits)


def compare_train_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full train/test comparison report and return its per-column summary."""
    train, test = map(spread, read_splits(spark, data_dir))
    report_dir = resolve_output_dir(spark, output_dir, "comparison")
    return write_comparison(train, test, TARGET, ["line_no"], report_dir).read(
        "summary"
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, moments, zero count and exact quantiles of each numeric column, per split."""
    return profiling.describe_numeric_columns(*read_records(spark, data_dir))


def profile_extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each numeric column's five smallest, largest and most frequent values to reveal sentinel values."""
    return profiling.extreme_values(*read_records(spark, data_dir))


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test frequencies for the ten most common training values of each string column."""
    return profiling.top_categories(*read_records(spark, data_dir))


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each shared numeric column, using the same ten bins for both splits."""
    return profiling.compute_histograms(
        *read_records(spark, data_dir, SHARED_NUMERIC_COLUMNS)
    )


def profile_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales of the labelled games per category and per numeric bin."""
    train = read_input(spark, data_dir, "games_train").select(
        *CATEGORY_COLUMNS, *SHARED_NUMERIC_COLUMNS, TARGET
    )
    return profiling.target_means(train, TARGET).withColumnRenamed(
        "mean_target", "mean_sales"
    )


def profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records within each split."""
    duplicates = apply_per_split(
        *read_splits(spark, data_dir),
        lambda df: profiling.duplicate_rows(df, "line_no"),
    )
    return duplicates.select(
        SPLIT_COLUMN, "first_line_no", "last_line_no", "copies", "name", "platform"
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all columns in one pass per split, using approximate distinct counts and quantiles."""
    return apply_per_split(
        *map(spread, read_records(spark, data_dir)), profiling.estimate_columns
    )


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric columns per split to help detect target leakage."""
    return apply_per_split(
        *read_records(spark, data_dir),
        lambda df: associations.correlations(df, numeric_columns(df)),
    )


def category_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uncertainty coefficient (Theil's U) for each ordered pair of categorical columns, per split."""
    return apply_per_split(
        *read_records(spark, data_dir, CATEGORY_COLUMNS),
        lambda df: associations.uncertainty_coefficients(spread(df), CATEGORY_COLUMNS),
    )


def category_numeric_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation ratio for each pair of categorical and numeric columns, per split."""

    def compute_ratios(df: DataFrame) -> DataFrame:
        return associations.correlation_ratios(
            spread(df), CATEGORY_COLUMNS, numeric_columns(df)
        )

    return apply_per_split(*read_records(spark, data_dir), compute_ratios)


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train/test distribution drift for the title and categorical columns.

    Frequency encoding is misleading for a column whose test values are mostly unseen in training.
    """
    return profiling.compute_drift(
        *read_records(spark, data_dir, ["name", *CATEGORY_COLUMNS])
    )

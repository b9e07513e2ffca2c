"""Schemas and readers for the input tables of the game-sales jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.splits import SPLIT_COLUMN, union_train_test
from tabwright.sources.folders import Folder, VersionedFolder
from tabwright.sources.tables import read_table, stream_table

GAME_KEY = [SPLIT_COLUMN, "line_no"]
TARGET = "global_sales"
YEAR = "year_of_release"
SALES_COLUMNS = ("na_sales", "eu_sales", "jp_sales", "other_sales", TARGET)

# Training record fields, in file order. Test records omit the sales columns.
GAME_FIELDS = {
    "name": "string",
    "platform": "string",
    "year_of_release": "int",
    "genre": "string",
    "publisher": "string",
    "na_sales": "double",
    "eu_sales": "double",
    "jp_sales": "double",
    "other_sales": "double",
    "global_sales": "double",
    "critic_score": "double",
    "critic_count": "double",
    "user_score": "string",
    "user_count": "double",
    "developer": "string",
    "rating": "string",
}
TRAIN_RECORD_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in GAME_FIELDS.items()
)
TEST_RECORD_SCHEMA = ", ".join(
    f"{name} {dtype}"
    for name, dtype in GAME_FIELDS.items()
    if name not in SALES_COLUMNS
)

SCHEMAS = {
    "games_train": f"line_no bigint, {TRAIN_RECORD_SCHEMA}",
    "games_test": f"line_no bigint, {TEST_RECORD_SCHEMA}",
    "game_csv_lines": "file_path string, line_no bigint, line_text string",
    "title_fixes": "name string, fix string",
    "feature_ranking": "line_no bigint, feature string, importance double",
    "submission_rows": "file_path string, byte_offset bigint, global_sales double",
    "blend_weights": "member_no bigint, file_path string, weight double",
    "holdout_outputs": "run_name string, line_no bigint, fold int, log_prediction double",
    "fold_outputs": "line_no bigint, fold int, log_prediction double",
    "eval_log": (
        "run_id bigint, fold int, iteration int, eval_rmse double, train_rmse double, "
        "logged_at timestamp_ntz"
    ),
    "split_counts": "run_id bigint, fold int, feature string, splits bigint",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its schema from ``SCHEMAS``."""
    return read_table(spark, data_dir, table_name, SCHEMAS[table_name])


def read_log(
    spark: SparkSession, data_dir: str, runs_dir: str | None, table_name: str
) -> DataFrame:
    """Read a log table across all runs in ``runs_dir``, or from ``data_dir`` if ``runs_dir`` is None."""
    if runs_dir is None:
        return read_input(spark, data_dir, table_name)
    return VersionedFolder(spark, runs_dir).read_all(f"{table_name}.parquet")


def has_input(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether an optional input table exists."""
    return Folder(spark, data_dir).holds(f"{table_name}.parquet")


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table's files as a streaming DataFrame."""
    return stream_table(spark, data_dir, table_name, SCHEMAS[table_name])


def read_splits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw train and test games as separate DataFrames."""
    return read_input(spark, data_dir, "games_train"), read_input(
        spark, data_dir, "games_test"
    )


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of train and test games, keyed by ``GAME_KEY``. Test rows get a target of 0."""
    return union_train_test(*read_splits(spark, data_dir), target=TARGET)

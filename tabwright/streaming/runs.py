"""Streaming jobs for model predictions and training metrics.

Rows may be duplicated or arrive arbitrarily late and must still count exactly once. These jobs
therefore set no watermark, and their state grows with the input; use the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    current_timestamp,
    max_by,
    when,
    window,
)

from tabwright.functions.numbers import finite_or_null, from_log_target
from tabwright.plans.inputs import TARGET, stream_input
from tabwright.runtime import resolve_output_dir
from tabwright.sources.folders import VersionedFolder
from tabwright.sources.keyed_table import UpsertTable
from tabwright.streaming.sinks import AppendedTables, run_stream

MONITOR_WINDOW = "10 minutes"


def stream_fold_average(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
    num_folds: int = 5,
) -> DataFrame:
    """Append each game's mean prediction in the micro-batch in which its last fold output arrives.

    Each game has one state row with every fold's output and first-seen batch timestamp. Duplicates
    change neither, so each game is appended only once. A replayed batch keeps its timestamp.
    """
    output_dir = resolve_output_dir(spark, output_dir, "fold-average")

    def min_per_fold(column: str) -> list[Column]:
        return [
            F.min(when(col("fold") == fold, col(column)))
            for fold in range(1, num_folds + 1)
        ]

    mean = sum(min_per_fold("log_prediction")) / num_folds
    completed_df = (
        stream_input(spark, data_dir, "fold_outputs")
        .filter(
            col("fold").between(1, num_folds)
            & finite_or_null("log_prediction").isNotNull()
        )
        .withColumn("arrived", current_timestamp())
        .groupBy("line_no")
        .agg(
            mean.alias("mean_log_prediction"),
            array_max(array(min_per_fold("arrived"))).alias("completed"),
        )
        .filter(
            col("mean_log_prediction").isNotNull()
            & (col("completed") == current_timestamp())
        )
        .select(
            "line_no",
            "mean_log_prediction",
            from_log_target("mean_log_prediction").alias(TARGET),
        )
    )
    folder = VersionedFolder(spark, f"{output_dir}/batches")
    sink = AppendedTables(folder, lambda batch_df: {"predictions": batch_df})
    run_stream(completed_df, sink, output_dir, "update", follow)
    return sink.read("predictions")


def stream_training_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Track each fold's rounds and validation loss in ten-minute windows; late rows update their window."""
    output_dir = resolve_output_dir(spark, output_dir, "monitor")
    window_start = window("logged_at", MONITOR_WINDOW)["start"].alias("window_start")
    metrics_df = (
        stream_input(spark, data_dir, "eval_log")
        .dropDuplicates(["run_id", "fold", "iteration"])
        .select(
            "run_id",
            "fold",
            window_start,
            "iteration",
            finite_or_null("eval_rmse").alias("loss"),
        )
        .groupBy("run_id", "fold", "window_start")
        .agg(
            count("*").alias("rounds"),
            F.max("iteration").alias("last_iteration"),
            max_by("loss", "iteration").alias("last_eval_rmse"),
            F.min("loss").alias("best_eval_rmse"),
        )
    )
    sink = UpsertTable(
        spark, f"{output_dir}/windows", ["run_id", "fold", "window_start"]
    )
    run_stream(metrics_df, sink, output_dir, "update", follow)
    return sink.read()

"""Parquet input tables, each a file or folder named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BYTES_PER_CORE_AND_BATCH = 256 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read a table with an explicit schema, avoiding a job to infer it from file footers."""
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    batch_bytes = BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # The file stream source only accepts a single file if its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")

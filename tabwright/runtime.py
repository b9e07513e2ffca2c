"""Spark session setup, checkpointing, and utilities shared by all jobs."""

from __future__ import annotations

import math
import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MAX_TASKS_PER_CORE = 3

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streams have no watermark, so their state is unbounded and may not fit in the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class ConvergenceWarning(RuntimeWarning):
    """An iterative fit reached its iteration limit before converging."""


def warn_unconverged(algorithm: str, max_iterations: int) -> None:
    """Warn that a fit stopped at its iteration limit without converging."""
    warnings.warn(
        f"{algorithm} has not converged in {max_iterations} passes; allow more.",
        ConvergenceWarning,
        stacklevel=3,
    )


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tabwright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tabwright-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        output_dir
        or f"{get_checkpoint_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint that survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_columns(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as Parquet to allow column and partition pruning.

    This also gives Spark accurate size statistics. A checkpoint inherits its plan's size estimate,
    and in iterative joins that estimate grows so large that query planning stalls.
    """
    path = resolve_output_dir(rows.sparkSession, None, "table")
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_aggregates(
    rows: DataFrame, aggregates: Sequence[Column]
) -> tuple[DataFrame, list]:
    """Checkpoint ``rows`` and compute ``aggregates`` in the same job, returning both results."""
    exprs_by_name = {
        f"total_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in exprs_by_name.items())
        )
    )
    metrics = observation.get
    return checkpointed_df, [metrics[name] for name in exprs_by_name]


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage with an unknown input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def compute_num_partitions(
    spark: SparkSession, total_size: int, most_per_task: int
) -> int:
    """Return the partition count for a workload of known size.

    Uses ``get_parallelism`` capped at a few tasks per core, unless ``most_per_task`` requires more.
    """
    default_partitions = min(
        get_parallelism(spark),
        MAX_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return max(default_partitions, math.ceil(total_size / most_per_task))


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files, whose row groups would leave most cores idle.

    Large inputs are returned unchanged.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    is_small = (
        scan.rdd.getNumPartitions() <= 2 * cores and len(scan.inputFiles()) < cores
    )
    return scan.repartition(cores) if is_small else scan


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition and sort by a unique key so that seeded sampling is independent of input order."""
    return rows.repartition(num_partitions, *key).sortWithinPartitions(*key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each call separately so that each thread gets its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of parameters or scores via Arrow, so that it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(rows: DataFrame) -> list[Row]:
    """Collect a small DataFrame whose rows become columns, files or job parameters.

    Like ``pivot``, this fails if there are more than ``spark.sql.pivotMaxValues`` rows.
    """
    max_rows = int(rows.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise ValueError(
            f"Over {max_rows} values of {rows.columns}; raise spark.sql.pivotMaxValues."
        )
    return collected


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Collect a column's sorted, distinct non-null values, subject to the ``collect_bounded`` limit."""
    return [
        row[0]
        for row in collect_bounded(
            rows.select(column).dropna().distinct().orderBy(column)
        )
    ]

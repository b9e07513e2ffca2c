"""Distributed summation and table persistence for model parameter matrices."""

from __future__ import annotations

import io
import math
import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.functions.kernels import split_into_chunks
from tabwright.sources.folders import Folder

CHUNK_SCHEMA = "strip int, values binary"
ELEMENTS_PER_CHUNK = 64 * 1024
BYTES_PER_SAVED_CHUNK = 256 * 1024
# Partial sums up to this total size are collected directly; above it, they are first reduced in a shuffle.
DIRECT_SUM_BYTES = 16 * 1024 * 1024
MAX_RESIDENT_BYTES = 8 * 1024 * 1024


def spill_if_large(matrix: np.ndarray) -> np.ndarray:
    """Spill a large matrix to its own memory-mapped temporary file. Use for long-lived, rarely read data."""
    if matrix.nbytes <= MAX_RESIDENT_BYTES:
        return matrix
    with tempfile.TemporaryFile() as file:
        matrix.tofile(file)
        return np.asarray(np.memmap(file, matrix.dtype, "c", shape=matrix.shape))


def release_memory() -> None:
    """Return unused memory to the OS. Allocators cache it per thread, so it builds up across concurrent fits."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sum_matrices(
    df: DataFrame,
    add_batch: Callable[..., None],
    *totals: np.ndarray,
    fetch_once: bool = False,
) -> None:
    """Run ``add_batch(batch, *matrices)`` over a materialized DataFrame and add the results to ``totals``.

    Each task accumulates into zero matrices shaped like ``totals`` and emits them as chunks that can
    be summed in parallel. The amount of data collected depends on matrix size, not on row count.
    With ``fetch_once``, only one copy of the matrices is collected, even if there are few tasks.
    """
    matrix_specs = [(total.shape, total.dtype) for total in totals]
    chunks = split_into_chunks(totals, ELEMENTS_PER_CHUNK)
    chunk_dtypes = [chunk.dtype for chunk in chunks]

    def to_record_batch(chunk_id: int, chunk: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"strip": pa.array([chunk_id], pa.int32()), "values": [chunk.tobytes()]}
        )

    def accumulate_chunks(batches: Iterable[pa.RecordBatch], acc: list | dict) -> None:
        for batch in batches:
            for chunk_id, values in zip(
                batch["strip"].to_pylist(), batch["values"], strict=True
            ):
                acc[chunk_id] += np.frombuffer(
                    values.as_buffer(), chunk_dtypes[chunk_id]
                )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = [np.zeros(shape, dtype) for shape, dtype in matrix_specs]
        for batch in batches:
            add_batch(batch, *partial_sums)
        return starmap(
            to_record_batch,
            enumerate(split_into_chunks(partial_sums, ELEMENTS_PER_CHUNK)),
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_sums = defaultdict(float)
        accumulate_chunks(batches, chunk_sums)
        return starmap(to_record_batch, chunk_sums.items())

    sums_df = df.mapInArrow(compute_partial_sums, CHUNK_SCHEMA)
    if (
        fetch_once
        or sum(total.nbytes for total in totals) * df.rdd.getNumPartitions()
        > DIRECT_SUM_BYTES
    ):
        sums_df = sums_df.repartition("strip").mapInArrow(
            merge_partial_sums, CHUNK_SCHEMA
        )
    accumulate_chunks(sums_df.toArrow().to_batches(), chunks)
    release_memory()


def save_matrices(
    folder: Folder, name: str, matrices: Mapping[str, np.ndarray]
) -> None:
    """Save named matrices as a table of binary chunks of a single NumPy archive.

    Array columns would be far slower. The archive is broadcast because a local DataFrame would keep
    several copies of it on the JVM heap.
    """
    archive = io.BytesIO()
    np.savez(archive, **matrices)
    content = archive.getvalue()
    chunk_size = BYTES_PER_SAVED_CHUNK
    broadcast_content = folder.spark.sparkContext.broadcast(content)

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id in batch["id"].to_pylist():
                chunk = broadcast_content.value[
                    chunk_id * chunk_size : (chunk_id + 1) * chunk_size
                ]
                yield pa.record_batch(
                    {"strip": pa.array([chunk_id], pa.int32()), "values": [chunk]}
                )

    folder.write(
        name,
        folder.spark.range(0, math.ceil(len(content) / chunk_size), 1, 1).mapInArrow(
            generate_chunks, CHUNK_SCHEMA
        ),
    )
    broadcast_content.destroy()
    del archive, content
    release_memory()


def load_matrices(folder: Folder, name: str) -> dict[str, np.ndarray]:
    """Load the matrices written by ``save_matrices``."""
    chunks = folder.read(name).toArrow().sort_by("strip")["values"]
    archive = np.load(io.BytesIO(b"".join(chunk.as_buffer() for chunk in chunks)))
    del chunks
    return {
        matrix_name: spill_if_large(archive[matrix_name]) for matrix_name in archive
    }

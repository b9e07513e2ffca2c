"""The few NumPy routines that tasks run on Arrow batches.

They travel with the tasks that use them, so executors do not need this package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql.pandas.types import to_arrow_type

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Intermediate results are computed this many numbers at a time, which stay in a core's cache.
MAX_CHUNK_ELEMENTS = 100_000

MLLIB_VECTOR_ARROW_TYPE = to_arrow_type(VectorUDT())


def iter_chunk_slices(rows: int, numbers_per_row: int) -> Iterator[slice]:
    """Slices that cover the rows, each within ``CACHED_NUMBERS``."""
    step = max(1, MAX_CHUNK_ELEMENTS // max(1, numbers_per_row))
    return (slice(first, first + step) for first in range(0, rows, step))


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """Equally long arrays as the rows of a matrix, with NaN for null elements."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def to_arrays(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_coo_entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """MLlib's sparse vectors as the rows, columns and weights of their entries."""
    indices = vectors.field("indices")
    rows = pc.list_parent_indices(indices).to_numpy()
    return (
        rows,
        indices.flatten().to_numpy(),
        vectors.field("values").flatten().to_numpy(),
    )


def to_sparse_vectors(
    shape: tuple[int, int], rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> pa.Array:
    """The reverse of ``to_entries``, for entries that are sorted by row and column."""
    count, width = shape
    offsets = np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)
    fields = [
        np.zeros(count, np.int8),
        np.full(count, width, np.int32),
        pa.ListArray.from_arrays(
            offsets, columns.astype(np.int32), MLLIB_VECTOR_ARROW_TYPE["indices"].type
        ),
        pa.ListArray.from_arrays(
            offsets, weights, MLLIB_VECTOR_ARROW_TYPE["values"].type
        ),
    ]
    return pa.StructArray.from_arrays(fields, fields=list(MLLIB_VECTOR_ARROW_TYPE))


def split_into_chunks(matrices: Sequence[np.ndarray], length: int) -> list[np.ndarray]:
    """Views that cover the numbers of contiguous matrices in pieces of at most ``length``."""
    return [
        matrix.ravel()[first : first + length]
        for matrix in matrices
        for first in range(0, matrix.size, length)
    ]


def add_sparse_product(
    total: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    dense: np.ndarray,
) -> None:
    """``total += sparse @ dense``. Rows with equally many entries are multiplied as one batch."""
    by_row = np.argsort(rows, kind="stable")
    columns = columns[by_row]
    weights = weights[by_row]
    targets, starts, lengths = np.unique(
        rows[by_row], return_index=True, return_counts=True
    )
    for length in np.unique(lengths):
        alike = np.flatnonzero(lengths == length)
        for chunk in iter_chunk_slices(len(alike), length * dense.shape[1]):
            # A single row may be so long that it would gather a copy of all of ``dense``.
            for piece in iter_chunk_slices(length, dense.shape[1]):
                cells = starts[alike[chunk], None] + np.arange(*piece.indices(length))
                gathered = dense[columns[cells]].astype(weights.dtype, copy=False)
                total[targets[alike[chunk]]] += np.einsum(
                    "re,rek->rk", weights[cells], gathered
                )


def find_nearest_centroids(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each point, the index of the nearest centre and the Euclidean distance to it."""
    squared = np.empty((len(centres), len(points)))
    for chunk in iter_chunk_slices(len(points), centres.size):
        offsets = points[None, chunk].astype(float, copy=False) - centres[:, None]
        squared[:, chunk] = np.einsum("cpd,cpd->cp", offsets, offsets)
    return squared.argmin(axis=0).astype(np.int32), np.sqrt(squared.min(axis=0))


def exp_digamma(values: np.ndarray) -> np.ndarray:
    """``exp(digamma(values))`` to three digits: two steps of its recurrence, then its asymptote."""
    shifted = values + 1.5
    return (shifted + (1 / 24) / shifted) * np.exp(-1 / values - 1 / (values + 1))


def infer_topic_counts(
    vectors: pa.Array, affinity: np.ndarray, prior: float, tolerance: float
) -> Iterator[tuple]:
    """Deal the weights of sparse vectors out to topics, given each column's ``affinity`` to them.

    Yields some ``rows`` at a time, with their ``columns[row, entry]`` and ``counts[row, entry, topic]``.
    """
    rows, columns, weights = to_coo_entries(vectors)
    targets, starts, lengths = np.unique(rows, return_index=True, return_counts=True)
    for length in np.unique(lengths):
        alike = np.flatnonzero(lengths == length)
        for chunk in iter_chunk_slices(len(alike), length * affinity.shape[1]):
            cells = starts[alike[chunk], None] + np.arange(length)
            own = affinity[columns[cells]]
            own *= _infer_topic_mixtures(own, weights[cells], prior, tolerance)[:, None]
            yield targets[alike[chunk]], columns[cells], own * (
                weights[cells] / own.sum(axis=2)
            )[..., None]


def _infer_topic_mixtures(
    affinity: np.ndarray, weights: np.ndarray, prior: float, tolerance: float
) -> np.ndarray:
    """Each row's affinity to the topics, once its counts change on average by no more than ``tolerance``."""
    counts = np.ones((len(weights), affinity.shape[2]))
    settled, rows, is_open = (
        np.empty_like(counts),
        np.arange(len(counts)),
        np.ones(len(counts), bool),
    )
    while len(rows):
        mixture, before = exp_digamma(counts), counts
        scale = weights / np.einsum("rek,rk->re", affinity, mixture)
        counts = prior + mixture * np.einsum("rek,re->rk", affinity, scale)
        ends = is_open & ~(np.abs(counts - before).mean(axis=1) > tolerance)
        settled[rows[ends]] = mixture[ends]
        is_open &= ~ends
        if is_open.mean() < 0.8:
            rows, counts, affinity, weights = (
                part[is_open] for part in (rows, counts, affinity, weights)
            )
            is_open = is_open[is_open]
    return settled

"""Truncated SVD of a sparse matrix stored as one Spark row per matrix row, without centring.

Uses subspace iteration (Halko, Martinsson and Tropp, 2011), which needs only a few passes over
the data. MLlib's ``computeSVD`` needs one pass per Lanczos step, hundreds for 200 components.
The basis has one row per matrix column. It is broadcast if it fits in ``MAX_BASIS_BYTES``; for
wider matrices it is kept as a DataFrame and joined to the matrix entries.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable
from contextlib import nullcontext
from itertools import count
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    xxhash64,
)

from tabwright.functions.kernels import (
    add_sparse_product,
    to_arrays,
    to_coo_entries,
    to_matrix,
)
from tabwright.functions.vectors import explode_sparse_vector
from tabwright.operators.lookup import attach, build_lookup
from tabwright.operators.matrices import release_memory, spill_if_large, sum_matrices
from tabwright.operators.ordering import add_row_number
from tabwright.runtime import materialize, warn_unconverged

Basis = TypeVar("Basis", np.ndarray, DataFrame)

MAX_BASIS_BYTES = 256 * 1024 * 1024
EXTRA_DIRECTIONS = 24
MAX_PASSES = 30
# Each initial vector is a standard basis vector plus random noise with this norm.
START_NOISE = 4.0
# Squared singular values below this fraction of the largest are rounding noise beyond the matrix rank.
RANK_TOLERANCE = 1e-14
INDEPENDENCE_TOLERANCE = 1e-10
# In single precision, components this many times smaller than the largest are lost to rounding error.
SINGLE_PRECISION_RANGE = 10_000
# Each task returns a partial sum as large as the basis, so it should process many entries per matrix column.
ENTRIES_PER_COLUMN_AND_TASK = 16
# A fit holds three copies of its basis. Fits with a larger basis run one at a time to limit peak memory.
SIDE_BY_SIDE_BASIS_BYTES = 8 * 1024 * 1024
# Maximum size of the double-precision basis panel sent to a task, and of the partial sum it returns.
PANEL_BYTES = 16 * 1024 * 1024

_LARGE_FIT = threading.Lock()


class Projection(NamedTuple):
    """The top right singular vectors by descending singular value, zero-padded beyond the matrix rank.

    They are stored in factored form to save space: matrix column ``c`` has the loadings
    ``share[c] * basis[basis_row[c]] @ rotation``.
    """

    basis_row: np.ndarray
    share: np.ndarray
    basis: np.ndarray
    rotation: np.ndarray


def make_projector(
    spark: SparkSession, projection: Projection
) -> Callable[[Column | str], Column]:
    """Return a UDF that projects sparse vectors without a shuffle. All calls to it share one broadcast."""
    broadcast_projection = spark.sparkContext.broadcast(tuple(projection))

    @arrow_udf("array<double>")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        basis_row, column_scale, basis, rotation = broadcast_projection.value
        row, column, weight = to_coo_entries(vectors)
        projected = np.zeros((len(vectors), basis.shape[1]))
        add_sparse_product(
            projected, row, basis_row[column], weight * column_scale[column], basis
        )
        # Multiply row by row so that rounding does not depend on a vector's position in the batch.
        return to_arrays((projected[:, None] @ rotation)[:, 0])

    return project_vectors


def basis_fits_broadcast(width: int, rank: int) -> bool:
    """Return whether the basis for ``width`` columns is small enough for ``fit_projection`` to broadcast."""
    return 8 * width * (rank + EXTRA_DIRECTIONS) <= MAX_BASIS_BYTES


def fit_projection(
    rows: DataFrame,
    vector_col: str,
    width: int,
    rank: int,
    seed: int,
    tolerance: float,
    dtype: type = float,
    copies: str | None = None,
    max_passes: int = MAX_PASSES,
) -> Projection:
    """Fit the top ``rank`` components of materialized sparse vectors with at most ``width`` dimensions.

    Iteration stops when the mean estimated relative gain in each component's captured squared norm
    is within ``tolerance``. This keeps a dominant component from masking unconverged ones.
    A ``dtype`` of ``np.float32`` halves data transfer, but falls back to double precision if the spectrum is steep.
    ``copies`` names an optional column of frequency weights for deduplicated rows.
    """
    if not basis_fits_broadcast(width, rank):
        raise ValueError(
            f"A {width} by {rank} basis is too large; use fit_component_table."
        )
    rows = rows.select(vector_col, sqrt(copies or lit(1)).alias("scale"))
    basis_row, column_scale, squared_norms, num_entries = _merge_collinear_columns(
        rows, vector_col, width
    )
    if not (rank and num_entries):
        return Projection(
            basis_row,
            column_scale,
            np.zeros((1 + len(squared_norms), 0), np.float32),
            np.zeros((0, rank)),
        )
    num_partitions = 1 + math.ceil(
        num_entries / (ENTRIES_PER_COLUMN_AND_TASK * len(squared_norms))
    )
    # Using more partitions than cores would only shuffle more partial sums.
    matrix_df = rows.coalesce(
        min(num_partitions, rows.sparkSession.sparkContext.defaultParallelism)
    )

    # The tall matrices may be single precision. The small ones are exact for the rounded basis, so
    # the components are still orthonormal in double precision.
    def multiply_panel(basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        broadcast_basis = rows.sparkSession.sparkContext.broadcast(basis)

        def accumulate_batch(
            batch: pa.RecordBatch, product: np.ndarray, projected_gram: np.ndarray
        ) -> None:
            row, column, weight = to_coo_entries(batch[0])
            column, weight = (
                basis_row[column],
                weight * column_scale[column] * batch["scale"].to_numpy()[row],
            )
            projected = np.zeros((batch.num_rows, len(projected_gram)))
            add_sparse_product(projected, row, column, weight, broadcast_basis.value)
            rounded = projected.astype(product.dtype, copy=False)
            add_sparse_product(
                product, column, row, weight.astype(product.dtype), rounded
            )
            projected_gram += projected.T @ projected

        products = np.zeros_like(basis), np.zeros((basis.shape[1], basis.shape[1]))
        sum_matrices(matrix_df, accumulate_batch, *products)
        broadcast_basis.destroy()
        return products

    def multiply(basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # A single-precision product is not accurate enough to derive the projected Gram matrix from.
        if basis.nbytes <= PANEL_BYTES or basis.dtype != float:
            return multiply_panel(basis)
        product = np.empty_like(basis)
        panel_width = max(1, PANEL_BYTES // basis[:, 0].nbytes)
        for start in range(0, basis.shape[1], panel_width):
            product[:, start : start + panel_width], _ = multiply_panel(
                basis[:, start : start + panel_width].copy()
            )
        return product, basis.T @ product

    basis_bytes = (
        len(squared_norms) * (rank + EXTRA_DIRECTIONS) * np.dtype(dtype).itemsize
    )
    with _LARGE_FIT if basis_bytes > SIDE_BY_SIDE_BASIS_BYTES else nullcontext():
        basis, rotation = _iterate(
            _start(squared_norms, rank, seed, dtype),
            rank,
            tolerance,
            max_passes,
            multiply,
            _gram_matrix,
            _multiply_by_small_matrix,
        )
        basis = spill_if_large(basis)
        release_memory()
    return Projection(basis_row, column_scale, basis, rotation)


def fit_component_table(
    entries: DataFrame,
    row_key: str,
    rank: int,
    seed: int,
    tolerance: float,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Fit the top components of a matrix of any width and return them as ``position, vector`` rows.

    ``entries`` should be materialized and have ``position``, ``weight`` and the column named by ``row_key``.
    """

    def multiply(basis: DataFrame) -> tuple[DataFrame, np.ndarray]:
        projected = materialize(project_entries(entries, row_key, basis))
        return materialize(
            _weighted_sums(entries, projected, row_key, "position")
        ), _distributed_gram_matrix(projected)

    if entries.isEmpty():
        return entries.select("position", array("weight").alias("vector"))
    initial_basis = _initial_basis_table(entries, rank, seed)
    factors = _iterate(
        initial_basis,
        rank,
        tolerance,
        max_passes,
        multiply,
        _distributed_gram_matrix,
        _multiply_table_by_small_matrix,
    )
    return _multiply_table_by_small_matrix(*factors)


def project_entries(
    entries: DataFrame, row_key: str, components: DataFrame
) -> DataFrame:
    """Project rows onto the components from ``fit_component_table``, returning one ``vector`` per ``row_key``."""
    return _weighted_sums(entries, components, "position", row_key)


def _iterate(
    basis: Basis,
    rank: int,
    tolerance: float,
    max_passes: int,
    multiply: Callable[[Basis], tuple[Basis, np.ndarray]],
    compute_gram: Callable[[Basis], np.ndarray],
    multiply_by_small: Callable[[Basis, np.ndarray], Basis],
) -> tuple[Basis, np.ndarray]:
    """Run subspace iteration on ``A'A``; return a basis and the rotation mapping it to the singular vectors.

    For a basis ``Q`` (array or DataFrame), ``multiply`` returns the tall ``A'AQ`` and the small ``Q'A'AQ``.
    """
    gram = compute_gram(basis)
    for num_passes in count(1):
        product, projected_gram = multiply(basis)
        norms = np.sqrt(np.diag(gram))
        gram_eigenvalues, gram_eigenvectors = _top_eigenpairs(
            gram / np.outer(norms, norms), INDEPENDENCE_TOLERANCE
        )
        whitening = gram_eigenvectors / np.outer(norms, np.sqrt(gram_eigenvalues))
        eigenvalues, eigenvectors = _top_eigenpairs(
            whitening.T @ projected_gram @ whitening, RANK_TOLERANCE
        )
        rotation = whitening @ eigenvectors
        rotation *= np.sign(
            rotation[np.abs(rotation).argmax(axis=0), np.arange(len(eigenvalues))]
        )
        # A converged component maps to itself, so any squared norm above 1 estimates the remaining gain.
        next_basis = multiply_by_small(product, rotation / eigenvalues)
        del product
        gram = compute_gram(next_basis)
        gain = (np.diag(gram) - 1)[:rank].mean()
        # The basis lies in the row space only after the first iteration.
        has_converged = num_passes > 1 and gain <= tolerance
        if has_converged or num_passes >= max_passes:
            if not has_converged:
                warn_unconverged("The SVD", num_passes)
            return basis, np.pad(rotation, ((0, 0), (0, rank)))[:, :rank].copy()
        basis = next_basis


def _top_eigenpairs(
    symmetric_matrix: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvalues above ``tolerance`` times the largest, in descending order, and their eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    top_indices = np.flatnonzero(eigenvalues > tolerance * eigenvalues[-1])[::-1]
    return eigenvalues[top_indices], eigenvectors[:, top_indices]


def _merge_collinear_columns(
    rows: DataFrame, vector_col: str, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Merge columns that are multiples of each other, such as the n-grams of one rare title.

    Merging shrinks the basis without changing the singular values. Collinear columns are detected by
    their normalised dot products with two random vectors. Returns each column's merged index and its
    norm relative to the merged column, the merged columns' squared norms, and the nonzero entry count.
    """
    random_columns = [
        (xxhash64(lit(i), vector_col) / 2.0**63).alias(f"draw_{i}") for i in (0, 1)
    ]
    weight = col("weight") * col("scale")
    column_stats = (
        rows.select(vector_col, "scale", *random_columns)
        .select(
            "scale",
            "draw_0",
            "draw_1",
            explode_sparse_vector(vector_col).alias("position", "weight"),
        )
        .filter(weight != 0)
        .groupBy("position")
        .agg(
            F.count("*"),
            F.sum(weight * weight),
            *(F.sum(weight * col(f"draw_{i}")) for i in (0, 1)),
        )
    )
    position, entry_counts, squared_norms, *dot_products = (
        column.to_numpy() for column in column_stats.toArrow().columns
    )
    signature = (
        (dot_products[0] + 1j * dot_products[1]) / np.sqrt(squared_norms)
    ).astype(np.complex64)
    group_ids = np.unique(signature, return_inverse=True)[1]
    merged_squared_norms = np.bincount(group_ids, squared_norms)
    basis_row = np.zeros(width, np.int32)
    column_scale = np.zeros(width)
    basis_row[position], column_scale[position] = group_ids, np.sqrt(
        squared_norms / merged_squared_norms[group_ids]
    )
    return basis_row, column_scale, merged_squared_norms, int(entry_counts.sum())


def _start(squared_norms: np.ndarray, rank: int, seed: int, dtype: type) -> np.ndarray:
    """Build a random initial basis, biased towards the largest-norm columns to speed up convergence.

    With too little noise, components spread over small-norm columns would emerge so slowly that
    the iteration would falsely appear to have converged.
    """
    num_vectors = min(rank + EXTRA_DIRECTIONS, len(squared_norms))
    # Round so that the order of equal-norm columns does not depend on summation order.
    top_columns = np.argsort(-squared_norms.astype(np.float32), kind="stable")[
        :num_vectors
    ]
    initial_basis = np.random.default_rng(seed).random(
        (len(squared_norms), num_vectors), dtype
    )
    initial_basis -= 0.5
    initial_basis *= START_NOISE * math.sqrt(12 / len(squared_norms))
    initial_basis[top_columns, np.arange(num_vectors)] += 1
    return initial_basis


def _gram_matrix(tall: np.ndarray) -> np.ndarray:
    blocks = (
        block.astype(float) for block in np.array_split(tall, 1 + len(tall) // 4096)
    )
    return sum(block.T @ block for block in blocks)


def _multiply_by_small_matrix(tall: np.ndarray, small: np.ndarray) -> np.ndarray:
    column_norms = np.linalg.norm(small, axis=0)
    needs_double_precision = (
        column_norms.max() > SINGLE_PRECISION_RANGE * column_norms.min()
    )
    return tall @ small.astype(float if needs_double_precision else tall.dtype)


def _initial_basis_table(entries: DataFrame, rank: int, seed: int) -> DataFrame:
    """Build the initial basis as a DataFrame; the distributed counterpart of ``_start``."""
    squared_norms = entries.groupBy("position").agg(
        F.sum(col("weight") ** 2).alias("energy")
    )
    ranked_columns = add_row_number(
        squared_norms, "place", [desc("energy"), "position"]
    )
    width = ranked_columns.count()

    def initialize_element(vector_index: Column) -> Column:
        noise = xxhash64(lit(seed), "position", vector_index) / 2.0**63
        one_hot = (vector_index == col("place")).cast("double")
        return one_hot + noise * START_NOISE * math.sqrt(3 / width)

    vector_indices = sequence(lit(0), lit(min(rank + EXTRA_DIRECTIONS, width) - 1))
    return materialize(
        ranked_columns.select(
            "position", transform(vector_indices, initialize_element).alias("vector")
        )
    )


def _weighted_sums(
    entries: DataFrame, vectors: DataFrame, join_key: str, group_key: str
) -> DataFrame:
    weighted_vector = transform("vector", lambda element: element * col("weight"))
    total = vector_to_array(Summarizer.sum(array_to_vector(weighted_vector)))
    return (
        attach(entries, build_lookup(vectors, [join_key]), how="inner")
        .groupBy(group_key)
        .agg(total.alias("vector"))
    )


def _distributed_gram_matrix(tall: DataFrame) -> np.ndarray:
    def accumulate_batch(batch: pa.RecordBatch, total: np.ndarray) -> None:
        block = to_matrix(batch[0])
        total += block.T @ block

    num_columns = tall.select(size("vector")).first()[0]
    gram = np.zeros((num_columns, num_columns))
    sum_matrices(tall.select("vector"), accumulate_batch, gram)
    return gram


def _multiply_table_by_small_matrix(tall: DataFrame, small: np.ndarray) -> DataFrame:
    @arrow_udf("array<double>")
    def multiply_vectors(vectors: pa.Array) -> pa.Array:
        return to_arrays(to_matrix(vectors) @ small)

    return materialize(tall.withColumn("vector", multiply_vectors("vector")))

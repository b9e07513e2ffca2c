"""Shared assertions and brute-force reference computations for the test suite."""

import csv
import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

DUCKDB_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
}


def run_sql(data_dir, query):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its schema and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.sql(query)
        return (
            list(zip(result.columns, map(str, result.types), strict=True)),
            result.fetchall(),
        )


def sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def assert_matches_sql(result_df, data_dir, query):
    expected_schema, expected_rows = run_sql(data_dir, query)
    assert [
        (name, DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes
    ] == expected_schema
    assert_same_rows(result_df.collect(), expected_rows)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _row_sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _is_close(found, wanted):
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-7, abs_tol=1e-8)
    return found == wanted


def physical_plan(df):
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_games_by_key(data_dir):
    """Return the train and test games keyed by ``(is_train, line_no)``."""
    splits = {
        1: read_rows(data_dir, "games_train"),
        0: read_rows(data_dir, "games_test"),
    }
    return {
        (is_train, row["line_no"]): row
        for is_train, rows in splits.items()
        for row in rows
    }


def read_csv_parts(path):
    """Read a directory of CSV part files in filename order and return the header and records."""
    header, records = None, []
    for part_file in sorted(Path(path).glob("part-*")):
        with part_file.open(newline="") as file:
            header, *part_records = csv.reader(file)
        records += part_records
    return header, records


def read_prediction_file(path):
    header, records = read_csv_parts(path)
    assert header == ["Global_Sales"]
    return [float(value) if value else None for (value,) in records]


def latest_version_dir(base_dir):
    return Path(base_dir) / max(
        marker.name for marker in (Path(base_dir) / "_commits").glob("[0-9]*")
    )


def read_log_labels(data_dir):
    """Return ``log1p`` of each finite, non-negative label, keyed by line number."""
    sales = {
        row["line_no"]: row["global_sales"]
        for row in read_rows(data_dir, "games_train")
    }
    valid_sales = {
        line_no: value
        for line_no, value in sales.items()
        if value is not None and 0 <= value < math.inf
    }
    return {line_no: math.log1p(value) for line_no, value in valid_sales.items()}


def assert_is_truncated_svd(embedding, matrix, min_energy_ratio):
    """Assert that the embedding projects the matrix onto orthonormal components with near-optimal energy."""
    energies = (embedding**2).sum(axis=0)
    optimal_energies = (
        np.linalg.svd(matrix, compute_uv=False)[: embedding.shape[1]] ** 2
    )
    assert (
        min_energy_ratio * optimal_energies.sum()
        <= energies.sum()
        <= optimal_energies.sum() * (1 + 1e-9)
    )
    assert (np.diff(energies) <= 1e-9 * energies[0]).all()
    assert (
        np.linalg.norm(embedding, axis=1) <= np.linalg.norm(matrix, axis=1) * (1 + 1e-9)
    ).all()
    assert not embedding[:, np.linalg.matrix_rank(matrix) :].any()
    components = np.linalg.lstsq(matrix, embedding[:, energies > 0], rcond=None)[0]
    np.testing.assert_allclose(
        matrix @ components, embedding[:, energies > 0], atol=1e-6
    )
    np.testing.assert_allclose(
        components.T @ components, np.eye(components.shape[1]), atol=1e-5
    )


def assert_is_k_means(points, assignments, weights=None, k=10):
    """Assert that no cluster is needlessly empty and nearly all weight is assigned to the nearest centroid."""
    points, assignments = np.array(points), np.array(assignments)
    weights = np.ones(len(points)) if weights is None else np.array(weights)
    cluster_ids = sorted(set(assignments))
    assert cluster_ids == list(range(min(k, len(np.unique(points.round(9), axis=0)))))
    centroids = [
        np.average(points[assignments == i], axis=0, weights=weights[assignments == i])
        for i in cluster_ids
    ]
    nearest = np.argmin(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids], axis=0
    )
    assert np.average(nearest == assignments, weights=weights) >= 0.98


def within_between_similarity_ratio(vectors, groups):
    """Return the ratio of the mean pairwise dot product within groups to that between groups."""
    vectors, groups = np.array(vectors), np.array(groups)
    group_vectors = [vectors[groups == group] for group in np.unique(groups)]
    within_sum = sum((rows.sum(axis=0) ** 2).sum() for rows in group_vectors)
    within_pair_count = sum(len(rows) ** 2 for rows in group_vectors)
    within_mean = (within_sum - (vectors**2).sum()) / (within_pair_count - len(vectors))
    between_mean = ((vectors.sum(axis=0) ** 2).sum() - within_sum) / (
        len(vectors) ** 2 - within_pair_count
    )
    return within_mean / between_mean


def score(data_dir, rows, column="prediction"):
    """Compute the RMSLE of predictions for games in the training set."""
    labels = read_log_labels(data_dir)
    errors = [
        math.log1p(row[column]) - labels[row.line_no]
        for row in rows
        if row.line_no in labels
    ]
    return math.sqrt(np.mean(np.square(errors)))


def assert_beats_constant_baseline(data_dir, rows, column="prediction"):
    labels = read_log_labels(data_dir)
    baseline_rmsle = np.std(
        [labels[row.line_no] for row in rows if row.line_no in labels]
    )
    assert score(data_dir, rows, column) < 0.85 * baseline_rmsle


def assert_folds_grouped_by_publisher(rows, num_folds):
    """Assert that each publisher is in one fold and publishers are split evenly, with extras in the first folds."""
    publisher_folds = {(row.publisher, row.fold) for row in rows}
    assert len(publisher_folds) == len(dict(publisher_folds))
    assert Counter(fold for _, fold in publisher_folds) == Counter(
        i % num_folds + 1 for i in range(len(publisher_folds))
    )

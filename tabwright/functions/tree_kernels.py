"""NumPy kernels for training and scoring regression trees on blocks of binned rows.

Like the other kernels, these are pickled by value with the tasks that use them.
"""

from __future__ import annotations

import gc
import math
import sys
from bisect import bisect
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from tabwright.functions.kernels import iter_chunk_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bin combinations allowed per bundle; more are allowed if they average at least ROWS_PER_COMBINATION rows each.
BASE_COMBINATION_BUDGET = 1100
ROWS_PER_COMBINATION = 16
MAX_COMBINATIONS = 2**15
MAX_CANDIDATE_COMBINATIONS = 2**24
# Adding one feature may grow a lookup table by at most this multiple of the combination limit.
BASE_FEATURE_BUDGET = 2
# Number of rows that share one random seed during sampling.
ROWS_PER_CHUNK = 80_000
# Maximum number of leaves for bitmask prediction, which uses one bit per leaf.
MAX_LEAF_BITS = 16
# Once a buffer of this size has been freed, the allocator reuses smaller buffers instead of calling mmap again.
ALLOCATOR_REUSE_BYTES = 30 * 1024 * 1024


class Tree(NamedTuple):
    """A tree whose nodes are numbered from 0, parents first, with each node's output in ``values``.

    A split is ``node, left child, feature, condition``, and the right child is ``left child + 1``. The
    condition is the last bin that goes left or, for a categorical feature, a mask of the bins that go right.
    """

    splits: Sequence[tuple[int, int, int, int | np.ndarray]]
    values: np.ndarray


class FeatureBundles(NamedTuple):
    """Dictionary-encoded binned rows in which adjacent features share one code per bin combination.

    Decode a bundle with ``tables[bundle][:, codes[bundle]]``. The encoding is lossless, and dependent
    features, such as aggregates over the same key, cost no more per row than a single feature.
    """

    codes: np.ndarray
    tables: Sequence[np.ndarray]


def prepare_worker() -> None:
    """Tune a Python worker's GC and allocator for many short tasks with large temporary arrays."""
    # A reused worker runs GC after every task; freezing avoids rescanning all loaded modules each time.
    if not gc.get_freeze_count():
        gc.freeze()
    np.empty(ALLOCATOR_REUSE_BYTES, np.uint8)


def compute_quantile_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values that define at most ``max_bins`` bins of similar frequency."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    selected = []
    cumulative_counts = np.cumsum(counts)
    for index, rank in enumerate(
        ((cumulative_counts[:-1] + cumulative_counts[1:]) / 2).tolist()
    ):
        if rank > (len(selected) + 1) * len(values) / max_bins:
            selected.append(index)
    return midpoints[selected]


def bin_features(
    matrix: np.ndarray,
    thresholds: dict[int, np.ndarray],
    cardinalities: dict[int, int],
    max_bins: int,
) -> np.ndarray:
    """Return bin indices in feature-major order. Invalid categorical values go to an extra, final bin."""
    binned = np.zeros(matrix.shape[::-1], np.min_scalar_type(max_bins))
    for feature, edges in thresholds.items():
        binned[feature] = np.searchsorted(edges, matrix[:, feature])
    for feature, cardinality in cardinalities.items():
        category_ids = matrix[:, feature].clip(0, cardinality).astype(int)
        binned[feature] = np.where(
            category_ids == matrix[:, feature], category_ids, cardinality
        )
    return binned


def bundle_features(binned: np.ndarray) -> FeatureBundles:
    """Greedily add each feature to the current bundle unless its lookup table would exceed the budget.

    Every pass scans a table's combinations once per feature. A feature that is functionally dependent on a wide
    bundle is therefore added to it, while one that would multiply its combinations starts a new bundle.
    """
    max_combinations = min(
        MAX_COMBINATIONS,
        max(BASE_COMBINATION_BUDGET, binned.shape[1] // ROWS_PER_COMBINATION),
    )
    codes, tables = [], []
    for column in binned:
        num_bins = int(column.max()) + 1
        if tables and tables[-1].shape[1] * num_bins <= MAX_CANDIDATE_COMBINATIONS:
            joint_codes = codes[-1].astype(np.intp) * num_bins + column
            is_seen = np.zeros(tables[-1].shape[1] * num_bins, bool)
            is_seen[joint_codes] = True
            seen = np.flatnonzero(is_seen)
            growth = len(seen) * (len(tables[-1]) + 1) - tables[-1].size
            if (
                len(seen) <= max_combinations
                and growth <= BASE_FEATURE_BUDGET * max_combinations
            ):
                code_map = np.empty(len(is_seen), np.uint16)
                code_map[seen] = np.arange(len(seen))
                codes[-1] = code_map.take(joint_codes)
                tables[-1] = np.vstack(
                    [
                        tables[-1].take(seen // num_bins, axis=1),
                        (seen % num_bins).astype(binned.dtype),
                    ]
                )
                continue
        codes.append(column)
        tables.append(np.arange(num_bins, dtype=binned.dtype)[None])
    return FeatureBundles(np.array(codes), tables)


def sample_rows(seed: Sequence[int], num_rows: int, fraction: float) -> np.ndarray:
    """Return a Bernoulli sample mask, using raw bits to test whether each float32 draw is below ``fraction``."""
    bits = (
        np.random.default_rng(seed)
        .bit_generator.random_raw((num_rows + 1) // 2)
        .view(np.uint32)
    )
    return bits[:num_rows] < math.ceil(float(np.float32(fraction)) * 2**24) << 8


def sample_row_range(
    seed: Sequence[int], offset: int, num_rows: int, fraction: float
) -> np.ndarray:
    """Apply ``sample_rows`` starting at ``offset``. Sampling depends on the row index, not on block boundaries."""
    end = offset + num_rows
    starts = range(offset - offset % ROWS_PER_CHUNK, end, ROWS_PER_CHUNK)
    masks = [
        sample_rows(
            [*seed, start // ROWS_PER_CHUNK], min(ROWS_PER_CHUNK, end - start), fraction
        )
        for start in starts
    ]
    return np.hstack(masks)[offset - starts[0] :]


def predict_leaves(tree: Tree, bundles: FeatureBundles) -> np.ndarray:
    """Return the leaf node id of each row."""
    nodes = np.zeros(bundles.codes.shape[1], np.min_scalar_type(len(tree.values)))
    decisions = _evaluate_splits(tree, bundles)
    for node, left, *_ in tree.splits:
        packed, bit = decisions[node]
        step = ((packed & bit) > 0).view(np.uint8) + nodes.dtype.type(left - node)
        step *= (nodes == node).view(np.uint8)
        nodes += step
    return nodes


def predict_tree(tree: Tree, bundles: FeatureBundles) -> np.ndarray:
    """Return the leaf value of each row.

    Each bin combination in a bundle gets a bitmask of reachable leaves, and ANDing a row's masks leaves exactly
    one bit set. This takes one lookup per row and bundle, regardless of the number of splits.
    """
    internal_nodes = {node for node, *_ in tree.splits}
    leaves = [node for node in range(len(tree.values)) if node not in internal_nodes]
    if not 1 < len(leaves) <= MAX_LEAF_BITS:
        return tree.values.take(predict_leaves(tree, bundles))
    mask_type = np.min_scalar_type(2 ** len(leaves) - 1).type
    subtree_masks = {leaf: mask_type(1 << index) for index, leaf in enumerate(leaves)}
    values_by_mask = np.empty(2 ** len(leaves), tree.values.dtype)
    values_by_mask[list(subtree_masks.values())] = tree.values[leaves]
    leaf_masks = {}
    for node, left, bundle, goes_right in reversed(_build_split_masks(tree, bundles)):
        subtree_masks[node] = subtree_masks[left] | subtree_masks[left + 1]
        unreachable = (goes_right.view(np.uint8) * subtree_masks[node]) ^ subtree_masks[
            left + 1
        ]
        leaf_masks[bundle] = leaf_masks.get(bundle, ~mask_type(0)) & ~unreachable
    bits = reduce(
        np.bitwise_and,
        (gather(table, bundles.codes[bundle]) for bundle, table in leaf_masks.items()),
    )
    return gather(values_by_mask, bits)


def predict_ensemble(
    binned: np.ndarray, leaf_masks: dict[int, np.ndarray], leaf_values: np.ndarray
) -> np.ndarray:
    """Sum ``leaf_values[tree, leaf]`` for each row, vectorized over all trees.

    ``leaf_masks[feature][bin, tree]`` is a bitmask of the leaves reachable by a row in that bin.
    """
    sums = np.empty(binned.shape[1])
    tree_offsets = np.arange(0, leaf_values.size, leaf_values.shape[1])
    for chunk in iter_chunk_slices(len(sums), len(leaf_values)):
        bits = reduce(
            np.bitwise_and,
            (
                table.take(binned[feature, chunk], axis=0)
                for feature, table in leaf_masks.items()
            ),
        )
        sums[chunk] = gather(
            leaf_values.ravel(), np.bitwise_count(bits - 1) + tree_offsets
        ).sum(axis=1)
    return sums


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[..., indices]``. Indices must be valid; bounds checking would double the runtime."""
    return values.take(indices, axis=-1, mode="wrap")


def update_residuals(
    trees: Sequence[Tree], bundles: FeatureBundles, residuals: np.ndarray
) -> np.ndarray:
    """Return the residuals after subtracting the predictions of ``trees``."""
    for tree in trees:
        predictions = predict_tree(tree, bundles)
        residuals = np.subtract(residuals, predictions, out=predictions)
    return residuals


def add_histograms(
    histograms: np.ndarray,
    bundles: FeatureBundles,
    residuals: np.ndarray,
    slots: np.ndarray,
) -> None:
    """Accumulate row counts and residual sums into ``histograms[slot, :, feature, bin]``."""
    num_slots, _, _, num_bins = histograms.shape
    feature = 0
    for codes, table in zip(*bundles, strict=True):
        if num_slots > 1:
            codes = codes + slots * np.min_scalar_type(num_slots * table.shape[1]).type(
                table.shape[1]
            )
        flat_codes = codes.astype(np.intp)
        counts = np.bincount(flat_codes)
        nonempty = np.flatnonzero(counts > 0)
        stats = (
            counts[nonempty].astype(float),
            np.bincount(flat_codes, residuals)[nonempty],
        )
        slot = nonempty // table.shape[1]
        for bins in (
            table.take(nonempty - slot * table.shape[1], axis=1) + slot * num_bins
        ):
            for stat, weights in enumerate(stats):
                histograms[:, stat, feature] += np.bincount(
                    bins, weights, num_slots * num_bins
                ).reshape(num_slots, num_bins)
            feature += 1


def _build_split_masks(
    tree: Tree, bundles: FeatureBundles
) -> list[tuple[int, int, int, np.ndarray]]:
    """Return each split's node, left child, bundle and a mask of the bundle's combinations that go right."""
    starts = list(accumulate(map(len, bundles.tables), initial=0))
    split_masks = []
    for node, left, feature, condition in tree.splits:
        bundle = bisect(starts, feature) - 1
        bins = bundles.tables[bundle][feature - starts[bundle]]
        split_masks.append(
            (
                node,
                left,
                bundle,
                (
                    bins > condition
                    if isinstance(condition, int)
                    else condition.take(bins)
                ),
            )
        )
    return split_masks


def _evaluate_splits(
    tree: Tree, bundles: FeatureBundles
) -> dict[int, tuple[np.ndarray, int]]:
    """Map each split node to a packed byte per row and the bit meaning "go right". Eight splits share one lookup."""
    splits_by_bundle, decisions = {}, {}
    for node, _, bundle, goes_right in _build_split_masks(tree, bundles):
        splits_by_bundle.setdefault(bundle, []).append((node, goes_right))
    for bundle, splits in splits_by_bundle.items():
        for batch in batched(splits, 8):
            table = sum(
                goes_right.view(np.uint8) * (1 << index)
                for index, (_, goes_right) in enumerate(batch)
            )
            packed = table.take(bundles.codes[bundle])
            decisions |= {
                node: (packed, 1 << index) for index, (node, _) in enumerate(batch)
            }
    return decisions

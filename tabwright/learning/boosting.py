"""Incremental squared-error gradient boosting, for datasets too large to refit trees from scratch.

Rows are binned once and persisted on the executors in compact blocks with their residuals. Each tree level takes
one pass that builds histograms by node, feature and bin. Only the histograms reach the driver, which picks the splits.
The fixed overhead of a pass is comparable to aggregating millions of rows, so multiple fits share each pass.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import batched, product
from operator import add
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, spark_partition_id

from tabwright.functions.kernels import to_matrix
from tabwright.functions.tree_kernels import (
    FeatureBundles,
    Tree,
    add_histograms,
    sample_row_range,
    compute_quantile_thresholds,
    gather,
    predict_tree,
    prepare_worker,
    update_residuals,
    bin_features,
    bundle_features,
)
from tabwright.functions.vectors import to_dense_array
from tabwright.learning.folds import split_fold
from tabwright.operators.matrices import DIRECT_SUM_BYTES
from tabwright.runtime import get_checkpoint_dir, union_all

if TYPE_CHECKING:
    from tabwright.learning.learners import BoostedTrees

# As in MLlib, bin thresholds are computed from a sample of this size. Trees are trained on all rows.
THRESHOLD_SAMPLE_ROWS = 10_000
# Number of Arrow batches combined into one training block and one validation block per fit.
BATCHES_PER_BLOCK = 25
# Launching a task costs about as much as summing this many elements. A square root balances the two costs.
TASK_OVERHEAD_ELEMENTS = 2_000_000
# How often updated residuals are persisted (in trees) and checkpointed (in persists).
TREES_PER_PERSIST = 3
PERSISTS_PER_CHECKPOINT = 25
# A gain below this fraction of the node's own score is treated as floating-point error.
GAIN_TOLERANCE = 1e-13


@dataclass(slots=True)
class Node:
    """A tree node's row count, residual sum and, for internal nodes, its split as defined in ``Tree``."""

    rows: float
    total: float
    left: int = -1
    feature: int = -1
    test: int | np.ndarray = -1
    gain: float = -1.0

    @property
    def mean(self) -> float:
        return self.total / self.rows if self.rows else 0.0


class Booster:
    """Training state (``trees`` and losses) for one fit that holds out a ``fold`` of the labelled ``examples``.

    ``sizes`` holds the cardinality of each categorical feature, and ``thresholds`` the bin thresholds of each
    continuous feature. The final model uses the first ``best`` trees.
    """

    def __init__(
        self,
        params: BoostedTrees,
        examples: DataFrame,
        fold: int,
        shape: tuple[int, int],
    ):
        self.examples, self.fold, (train_df, _) = (
            examples,
            fold,
            split_fold(examples, fold),
        )
        self.rules, self.seed, (self.rows, self.width) = (
            params,
            params.seed % 2**64,
            shape,
        )
        self.trees = []
        self.weights = []
        self.losses = []
        self.train_losses = []
        self.best = 1
        self.sizes = _get_category_cardinalities(train_df)
        self.bins = max([params.bins, *self.sizes.values()])
        sample_df = train_df.sample(
            min(1.0, max(THRESHOLD_SAMPLE_ROWS, params.bins**2) / self.rows),
            params.seed,
        )
        self.thresholds = {
            i: edges
            for i, edges in _compute_bin_thresholds(sample_df, params.bins).items()
            if i not in self.sizes
        }
        self._start_tree()

    @property
    def is_finished(self) -> bool:
        rounds = len(self.trees)
        return rounds >= self.rules.max_rounds or (
            bool(self.losses) and rounds - self.best >= self.rules.patience
        )

    def record(self, error_stats: np.ndarray) -> None:
        """Record training and validation RMSE from row counts and squared error sums, and update the best round."""
        train_loss, loss = (
            math.sqrt(sse / num_rows) if num_rows else None
            for num_rows, sse in error_stats
        )
        self.train_losses.append(train_loss)
        if loss is not None:
            self.losses.append(loss)
        if loss is None or loss < self.losses[self.best - 1]:
            self.best = len(self.trees)

    def add_level(self, histograms: np.ndarray) -> None:
        """Split the deepest ``nodes`` using the histograms of the ``wanted`` nodes, then update ``wanted``.

        Candidate features are sampled independently for each node.
        """
        level_histograms = {}
        for node_id, histogram in zip(self.wanted, histograms, strict=True):
            level_histograms[node_id] = histogram
            if node_id:
                # Histogram subtraction: aggregate only the smaller child and derive the larger from the parent.
                larger, parent_histogram = self._siblings.pop(node_id)
                level_histograms[larger] = parent_histogram - histogram
            else:
                self.nodes = [Node(*histogram[:, 0].sum(axis=1))]
        self._depth += 1
        for node_id, histogram in level_histograms.items():
            features = np.sort(
                self._draw.permutation(self.width)[
                    : math.ceil(self.rules.feature_share * self.width)
                ]
            )
            is_split = self._depth <= self.rules.max_depth and self._split(
                self.nodes, node_id, histogram, features
            )
            if is_split and self._depth < self.rules.max_depth:
                children = self.nodes[node_id].left, self.nodes[node_id].left + 1
                smaller, larger = sorted(
                    children, key=lambda child: self.nodes[child].rows
                )
                self._siblings[smaller] = larger, histogram
        self.wanted = list(self._siblings)

    def add_tree(self) -> None:
        """Add the completed tree to the ensemble and start the next one."""
        self.weights.append(self.rules.learning_rate if self.trees else 1.0)
        self.trees.append(self.nodes)
        self._start_tree()

    def trees_from(self, start: int) -> list[Tree]:
        """Return the weighted trees from index ``start`` onwards, in the format used by executor tasks."""
        return list(map(_build_tree, self.trees[start:], self.weights[start:]))

    def slot_tree(self) -> Tree:
        """Return the partial tree with 1-based histogram slots as values for ``wanted`` nodes, and 0 elsewhere."""
        slots = np.zeros(len(self.nodes), np.min_scalar_type(len(self.wanted)))
        slots[self.wanted] = range(1, len(self.wanted) + 1)
        return _build_tree(self.nodes, 1.0)._replace(values=slots)

    def _start_tree(self) -> None:
        self.nodes, self.wanted, self._siblings, self._depth = [Node(0, 0)], [0], {}, 0
        self._draw = np.random.default_rng([self.seed, len(self.trees)])

    def _split(
        self,
        nodes: list[Node],
        node_id: int,
        histogram: np.ndarray,
        features: np.ndarray,
    ) -> bool:
        """Apply the split that most reduces the node's squared error, and return whether one was found."""
        node, (counts, sums) = nodes[node_id], histogram[:, features]
        # The optimal categorical split is a prefix of the categories sorted by mean residual.
        means = np.divide(
            sums, counts, out=np.full_like(sums, np.inf), where=counts > 0
        )
        is_categorical = np.isin(features, list(self.sizes))
        order = np.argsort(
            np.where(is_categorical[:, None], means, 0), axis=1, kind="stable"
        )
        n_left, left_sum = (
            np.take_along_axis(stat, order, 1).cumsum(axis=1) for stat in (counts, sums)
        )
        n_right = node.rows - n_left
        right_sum = node.total - left_sum
        mean_diff = left_sum / n_left.clip(1) - right_sum / n_right.clip(1)
        gains = np.where(
            np.minimum(n_left, n_right) >= self.rules.leaf_rows,
            n_left * n_right * mean_diff**2,
            0,
        )
        best, cut = map(int, np.unravel_index(gains.argmax(), gains.shape))
        if gains[best, cut] <= GAIN_TOLERANCE * node.total**2:
            return False
        node.left, node.feature, node.test = len(nodes), int(features[best]), cut
        node.gain = gains[best, cut] / node.rows**2
        if is_categorical[best]:
            cardinality = self.sizes[node.feature]
            node.test = ~np.isin(np.arange(cardinality + 1), order[best, : cut + 1])
            # MLlib models route an unseen category to the child with more categories.
            node.test[cardinality] = cut + 1 <= cardinality // 2
        nodes += [
            Node(n_left[best, cut], left_sum[best, cut]),
            Node(n_right[best, cut], right_sum[best, cut]),
        ]
        return True


def train_boosters(boosters: Sequence[Booster]) -> None:
    """Train all boosters to completion, using only as many passes as the longest fit would need alone."""
    active = dict(enumerate(boosters))
    with closing(_PersistedBlocks(active)) as blocks:
        while active:
            splitting = active
            while splitting:
                for fit_id, (histograms, error_stats) in blocks.sums(splitting).items():
                    booster = active[fit_id]
                    if booster.trees and booster.wanted == [0]:
                        booster.record(error_stats)
                    if not booster.is_finished:
                        booster.add_level(histograms)
                active = {
                    fit_id: booster
                    for fit_id, booster in active.items()
                    if booster.wanted != [0]
                }
                splitting = {
                    fit_id: booster
                    for fit_id, booster in active.items()
                    if booster.wanted
                }
            for booster in active.values():
                booster.add_tree()
            blocks.end_round(active)


class _PersistedBlocks:
    """Row blocks of several fits, persisted on the executors with residuals and sample masks for upcoming trees."""

    def __init__(self, boosters: Mapping[int, Booster]):
        by_dataset = defaultdict(dict)
        for fit_id, booster in boosters.items():
            by_dataset[id(booster.examples)][fit_id] = booster
        blocks_df = union_all(map(_blocks, by_dataset.values()))
        get_checkpoint_dir(blocks_df.sparkSession)
        num_elements = sum(
            booster.rows * booster.width for booster in boosters.values()
        )
        target_tasks = math.ceil(math.sqrt(num_elements / TASK_OVERHEAD_ELEMENTS))
        self._tasks = max(
            2, min(blocks_df.sparkSession.sparkContext.defaultParallelism, target_tasks)
        )
        keys = "fit", "is_held_out", "partition", "number"
        sorted_df = blocks_df.repartitionById(
            self._tasks, sum(map(col, keys)) % self._tasks
        ).sortWithinPartitions(*keys)
        self._stored: list[RDD] = []
        self._rounds = self._stored_rounds = 0
        self._store(
            sorted_df.rdd.map(
                lambda row: (
                    *(row[key] for key in keys),
                    *pickle.loads(row.block),
                    None,
                )
            ),
            boosters,
        )

    def sums(
        self, boosters: Mapping[int, Booster]
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Aggregate the histograms of each fit's ``wanted`` nodes in a single pass.

        At the root level, also compute row counts and squared error sums for the training and validation sets.
        """
        shapes = {
            fit_id: (len(b.wanted), 2, b.width, b.bins + 1)
            for fit_id, b in boosters.items()
        }
        trees_by_fit = {
            fit_id: (b.slot_tree(), b.trees_from(self._stored_rounds))
            for fit_id, b in boosters.items()
        }

        def aggregate_partition(
            blocks: Iterable[tuple],
        ) -> Iterable[tuple[int, np.ndarray]]:
            prepare_worker()
            totals = {
                fit_id: np.zeros(math.prod(shape) + 4)
                for fit_id, shape in shapes.items()
            }
            for (
                fit_id,
                is_held_out,
                *_,
                codes,
                tables,
                residuals,
                sample_masks,
            ) in blocks:
                if fit_id not in trees_by_fit:
                    continue
                (tree, pending_trees), bundles = trees_by_fit[fit_id], FeatureBundles(
                    codes, tables
                )
                if not tree.splits:
                    residuals = update_residuals(pending_trees, bundles, residuals)
                    totals[fit_id][-4:].reshape(2, 2)[is_held_out] += (
                        len(residuals),
                        np.square(residuals).sum(),
                    )
                if is_held_out:
                    continue
                slots = predict_tree(tree, bundles)
                if sample_masks:
                    slots *= np.unpackbits(
                        sample_masks[len(pending_trees)], count=len(slots)
                    )
                if not slots.all():
                    row_indices = np.flatnonzero(slots > 0)
                    codes, residuals, slots = (
                        gather(array, row_indices)
                        for array in (codes, residuals, slots)
                    )
                    bundles = FeatureBundles(codes, tables)
                if tree.splits:
                    residuals = update_residuals(pending_trees, bundles, residuals)
                add_histograms(
                    totals[fit_id][:-4].reshape(shapes[fit_id]),
                    bundles,
                    residuals,
                    slots - 1,
                )
            return totals.items()

        partial_sums = self._stored[-1].mapPartitions(aggregate_partition)
        sums = defaultdict(float)
        if 8 * sum(map(math.prod, shapes.values())) * self._tasks > DIRECT_SUM_BYTES:
            partial_sums = partial_sums.reduceByKey(
                add, min(self._tasks, len(shapes)), int
            )
        for fit_id, partial_sum in partial_sums.collect():
            sums[fit_id] += partial_sum
        while len(self._stored) > 1:
            self._stored.pop(0).unpersist()
        return {
            fit_id: (sums[fit_id][:-4].reshape(shape), sums[fit_id][-4:].reshape(2, 2))
            for fit_id, shape in shapes.items()
        }

    def end_round(self, active: Mapping[int, Booster]) -> None:
        """Record a completed round for the active fits. Blocks of all other fits are dropped at the next persist."""
        self._rounds += 1
        if active and self._rounds % TREES_PER_PERSIST == 0:
            self._store(self._stored[-1], active)
            if self._rounds % (TREES_PER_PERSIST * PERSISTS_PER_CHECKPOINT) == 0:
                self._stored[-1].checkpoint()

    def close(self) -> None:
        """Unpersist all blocks."""
        for blocks in self._stored:
            blocks.unpersist()

    def _store(self, blocks: RDD, boosters: Mapping[int, Booster]) -> None:
        first_pending = self._stored_rounds
        next_rounds = range(self._rounds, self._rounds + TREES_PER_PERSIST)
        fits = {
            fit_id: (b.trees_from(first_pending), b.seed, b.rules.row_share)
            for fit_id, b in boosters.items()
        }

        def update_partition(partition_blocks: Iterable[tuple]) -> Iterator[tuple]:
            prepare_worker()
            for (
                fit_id,
                is_held_out,
                partition,
                block_id,
                offset,
                codes,
                tables,
                residuals,
                _,
            ) in partition_blocks:
                if fit_id not in fits:
                    continue
                (trees, seed, fraction), sample_masks = fits[fit_id], []
                for tree_id in next_rounds if fraction < 1 and not is_held_out else ():
                    sample_masks.append(
                        np.packbits(
                            sample_row_range(
                                [seed, tree_id, 1, partition],
                                offset,
                                len(residuals),
                                fraction,
                            )
                        )
                    )
                residuals = update_residuals(
                    trees, FeatureBundles(codes, tables), residuals
                )
                yield fit_id, is_held_out, partition, block_id, offset, codes, tables, residuals, sample_masks

        # Blocks are already pickled. A serialized storage level would add a copy on every pass.
        self._stored.append(
            blocks.mapPartitions(update_partition).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
        )
        self._stored_rounds = self._rounds


def _build_tree(nodes: Sequence[Node], weight: float) -> Tree:
    splits = [
        (node_id, node.left, node.feature, node.test)
        for node_id, node in enumerate(nodes)
        if node.left >= 0
    ]
    return Tree(splits, weight * np.array([node.mean for node in nodes]))


def _get_category_cardinalities(df: DataFrame) -> dict[int, int]:
    attributes = df.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    binary = {attr["idx"]: 2 for attr in attributes.get("binary", [])}
    return binary | {
        attr["idx"]: attr.get("num_vals") or len(attr["vals"])
        for attr in attributes.get("nominal", [])
    }


def _compute_bin_thresholds(
    sample_df: DataFrame, num_bins: int
) -> dict[int, np.ndarray]:
    def compute_edges(values: pa.Table) -> pa.Table:
        edges = pa.array(
            [compute_quantile_thresholds(values["col"].to_numpy(), num_bins)],
            pa.list_(pa.float64()),
        )
        return pa.table({"pos": values["pos"][:1], "cuts": edges})

    grouped = sample_df.select(posexplode(vector_to_array("features"))).groupBy("pos")
    return {
        i: np.array(edges)
        for i, edges in grouped.applyInArrow(
            compute_edges, "pos int, cuts array<double>"
        ).collect()
    }


def _map_pooled_bins(
    booster: Booster, pooled_edges: Mapping[int, np.ndarray], num_bins: int
) -> np.ndarray:
    """Map each feature's pooled bins, defined by ``pooled_edges``, to the booster's own bins."""
    bin_map = np.tile(np.arange(num_bins + 1), (booster.width, 1))
    for feature, edges in booster.thresholds.items():
        bin_map[feature] = len(edges)
        bin_map[feature, : len(pooled_edges[feature])] = np.searchsorted(
            edges, pooled_edges[feature]
        )
    return bin_map.astype(np.min_scalar_type(booster.bins))


def _blocks(boosters: Mapping[int, Booster]) -> DataFrame:
    """Return ``fit, is_held_out, partition, number`` and a pickled ``block`` of row offset, bundles and labels.

    All boosters must share the same examples, which are read and binned once using the union of their thresholds.
    """
    first, *_ = all_boosters = list(boosters.values())
    pooled_edges = {
        i: np.unique(np.hstack([b.thresholds[i] for b in all_boosters]))
        for i in first.thresholds
    }
    num_bins = max([first.bins, *map(len, pooled_edges.values())])
    fit_specs = {
        fit_id: (b.fold, _map_pooled_bins(b, pooled_edges, num_bins))
        for fit_id, b in boosters.items()
    }
    broadcast = first.examples.sparkSession.sparkContext.broadcast(
        (fit_specs, pooled_edges, first.sizes, num_bins)
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepare_worker()
        (fits, *binning), offsets = broadcast.value, Counter()
        parts = (
            (
                bin_features(to_matrix(batch[0]), *binning),
                *map(np.array, batch.columns[1:]),
            )
            for batch in batches
        )
        for block_id, chunk in enumerate(batched(parts, BATCHES_PER_BLOCK)):
            binned, labels, folds = map(np.hstack, zip(*chunk, strict=True))
            for (fit_id, (fold, bin_map)), is_held_out in product(fits.items(), (0, 1)):
                row_indices = np.flatnonzero((folds == fold) == is_held_out)
                if not len(row_indices):
                    continue
                rebinned = np.empty((len(binned), len(row_indices)), bin_map.dtype)
                for feature, column in enumerate(binned):
                    rebinned[feature] = gather(
                        bin_map[feature], gather(column, row_indices)
                    )
                block = pickle.dumps(
                    (
                        offsets[fit_id, is_held_out],
                        *bundle_features(rebinned),
                        labels[row_indices],
                    )
                )
                offsets[fit_id, is_held_out] += len(row_indices)
                key = {"fit": fit_id, "is_held_out": is_held_out, "number": block_id}
                yield pa.record_batch(
                    {name: pa.array([key[name]], pa.int32()) for name in key}
                    | {"block": [block]}
                )

    dense_df = first.examples.select(
        to_dense_array("features").alias("features"),
        col("label").cast("double"),
        "fold",
    )
    blocks_df = dense_df.mapInArrow(
        pack_blocks, "fit int, is_held_out int, number int, block binary"
    )
    return blocks_df.withColumn("partition", spark_partition_id())

"""Tests that feature bundling preserves histograms and leaf assignments while storing fewer values per row."""

import numpy as np
import pytest

from tabwright.functions.tree_kernels import (
    Tree,
    add_histograms,
    sample_rows,
    predict_leaves,
    bundle_features,
)


def binned_rows(num_bins):
    """Generate 20 binned features determined by a single key, plus four independent features."""
    rng = np.random.default_rng(0)
    key_features = rng.integers(0, num_bins, (20, 50))[:, rng.integers(0, 50, 5000)]
    return np.vstack([key_features, rng.integers(0, num_bins, (4, 5000))]).astype(
        np.min_scalar_type(num_bins)
    )


@pytest.mark.parametrize("bins", [2, 33, 255, 700])
def test_features_derived_from_same_key_are_bundled(bins):
    binned = binned_rows(bins)
    bundles = bundle_features(binned)
    assert len(bundles.codes) <= 5
    np.testing.assert_array_equal(
        np.vstack([table[:, codes] for codes, table in zip(*bundles, strict=True)]),
        binned,
    )


@pytest.mark.parametrize(("bins", "count"), [(33, 1), (33, 4), (700, 300)])
def test_bundling_preserves_per_feature_histograms(bins, count):
    binned = binned_rows(bins)
    rng = np.random.default_rng(1)
    residuals = rng.normal(size=5000)
    slots = rng.integers(0, count, 5000).astype(np.min_scalar_type(count))
    actual, expected = np.zeros((2, count, 2, len(binned), bins))
    add_histograms(actual, bundle_features(binned), residuals, slots)
    for feature, column in enumerate(binned):
        np.add.at(expected, (slots, 0, feature, column), 1)
        np.add.at(expected, (slots, 1, feature, column), residuals)
    np.testing.assert_allclose(actual, expected, atol=1e-10)


@pytest.mark.parametrize("count", [0, 15, 255])
def test_bundling_preserves_leaf_assignments(count):
    binned = binned_rows(33)
    rng = np.random.default_rng(2)
    splits = [
        (i, 2 * i + 1, i * 5 % 24, 16 if i % 2 else rng.random(33) < 0.5)
        for i in range(count)
    ]
    expected = np.zeros(5000, int)
    for node, left_child, feature, split_rule in splits:
        goes_right = (
            binned[feature] > split_rule if node % 2 else split_rule[binned[feature]]
        )
        expected = np.where(expected == node, left_child + goes_right, expected)
    np.testing.assert_array_equal(
        predict_leaves(Tree(splits, np.zeros(2 * count + 1)), bundle_features(binned)),
        expected,
    )


@pytest.mark.parametrize("share", [0.01, 0.7, 1 - 1e-12])
def test_row_sampling_matches_numpy_reference(share):
    expected = np.random.default_rng([4, 2]).random(100_001, np.float32) < share
    np.testing.assert_array_equal(sample_rows([4, 2], 100_001, share), expected)


def test_bundling_avoids_cartesian_product_of_independent_keys():
    rng = np.random.default_rng(3)
    binned = np.vstack(
        [
            rng.integers(0, 32, (18, num_keys))[:, rng.integers(0, num_keys, 200_000)]
            for num_keys in (1000, 10)
        ]
    )
    bundles = bundle_features(binned.astype(np.uint8))
    assert sum(table.size for table in bundles.tables) <= 18 * 1010
    np.testing.assert_array_equal(
        np.vstack([table[:, codes] for codes, table in zip(*bundles, strict=True)]),
        binned,
    )

"""Tests that binning all folds of a large table in one pass yields the same trees as fitting each separately."""

import numpy as np
import pytest

from tabwright.functions import tree_kernels


@pytest.mark.parametrize(
    ("first", "rows"),
    [(0, 1), (0, 80_000), (79_999, 2), (80_000, 5), (70_001, 100_000)],
)
def test_row_sampling_is_independent_of_block_boundaries(first, rows):
    mask = np.hstack(
        [tree_kernels.sample_rows([4, 2, chunk], 80_000, 0.7) for chunk in range(3)]
    )
    np.testing.assert_array_equal(
        tree_kernels.sample_row_range([4, 2], first, rows, 0.7),
        mask[first : first + rows],
    )

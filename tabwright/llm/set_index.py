"""Set similarity join over one bounded tile of sets, run within a single task.

Uses the two optimizations from Wang et al., "Leveraging Set Relations in Exact Set Similarity Join"
(2017). *Index-level skipping* splits each token's posting list into blocks of equal-sized sets, sorted
by the token's position in the set, and skips the rest of a block once the required overlap is no
longer reachable. *Answer-level skipping* probes the index for only one of several similar sets, and
derives the overlaps of the others from the few tokens in which they differ from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tabwright.llm.words import segment_positions, concat_ranges


class SetIndex:
    """An inverted index of non-empty sets, with token ids assigned in ascending frequency order."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        """Build the index from the concatenated sets in ``elements`` and their lengths in ``sizes``."""
        _, tokens, counts = np.unique(elements, return_inverse=True, return_counts=True)
        frequency_order = np.argsort(counts, kind="stable")
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = segment_positions(sizes)
        self.sizes = sizes
        self._starts = np.cumsum(sizes) - sizes
        self._tokens = np.sort(
            set_ids * len(counts) + np.argsort(frequency_order)[tokens]
        ) % len(counts)

        self._stride = sizes.max() + 1
        token_and_size = self._tokens * self._stride + sizes[set_ids]
        posting_order = np.lexsort((positions, token_and_size))
        is_block_start = np.diff(token_and_size[posting_order], prepend=-1) > 0
        self._holders = set_ids[posting_order]
        self._lists = np.append(0, np.cumsum(counts[frequency_order]))
        self._blocks = np.flatnonzero(is_block_start)
        self._first_block = np.searchsorted(self._blocks, self._lists)
        self._block_and_position = (
            np.cumsum(is_block_start) - 1
        ) * self._stride + positions[posting_order]

    def answers(
        self, query_mask: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set in ``query_mask`` with all sets that meet the Jaccard threshold, including itself.

        Jaccard distance satisfies the triangle inequality: any match of a pivot's neighbor lies within the
        sum of both distances from the pivot. One probe at a relaxed threshold therefore covers all neighbors.
        """
        relaxed_pct = max(2 * threshold_pct - 100, (threshold_pct + 1) // 2)
        neighbor_pct = 100 - (threshold_pct - relaxed_pct)
        pending = query_mask.copy()
        for pivot in np.flatnonzero(query_mask):
            if not pending[pivot]:
                continue
            candidates = self._candidates(pivot, relaxed_pct)
            overlaps = self._overlaps(pivot, candidates)
            for member in candidates[
                pending[candidates]
                & self._reaches(pivot, candidates, overlaps, neighbor_pct)
            ]:
                pending[member] = False
                adjusted = (
                    overlaps
                    if member == pivot
                    else overlaps + self._difference(member, pivot)[candidates]
                )
                yield member, candidates[
                    self._reaches(member, candidates, adjusted, threshold_pct)
                ]

    def _candidates(self, probe: int, threshold_pct: int) -> np.ndarray:
        """Return the sets that pass the prefix and positional filters for ``probe`` at this threshold."""
        size = self.sizes[probe]
        prefix = self._tokens_of(probe)[: size * (100 - threshold_pct) // 100 + 1]
        starts = self._first_block[prefix]
        ends = self._first_block[prefix + 1]
        blocks = concat_ranges(starts, ends)
        positions = np.repeat(np.arange(len(prefix)), ends - starts)
        candidate_sizes = self.sizes[self._holders[self._blocks[blocks]]]
        min_overlap = -(
            -threshold_pct * (size + candidate_sizes) // (100 + threshold_pct)
        )
        is_feasible = (size - positions >= min_overlap) & (
            candidate_sizes >= min_overlap
        )
        upper_bounds = (blocks * self._stride + candidate_sizes - min_overlap)[
            is_feasible
        ]
        stops = np.searchsorted(self._block_and_position, upper_bounds, side="right")
        return np.flatnonzero(
            np.bincount(
                self._holders[concat_ranges(self._blocks[blocks[is_feasible]], stops)]
            )
        )

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(len(self._lists), np.int64)
        in_probe[self._tokens_of(probe)] = 1
        starts = self._starts[candidates]
        sizes = self.sizes[candidates]
        return np.add.reduceat(
            in_probe[self._tokens[concat_ranges(starts, starts + sizes)]],
            np.cumsum(sizes) - sizes,
        )

    def _difference(self, member: int, pivot: int) -> np.ndarray:
        """Return each set's overlap with ``member`` minus its overlap with ``pivot``."""

        def count_exclusive_overlaps(left: int, right: int) -> np.ndarray:
            left_only = np.setdiff1d(
                self._tokens_of(left), self._tokens_of(right), assume_unique=True
            )
            postings = self._holders[
                concat_ranges(self._lists[left_only], self._lists[left_only + 1])
            ]
            return np.bincount(postings, minlength=len(self.sizes))

        return count_exclusive_overlaps(member, pivot) - count_exclusive_overlaps(
            pivot, member
        )

    def _reaches(
        self,
        probe: int,
        candidates: np.ndarray,
        overlaps: np.ndarray,
        threshold_pct: int,
    ) -> np.ndarray:
        return 100 * overlaps >= threshold_pct * (
            self.sizes[probe] + self.sizes[candidates] - overlaps
        )

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self._tokens[
            self._starts[set_id] : self._starts[set_id] + self.sizes[set_id]
        ]

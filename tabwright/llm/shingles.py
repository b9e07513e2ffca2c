"""Hashed word shingle sets for documents, and prefix-filter signatures built from their rarest shingles.

Under any global ordering, the prefixes of two similar sets must overlap. Ordering by ascending
frequency keeps false candidates rare. Frequencies are estimated with a fixed-size sketch over all
documents; estimation errors affect the number of candidates but never which pairs are found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabwright.llm.words import (
    WHITESPACE_BYTES,
    TokenizedTexts,
    slice_batches,
    mix64,
    to_list_array,
)
from tabwright.operators.matrices import sum_matrices

SKETCH_BITS = 21
# Each task returns a full sketch, so it reads multiple splits to amortize that cost.
SPLITS_PER_SKETCH = 2
# A shingle is common if its counter reaches twice the median plus this margin.
COMMON_MARGIN = 128

SIGNATURES = "doc_id long, version int, digest binary, size long, needed long, rare array<long>, common array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than ``width`` words
    is a single shingle, and a text with no words is the empty set, which never matches.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                f"Shingles need at least one word, and the percentage 1 to 100: {self}."
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = TokenizedTexts.of(pc.ascii_lower(texts), WHITESPACE_BYTES)
        hashes = np.append(words.hashes(), np.zeros(self.width, np.uint64))
        weights = mix64(np.arange(1, self.width + 1, dtype=np.uint64)) | 1
        num_words = len(words.starts)
        shingles = mix64(
            sum(
                weight * hashes[offset : offset + num_words]
                for offset, weight in enumerate(weights)
            )
        )

        def build_shingle_set(start: int, end: int) -> np.ndarray:
            if end == start:
                return shingles[:0]
            if end - start < self.width:
                return mix64(
                    (hashes[start:end] * weights[: end - start]).sum(keepdims=True)
                )
            sorted_shingles = np.sort(shingles[start : end - self.width + 1])
            return np.append(
                sorted_shingles[:1],
                sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
            )

        return [
            build_shingle_set(*bounds).view(np.int64)
            for bounds in pairwise(words.offsets.tolist())
        ]

    def signature_length(self, size: int) -> int:
        """Return the prefix length: the most elements that can be missing from a matching set, plus a margin."""
        return size - self._least_overlap(size) + self._surplus(size)

    def shared_in_signatures(self, size: int) -> int:
        """Return the minimum overlap between a set's signature and that of any matching set."""
        return self._surplus(self._least_overlap(size))

    def _least_overlap(self, size: int) -> int:
        return -(-self.percent * size // 100)

    def _surplus(self, size: int) -> int:
        # A margin of 1 is enough for correctness. Using 1/16 of the minimum overlap also
        # prunes candidates that share only a phrase or two.
        return -(-self._least_overlap(size) // 16)


def compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the shingle set's digest, size and two-part signature for each ``doc_id, version, text`` row.

    The sketch never underestimates a frequency, so ``rare`` shingles occur in few texts, while ``common``
    ones may occur in any number. A match must share at least ``needed`` shingles across both parts.
    """
    ranks, common_threshold = _estimate_frequency_ranks(texts, similarity)
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(ranks)

    def build_signature(shingles: np.ndarray) -> list[np.ndarray]:
        shingle_ranks = broadcast_ranks.value[_sketch_index(shingles)]
        prefix_indices = np.argsort(shingle_ranks, kind="stable")[
            : similarity.signature_length(len(shingles))
        ]
        num_rare = np.count_nonzero(shingle_ranks[prefix_indices] < common_threshold)
        return [
            shingles[prefix_indices[:num_rare]],
            shingles[prefix_indices[num_rare:]],
        ]

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = similarity.sets(batch["text"])
            rare, common = zip(*map(build_signature, shingle_sets), strict=True)
            signature_columns = {
                "digest": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "size": [len(shingles) for shingles in shingle_sets],
                "needed": [
                    similarity.shared_in_signatures(len(shingles))
                    for shingles in shingle_sets
                ],
                "rare": to_list_array(rare),
                "common": to_list_array(common),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    **signature_columns,
                }
            )

    return texts.mapInArrow(compute_batch_signatures, SIGNATURES)


def _estimate_frequency_ranks(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[np.ndarray, int]:
    """Return the sketch counters on a 16-bit log scale, and the threshold for common shingles on that scale."""

    def update_sketch(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        for chunk in slice_batches([batch]):
            np.add.at(
                counters,
                _sketch_index(np.concatenate(similarity.sets(chunk["text"]))),
                np.float32(1),
            )

    def to_log_scale(counts: np.ndarray) -> np.ndarray:
        return (1024 * np.log2(1 + counts)).astype(np.uint16)

    counters = np.zeros(1 << SKETCH_BITS, np.float32)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, texts.rdd.getNumPartitions() // SPLITS_PER_SKETCH)
    sum_matrices(
        texts.select("text").coalesce(num_partitions),
        update_sketch,
        counters,
        fetch_once=True,
    )
    return to_log_scale(counters), int(
        to_log_scale(2 * np.median(counters) + COMMON_MARGIN)
    )


def _sketch_index(shingles: np.ndarray) -> np.ndarray:
    return shingles & ((1 << SKETCH_BITS) - 1)

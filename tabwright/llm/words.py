"""Tokenize and hash Arrow batches of text without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_BYTES = b" \t\n\v\f\r"
NON_ALPHANUMERIC_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())

# Process roughly this many bytes of text at a time to bound the size of intermediate arrays.
BYTES_PER_SLICE = 1 << 20

# Number of padding spaces between texts, so that a window of this many bytes never spans two texts.
GAP = 16

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of roughly ``BYTES_PER_SLICE`` of text. A single text is never split.

    Finally, release unused memory to the OS, since a reused worker would otherwise retain it while idle.
    """
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(
            np.diff(cumulative_bytes // BYTES_PER_SLICE, prepend=-1)
        )
        yield from (
            batch[start:end] for start, end in pairwise([*slice_starts, len(batch)])
        )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Apply ``slice_batches`` to a single text column."""
    return (
        batch["text"] for batch in slice_batches([pa.record_batch({"text": texts})])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(length)`` for each segment length."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, end)`` for each pair of bounds."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(ends - np.cumsum(lengths), lengths)


def to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    """Convert one or more NumPy arrays to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` contains the words from ``offsets[t]`` to ``offsets[t + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> TokenizedTexts:
        """Split non-null texts on runs of ``separators``, which must be ASCII and include the space."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = (b" " * GAP).join([b"", *encoded, b""])
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators)] = False
        in_word = np.frombuffer(data.translate(is_word_byte.tobytes()), bool)
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_bounds = np.cumsum([0, *(GAP + len(text) for text in encoded)])
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def word(self, index: int) -> bytes:
        """Return the word at ``index`` as UTF-8 bytes."""
        return self.data[self.starts[index] : self.ends[index]]

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._eight_bytes(self.starts, self.ends)

    def signs(self) -> np.ndarray:
        """Return the first eight separator bytes after each word as a little-endian integer."""
        return self._eight_bytes(self.ends, np.append(self.starts, len(self.data))[1:])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.heads() ^ mix64((self.ends - self.starts).view(np.uint64)))
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        num_tail_blocks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_tail_blocks)
        block_indices = segment_positions(num_tail_blocks) + 1
        tail_blocks = self._eight_bytes(
            self.starts[word_indices] + 8 * block_indices, self.ends[word_indices]
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(tail_blocks + block_indices.view(np.uint64) * GOLDEN_RATIO),
        )
        return hashes

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return sliding_view[starts] & LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]

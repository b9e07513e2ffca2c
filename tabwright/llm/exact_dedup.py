"""Two-pass exact deduplication using a Bloom filter.

The first pass builds a filter of potentially duplicated digests. The second checks every row
against it: candidates are shuffled and compared by full digest, while all other rows skip the
shuffle. A false positive only costs one extra shuffled row, so the result is exact at any filter size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    max_by,
    sha2,
    struct,
    xxhash64,
)

from tabwright.llm.corpus import lower_ascii, select_texts, select_texts_with_rows
from tabwright.llm.words import mix64
from tabwright.operators.lookup import attach, build_lookup
from tabwright.runtime import materialize_with_aggregates

# With 16 bits per row, the false positive rate is about 1 in 200.
BITS_PER_ROW = 16
MAX_PROBES = 5
MAX_FILTER_BYTES = 128 * 1024 * 1024

# Chunks are sparse: they store only nonzero words and their 16-bit positions within the chunk.
WORDS_PER_CHUNK = 16 * 1024
FILTER_CHUNK_SCHEMA = "strip long, places binary, once binary, twice binary"


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. The
    largest ``doc_id`` in each group is kept. Null ids sort lowest, and rows tied for the largest id
    are all marked as kept. Other columns are ignored, and empty input produces empty output.

    The filter uses two bytes per row, up to ``max_filter_bytes``. Beyond that, more rows are shuffled.
    """
    digests, (row_count,) = materialize_with_aggregates(
        select_texts(docs).select("doc_id", _text_digest()), [count("*")]
    )
    is_candidate = build_duplicate_bloom_filter(digests, row_count, max_filter_bytes)(
        col("text_sha256")
    )
    candidates = digests.filter(is_candidate)
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    unique_rows = digests.filter(~is_candidate).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    all_rows = attach(candidates, build_lookup(groups, ["text_sha256"])).unionByName(
        unique_rows
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return all_rows.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, preserving all columns. Ties keep a single row."""
    rows = select_texts_with_rows(docs).select("row", "doc_id", _text_digest())
    is_candidate = build_duplicate_bloom_filter(rows, docs.count(), max_filter_bytes)(
        col("text_sha256")
    )
    # Wrap the id in a struct so that max_by compares null ids instead of skipping them.
    max_id_row = max_by("row", struct("doc_id")).alias("row")
    deduplicated = rows.filter(is_candidate).groupBy("text_sha256").agg(max_id_row)
    return (
        rows.filter(~is_candidate).select("row.*").union(deduplicated.select("row.*"))
    )


def build_duplicate_bloom_filter(
    digests: DataFrame, row_count: int, max_bytes: int
) -> Callable[[Column], Column]:
    """Build a predicate that matches every duplicated ``text_sha256``, with few false positives.

    Each task tracks which bits were set at least once and at least twice. These partial filters are
    merged chunk by chunk, counting a bit set by two tasks as set twice, and only the result is collected.
    A task emits at most one word per row, so the shuffle size does not grow with the number of tasks.
    """
    size = max(1, min(row_count * BITS_PER_ROW // 64, max_bytes // 8))
    probes = int(np.clip(size * 32 // max(row_count, 1), 1, MAX_PROBES))

    hashes = digests.select(_hash_digest(col("text_sha256")).alias("hash"))
    chunks = hashes.mapInArrow(partial(fill_strips, size, probes), FILTER_CHUNK_SCHEMA)
    merged = (
        chunks.repartition("strip")
        .mapInArrow(_merge_filter_chunks, FILTER_CHUNK_SCHEMA)
        .drop("once")
    )
    seen_twice = np.zeros(size, np.uint64)
    for chunk in merged.toArrow().to_pylist():
        seen_twice[chunk["strip"] :][_decode_positions(chunk)] = np.frombuffer(
            chunk["twice"], np.uint64
        )
    broadcast_filter = digests.sparkSession.sparkContext.broadcast(seen_twice)

    @arrow_udf("boolean")
    def might_be_duplicate(hashes: pa.Array) -> pa.Array:
        word_indices, masks = _locate(hashes, size, probes)
        return pa.array(broadcast_filter.value[word_indices] & masks == masks)

    return lambda digest: might_be_duplicate(_hash_digest(digest))


def fill_strips(
    size: int, probes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a filter of ``size`` words from one partition's ``hash`` values and yield its non-empty chunks."""
    seen_once, seen_twice = np.zeros((2, size), np.uint64)
    for batch in batches:
        word_indices, masks = _locate(batch["hash"], size, probes)
        # Rows that hash to the same word are inserted one per iteration.
        while len(word_indices):
            unique_indices, first_rows = np.unique(word_indices, return_index=True)
            seen_twice[unique_indices] |= seen_once[unique_indices] & masks[first_rows]
            seen_once[unique_indices] |= masks[first_rows]
            pending = seen_twice[word_indices] & masks != masks
            pending[first_rows] = False
            word_indices = word_indices[pending]
            masks = masks[pending]
    for offset in range(0, size, WORDS_PER_CHUNK):
        chunk = slice(offset, offset + WORDS_PER_CHUNK)
        if seen_once[chunk].any():
            yield _build_chunk_batch(offset, seen_once[chunk], seen_twice[chunk])


def _text_digest() -> Column:
    return sha2(lower_ascii(col("text")), 256).alias("text_sha256")


def _hash_digest(digest: Column) -> Column:
    return xxhash64(digest)


def _locate(hashes: pa.Array, size: int, probes: int) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to the index of a 64-bit filter word and a bitmask within that word."""
    values = hashes.to_numpy().view(np.uint64)
    mixed_hashes = mix64(values)
    bits = [
        np.uint64(1) << ((mixed_hashes >> 6 * probe) & 63) for probe in range(probes)
    ]
    return values % size, np.bitwise_or.reduce(bits)


def _merge_filter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = defaultdict(lambda: np.zeros((2, WORDS_PER_CHUNK), np.uint64))
    for batch in batches:
        for chunk in batch.to_pylist():
            seen_once, seen_twice = (
                np.frombuffer(chunk[name], np.uint64) for name in ("once", "twice")
            )
            (merged_once, merged_twice), positions = merged[
                chunk["strip"]
            ], _decode_positions(chunk)
            merged_twice[positions] |= seen_twice | (merged_once[positions] & seen_once)
            merged_once[positions] |= seen_once
    return (_build_chunk_batch(offset, *bitmaps) for offset, bitmaps in merged.items())


def _build_chunk_batch(
    offset: int, seen_once: np.ndarray, seen_twice: np.ndarray
) -> pa.RecordBatch:
    positions = np.flatnonzero(seen_once)
    arrays = {
        "places": positions.astype(np.uint16),
        "once": seen_once[positions],
        "twice": seen_twice[positions],
    }
    return pa.record_batch(
        {
            "strip": [offset],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


def _decode_positions(chunk: dict) -> np.ndarray:
    return np.frombuffer(chunk["places"], np.uint16)

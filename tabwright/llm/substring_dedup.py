"""Cross-document substring deduplication using content-defined chunking.

A rolling gear hash is computed over each whitespace-normalised text. Within each small sliding window
of words, the word with the minimum hash ends a chunk. These boundaries depend only on local content
and are a bounded distance apart, so the interior of a passage produces the same chunks regardless of
its position or spacing. Runs of chunks shared by several documents identify candidate spans. Within
those spans, every window of the minimum passage length is hashed the same way in each document, and a
window is a duplicate if its digest also occurs under a smaller id. No pairwise comparison is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.llm.corpus import TEXT_KEY, select_texts
from tabwright.llm.sparse_join import join_sparse_lookup
from tabwright.llm.words import (
    GOLDEN_RATIO,
    WHITESPACE_BYTES,
    TokenizedTexts,
    slice_batches,
    mix64,
    segment_positions,
    concat_ranges,
)
from tabwright.operators.lookup import Lookup, find_hot_keys, build_lookup
from tabwright.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# One random number per byte value. With a 16-bit hash, each byte is shifted out after 16 more bytes.
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
# Maximum number of preceding words covered by the 16-byte hash window at the end of a word.
GEAR_WORDS = 7
# Any run of this many words contains a chunk boundary, giving an average chunk size of seven words.
MAX_CHUNK_WORDS = 13

CHUNKS_SCHEMA = "doc_id long, version int, chunks array<struct<digest: long, first: int, words: int>>"
WINDOWS_SCHEMA = "doc_id long, version int, first int, digests array<long>"
PASSAGE_TYPE = "struct<start: long, end: long, words: long, source_id: long>"
CLEANED_SCHEMA = f"doc_id long, text string, passages array<{PASSAGE_TYPE}>"


def drop_duplicate_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return ``doc_id, text, passages`` for every row, with duplicate passages removed from ``text``.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in a document
    with a smaller id, ignoring whitespace differences. Adjacent removed words form a passage, reported
    as ``start, end, words, source_id``. Offsets are code points in the original text (end exclusive),
    and ``source_id`` is the smallest id containing ``min_words`` consecutive words of the passage.

    Null text is treated as empty. Duplicates within one id are kept, so duplicate rows get identical
    results. Rows with a null id are excluded from matching and left unchanged. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = select_texts(docs)
    # A window must fit two boundaries determined only by its own words, and therefore a complete chunk.
    max_chunk_words = max(1, min(MAX_CHUNK_WORDS, (min_words - GEAR_WORDS) // 2))
    texts_with_ids = texts.where(col("doc_id").isNotNull())
    chunked = materialize(
        texts_with_ids.mapInArrow(
            partial(_chunk_batches, max_chunk_words), CHUNKS_SCHEMA
        )
    )
    candidate_spans = _find_candidate_spans(
        chunked.select(*TEXT_KEY, inline("chunks")), max_chunk_words, min_words
    )
    candidate_texts = join_sparse_lookup(
        texts, _group_spans_by_text(candidate_spans), how="inner"
    )
    windows = materialize(
        candidate_texts.mapInArrow(
            partial(_hash_window_batches, min_words), WINDOWS_SCHEMA
        )
    )

    annotated = join_sparse_lookup(
        texts, _group_spans_by_text(_find_duplicate_spans(windows, min_words))
    )
    schema = to_arrow_schema(StructType.fromDDL(CLEANED_SCHEMA))
    cleaned = annotated.where(col("spans").isNotNull()).mapInArrow(
        partial(_clean_batches, schema), CLEANED_SCHEMA
    )
    return cleaned.union(
        annotated.where(col("spans").isNull()).select("doc_id", "text", array())
    )


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte by doubling the window four times."""
    hashes = GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def chunk_texts(texts: pa.Array, longest: int = MAX_CHUNK_WORDS) -> pa.Array:
    """Split each text into chunks of up to ``longest`` words, as ``digest, first, words`` (zero-indexed)."""
    normalised = pc.binary_join(
        pc.ascii_split_whitespace(texts), pa.scalar(" ", texts.type)
    )
    words = TokenizedTexts.of(normalised, WHITESPACE_BYTES)
    digests, starts, ends = _split_into_chunks(words, longest)
    positions = segment_positions(words.counts)[starts]
    fields = [digests, positions.astype(np.int32), (ends - starts).astype(np.int32)]
    chunks = pa.StructArray.from_arrays(fields, ["digest", "first", "words"])
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.offsets).astype(np.int32), chunks
    )


def _split_into_chunks(
    words: TokenizedTexts, longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's digest, start word index and exclusive end word index."""
    rolling_hashes = gear_hashes(words.data)[words.ends - 1]
    positions = segment_positions(words.counts)
    words_remaining = np.repeat(words.counts, words.counts) - positions - 1
    min_hash_offsets = sliding_window_view(
        np.pad(rolling_hashes, (0, longest)), longest
    ).argmin(axis=1)
    is_boundary = words_remaining == 0
    window_starts = np.flatnonzero(words_remaining >= longest - 1)
    is_boundary[window_starts + min_hash_offsets[window_starts]] = True
    ends = np.flatnonzero(is_boundary) + 1
    sizes = np.diff(ends, prepend=0)
    positional_hashes = mix64(
        words.hashes() + segment_positions(sizes).view(np.uint64) * GOLDEN_RATIO
    )
    return (
        np.add.reduceat(positional_hashes, ends - sizes).view(np.int64),
        ends - sizes,
        ends,
    )


def _chunk_batches(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield batch.select(TEXT_KEY).append_column(
            "chunks", chunk_texts(batch["text"], longest)
        )


def _find_candidate_spans(chunks: DataFrame, longest: int, min_words: int) -> DataFrame:
    """Return ``first, end`` spans such that every window shared by two ids is fully contained in one.

    A window's content determines one boundary in its first ``GEAR_WORDS + longest`` words, one in its
    last ``longest``, and all in between. The enclosed chunks are shared, so each run is padded by those margins.
    """
    shared_chunks = _with_doc_id_bounds(chunks).where(col("source_id") < col("last_id"))
    runs = _merged(shared_chunks.withColumn("end", col("first") + col("words")))
    start = greatest(col("first") - GEAR_WORDS - longest, lit(0))
    end = col("end") + longest - 1
    padded_spans = runs.select(*TEXT_KEY, start.alias("first"), end.alias("end"))
    return padded_spans.where(col("end") - col("first") >= min_words)


def _find_duplicate_spans(windows: DataFrame, min_words: int) -> DataFrame:
    """Return ``first, end, source_id`` spans covering the windows that also occur under a smaller id."""
    exploded = windows.select(
        *TEXT_KEY, "first", posexplode("digests").alias("at", "digest")
    )
    window_digests = exploded.select(
        *TEXT_KEY, "digest", (col("first") + col("at")).alias("first")
    )
    duplicates = _with_doc_id_bounds(window_digests).where(
        col("source_id") < col("doc_id")
    )
    return _merged(duplicates.withColumn("end", col("first") + min_words))


def _with_doc_id_bounds(df: DataFrame) -> DataFrame:
    """Add ``source_id`` and ``last_id``, the minimum and maximum ``doc_id`` for each ``digest``."""
    id_aggs = {"source_id": F.min("doc_id"), "last_id": F.max("doc_id")}
    window_aggs = {
        name: agg.over(Window.partitionBy("digest")) for name, agg in id_aggs.items()
    }
    hot_keys = find_hot_keys(df, ["digest"])
    if not hot_keys:
        return df.withColumns(window_aggs)
    # Use a broadcast join for the few hot digests, since shuffling their rows would cause skew.
    is_hot = xxhash64("digest").isin(*hot_keys)
    hot_bounds = (
        df.where(is_hot)
        .groupBy("digest")
        .agg(*(agg.alias(name) for name, agg in id_aggs.items()))
    )
    return (
        df.where(~is_hot)
        .withColumns(window_aggs)
        .unionByName(df.join(broadcast(hot_bounds), "digest"))
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each text, keeping the minimum ``source_id``."""
    window = Window.partitionBy(*TEXT_KEY).orderBy("first")
    prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("opens", col("first") > prev_end).withColumn(
        "run", count_if("opens").over(window)
    )
    span_aggs = (
        F.min("first").alias("first"),
        F.max("end").alias("end"),
        F.min("source_id").alias("source_id"),
    )
    return numbered.groupBy(*TEXT_KEY, "run").agg(*span_aggs).drop("run")


def _group_spans_by_text(spans: DataFrame) -> Lookup:
    """Build a lookup from each text's key to its sorted ``spans``."""
    sorted_spans = sort_array(collect_list(struct(*spans.drop(*TEXT_KEY).columns)))
    return build_lookup(
        spans.groupBy(*TEXT_KEY).agg(sorted_spans.alias("spans")), TEXT_KEY
    )


def _hash_window_batches(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each span, yield the digests of the windows that fit within both the span and its text."""
    for batch in slice_batches(batches):
        words = TokenizedTexts.of(batch["text"], WHITESPACE_BYTES)
        spans = batch["spans"].flatten()
        row_indices = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
        )
        span_starts = spans.field("first").to_numpy()
        span_ends = spans.field("end").to_numpy()
        window_counts = np.maximum(
            np.minimum(span_ends, words.counts[row_indices])
            - span_starts
            - min_words
            + 1,
            0,
        )
        starts = words.offsets[row_indices] + span_starts
        digests = _compute_window_digests(words, min_words)[
            concat_ranges(starts, starts + window_counts)
        ]
        digest_lists = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(window_counts)).astype(np.int32), digests
        )
        keys = batch.select(TEXT_KEY).take(row_indices)
        yield keys.append_column("first", spans.field("first")).append_column(
            "digests", digest_lists
        )


def _compute_window_digests(words: TokenizedTexts, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` words by repeatedly doubling the window width."""
    digests, width = words.hashes(), 1
    while step := min(width, window_size - width):
        digests = mix64(digests[:-step] * GOLDEN_RATIO + digests[step:])
        width = width + step
    return digests.view(np.int64)


def _clean_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows = batch.to_pylist()
        for row in rows:
            row["passages"] = _spans_to_passages(row["text"], row["spans"])
            row["text"] = _remove_passages(row["text"], row["passages"])
        yield pa.RecordBatch.from_pylist(rows, schema)


def _spans_to_passages(text: str, spans: list[dict]) -> list[dict]:
    """Convert word-index spans to passages with code point offsets."""
    words = list(re.finditer(WORD_PATTERN, text))

    def build_passage(first: int, end: int, source_id: int) -> dict:
        bounds = {"start": words[first].start(), "end": words[end - 1].end()}
        return {**bounds, "words": end - first, "source_id": source_id}

    return [build_passage(**span) for span in spans]


def _remove_passages(text: str, passages: list[dict]) -> str:
    bounds = [
        0,
        *(passage[key] for passage in passages for key in ("start", "end")),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )

"""Benchmark contamination detection with spaced seeds, using only Spark built-in functions.

A *seed* hashes the words at a mask's 1 positions and skips those at its 0 positions, so it tolerates
substitutions. Matching seeds give a candidate alignment between an item and a document, which is
then verified word by word. Masks are validated to be lossless: every overlap matches at least one.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tabwright.llm.corpus import (
    TEXT_KEY,
    select_texts,
    select_texts_with_rows,
    text_or_empty,
)
from tabwright.llm.sparse_join import join_sparse_lookup
from tabwright.operators.lookup import Lookup, attach, build_lookup

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
ITEM_KEY = ["item_id", "item_version"]


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive item words with at most ``substitutions`` mismatches.

    Case and punctuation are ignored. Items shorter than ``window`` must match exactly and in full.
    Items with fewer than ``shortest_item`` words are too generic and are skipped.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 7
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self) -> None:
        cases = [
            (self.window, mismatches)
            for mismatches in combinations(range(self.window), self.substitutions)
        ]
        for length, mismatches in [(self.shortest_item, ()), *cases]:
            if not any(
                self._fits(mask, length, set(mismatches)) for mask in self.masks
            ):
                raise ValueError(
                    f"The masks would miss {length} words with changes at {list(mismatches)}."
                )

    @staticmethod
    def _fits(mask: str, length: int, mismatches: set[int]) -> bool:
        shifts = range(length - len(mask) + 1)
        return any(
            mismatches.isdisjoint(shift + offset for offset in _get_mask_offsets(mask))
            for shift in shifts
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id, overlaps`` for every row, matched against the ``item_id, text`` of ``benchmark``.

    An overlap is ``item_id, first_word, last_word, matched_words, item_share``: its zero-based word
    positions in the document, and the number and fraction of the item's words that match.

    Null or empty text on either side never matches. Duplicate items count once. Texts are checked
    independently, even with null or duplicate ids. Other columns are ignored. An empty benchmark
    produces no overlaps, and empty ``docs`` produces empty output.
    """
    joined = attach(
        select_texts(docs).drop("text"), _find_overlaps_by_text(docs, benchmark, rule)
    )
    return joined.select("doc_id", coalesce("overlaps", array()).alias("overlaps"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows that overlap the benchmark according to ``find_overlaps``, preserving all columns."""
    overlaps = _find_overlaps_by_text(docs, benchmark, rule)
    return join_sparse_lookup(
        select_texts_with_rows(docs), overlaps, how="left_anti"
    ).select("row.*")


def _find_overlaps_by_text(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> Lookup:
    """Build a lookup of verified overlaps for the texts that have any.

    Each lookup's size is measured. As long as the benchmark seeds, or a filter built from them, can
    be broadcast, only matching corpus rows and the filter's false positives are shuffled.
    """
    tokenized = benchmark.select(
        "item_id", xxhash64(text_or_empty()).alias("item_version"), _tokenize_text()
    )
    items = build_lookup(
        tokenized.filter(size("words") >= rule.shortest_item).distinct(),
        ITEM_KEY,
        null_safe=True,
    )
    item_seeds = _explode_seeds(
        items.rows.withColumn("item_words", size("words")), rule.masks
    )
    seed_lookup = build_lookup(item_seeds.withColumnRenamed("at", "item_at"), ["seed"])

    texts = select_texts(docs)
    hits = join_sparse_lookup(
        _explode_seeds(texts.select(*TEXT_KEY, _tokenize_text()), rule.masks),
        seed_lookup,
        how="inner",
    )
    alignment = struct(
        *ITEM_KEY, "item_words", (col("at") - col("item_at")).alias("shift")
    )
    alignments = hits.groupBy(*TEXT_KEY).agg(collect_set(alignment).alias("alignments"))

    candidates = join_sparse_lookup(
        texts, build_lookup(alignments, TEXT_KEY, null_safe=True), how="inner"
    )
    aligned = candidates.select(*TEXT_KEY, _tokenize_text(), "alignments").select(
        "*", inline("alignments")
    )
    start = greatest("shift", lit(0))
    passage = F.slice("words", start + 1, col("shift") + col("item_words") - start)
    passages = aligned.select(
        *TEXT_KEY, *ITEM_KEY, "shift", start.alias("start"), passage.alias("passage")
    )
    verified = _verify_candidates(attach(passages, items), rule)
    overlaps = verified.groupBy(*TEXT_KEY).agg(
        sort_array(collect_set("overlap")).alias("overlaps")
    )
    return build_lookup(overlaps.filter(size("overlaps") > 0), TEXT_KEY, null_safe=True)


def _verify_candidates(pairs: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare each passage with its item's ``words`` and add ``overlap``, which is null if no window matches."""
    passage = col("passage")
    match_positions = col("equal")
    window_starts = col("begins")
    item_length = size("words")
    window_size = least(item_length, lit(rule.window))
    min_matches = when(item_length < rule.window, item_length).otherwise(
        rule.window - rule.substitutions
    )

    def is_word_match(pos: Column) -> Column:
        return get(passage, pos) == get("words", pos + col("start") - col("shift"))

    def is_window_start(index: Column) -> Column:
        return (
            get(match_positions, index + min_matches - 1) - get(match_positions, index)
            < window_size
        )

    with_matches = pairs.withColumn(
        "equal", F.filter(_array_indices(passage), is_word_match)
    )
    with_windows = with_matches.withColumn(
        "begins", F.filter(_array_indices(match_positions), is_window_start)
    )
    first = array_min(window_starts)
    last = array_max(window_starts) + min_matches - 1
    overlap = struct(
        "item_id",
        (col("start") + get(match_positions, first)).alias("first_word"),
        (col("start") + get(match_positions, last)).alias("last_word"),
        (last - first + 1).alias("matched_words"),
        ((last - first + 1) / item_length).alias("item_share"),
    )
    return with_windows.withColumn(
        "overlap",
        when((size(window_starts) > 0) & (size(passage) >= window_size), overlap),
    )


def _explode_seeds(df: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Explode ``words`` into one ``at, seed`` row for each position and each mask that fits there."""
    other_cols = [name for name in df.columns if name != "words"]
    hashed = df.select(
        *other_cols, transform("words", lambda word: xxhash64(word)).alias("hashes")
    )
    # A non-outer explode would add an empty-array filter, which tokenizes every text a second time.
    exploded = hashed.select("*", posexplode_outer("hashes").alias("at", "hash"))

    def compute_seed(mask_index: int, mask: str) -> Column:
        seed = xxhash64(
            lit(mask_index),
            *(get("hashes", col("at") + offset) for offset in _get_mask_offsets(mask)),
        )
        return when(col("at") + len(mask) <= size("hashes"), seed)

    seeds = array(
        *(compute_seed(mask_index, mask) for mask_index, mask in enumerate(masks))
    )
    return exploded.select(*other_cols, "at", explode(seeds).alias("seed")).filter(
        col("seed").isNotNull()
    )


def _tokenize_text() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0).alias(
        "words"
    )


def _array_indices(values: Column) -> Column:
    return transform(values, lambda _, index: index)

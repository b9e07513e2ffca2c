"""Join a corpus with a lookup that matches few of its rows, without shuffling the rest.

A lookup becomes too large to broadcast at one or two million keys. A Bloom filter of the same size
holds a hundred times as many, so it is broadcast instead, and only rows that pass the filter are
shuffled. A false positive costs one extra shuffled row and never changes the result.

The filter is a DataFrame that is built and probed using only Spark's built-in functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tabwright.operators.lookup import Lookup, attach, get_broadcast_limit

# The false positive rate is under 1% at 16 bits per key and about 50% at 2 bits.
BITS_PER_KEY = 16
FEWEST_BITS_PER_KEY = 2
PROBES = 3

# Each filter row is a page of 64-bit words. Its byte size includes hash table overhead.
WORDS_PER_PAGE = 64
BITS_PER_PAGE = 64 * WORDS_PER_PAGE
BYTES_PER_PAGE = 8 * WORDS_PER_PAGE + 64

HASH = "_filter_hash"


def join_sparse_lookup(rows: DataFrame, lookup: Lookup, how: str = "left") -> DataFrame:
    """Join like ``attach``, optimized for mostly unmatched rows. ``how`` is ``left``, ``inner`` or ``left_anti``.

    The Bloom filter stays within the session's broadcast limit. If the lookup itself fits, nothing is
    shuffled. If there are too many keys for an effective filter, all rows are shuffled.
    """
    num_pages = _estimate_filter_pages(lookup)
    if not num_pages:
        return attach(rows, lookup, how=how)
    # Cast the join keys: equal values only produce the same hash if their types match.
    key_hash = xxhash64(
        *(col(key).cast(rows.schema[key].dataType) for key in lookup.on)
    )
    bloom_filter = _build_key_filter(
        lookup.rows.select(key_hash.alias(HASH)), num_pages
    )
    page, word, bitmask = _locate(num_pages)
    probed = rows.withColumn(HASH, key_hash).join(
        broadcast(bloom_filter), page == col("_page"), "left"
    )
    may_match = get("_words", word).bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidates, unmatched = (
        probed.filter(cond).drop(HASH, "_page", "_words")
        for cond in (may_match, ~may_match)
    )
    joined = attach(candidates, lookup, how=how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _estimate_filter_pages(lookup: Lookup) -> int:
    """Return the number of Bloom filter pages for the lookup, or 0 if a filter would not help."""
    broadcast_limit = get_broadcast_limit(lookup.rows.sparkSession)
    if lookup.size <= broadcast_limit or broadcast_limit < BYTES_PER_PAGE:
        return 0
    num_keys = lookup.rows.count()
    num_pages = min(
        math.ceil(num_keys * BITS_PER_KEY / BITS_PER_PAGE),
        broadcast_limit // BYTES_PER_PAGE,
    )
    return (
        num_pages if num_pages * BITS_PER_PAGE >= num_keys * FEWEST_BITS_PER_KEY else 0
    )


def _build_key_filter(hashes: DataFrame, num_pages: int) -> DataFrame:
    """Build the Bloom filter as ``_page, _words`` rows, omitting pages with no bits set."""
    locations = hashes.select(*_locate(num_pages)).toDF("_page", "word", "bits")
    words = locations.groupBy("_page", "word").agg(bit_or("bits").alias("bits"))
    by_page = words.groupBy("_page").agg(
        map_from_entries(collect_list(struct("word", "bits"))).alias("set")
    )
    word_indices = sequence(lit(0), lit(WORDS_PER_PAGE - 1))
    return by_page.select(
        "_page", transform(word_indices, lambda word: col("set")[word]).alias("_words")
    )


def _locate(num_pages: int) -> tuple[Column, Column, Column]:
    """Return the Bloom filter page index, word index and bitmask for a row's ``HASH``."""
    key_hash = col(HASH)
    word, *bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(PROBES + 1)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return (
        shiftrightunsigned(key_hash, 6 * (PROBES + 1)) % num_pages,
        word,
        reduce(Column.bitwiseOR, bits),
    )

"""Helpers for building small synthetic corpora."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from tabwright.runtime import create_small_dataframe

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "version",
    "hash",
    "size",
    "words",
    "keep_id",
    "node",
    "seed",
    "scores",
    "a.b",
    "_salt",
]


def random_words(seed, num_words, vocabulary=50_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(num_words)]


def random_text(seed, num_words):
    return " ".join(random_words(seed, num_words))


def make_documents(spark, rows):
    """Build a multi-partition DataFrame of ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string")
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def count_retained_rows(filtered_df):
    """Count the rows per ``(doc_id, text)``, asserting that the other columns are unchanged."""
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = filtered_df.collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return Counter(row[:2] for row in rows)

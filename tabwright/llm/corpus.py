"""Corpus table schemas, readers, and helpers shared by the corpus operators.

Operators read only ``doc_id`` and ``text``, so other input columns cannot collide with their
internal ones. Filter operators return the retained rows with all columns unchanged.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
)

from tabwright.runtime import spread
from tabwright.sources.tables import read_table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
BENCHMARK = "item_id long, text string"
PAGES = "page_id long, url string, html string"

# Key for joining results back to documents. It includes a text hash because ids may not be unique.
TEXT_KEY = ["doc_id", "version"]

WHITESPACE = " \t\n\v\f\r"

# Each Arrow batch sent to Python is held in several off-heap buffers that never shrink.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BYTES_PER_BATCH = 2 * 1024 * 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents."""
    return spread(read_table(spark, data_dir, "documents", DOCUMENTS))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document labels, with one 0/1 column per category: ``spam``, then ``toxic``."""
    labels = read_table(spark, data_dir, "labels", LABELS)
    return labels.select("doc_id", (1 - col("quality")).alias("spam"), "toxic")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must not leak into the corpus."""
    return read_table(spark, data_dir, "benchmark", BENCHMARK)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages."""
    return spread(read_table(spark, data_dir, "pages", PAGES))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id, version, text`` and ``extra_cols``. Sets the session's Arrow batch size if unset."""
    if docs.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_BYTES_SETTING, BYTES_PER_BATCH)
    version = F.hash(text_or_empty()).alias("version")
    return docs.select(
        col("doc_id").cast("long"), version, text_or_empty().alias("text"), *extra_cols
    )


def select_texts_with_rows(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts``, keeping each original row in a ``row`` struct; ``select("row.*")`` restores it."""
    return select_texts(docs, struct("*").alias("row"))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but only equivalent for pure ASCII."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )

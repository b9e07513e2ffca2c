"""Job entry points for the corpus operators. Each takes a session and a data directory and processes a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    octet_length,
    raise_error,
    sha1,
    sha2,
    size,
    sort_array,
    transform,
    try_divide,
    zeroifnull,
)

from tabwright.llm.chain_training import fit_chain
from tabwright.llm.corpus import read_benchmark, read_documents, read_labels, read_pages
from tabwright.llm.credentials import STRONG_DETECTORS, find_credentials
from tabwright.llm.decontamination import find_overlaps
from tabwright.llm.exact_dedup import find_exact_duplicates
from tabwright.llm.jaccard_join import find_near_duplicates
from tabwright.llm.license_templates import MENTIONS
from tabwright.llm.licenses import find_licenses
from tabwright.llm.line_dedup import drop_duplicate_lines
from tabwright.llm.pieces import encode_documents
from tabwright.llm.substring_dedup import drop_duplicate_passages
from tabwright.llm.toxicity import ClassifierChain, score_toxicity
from tabwright.llm.warc import read_archives, write_archives
from tabwright.operators.lookup import attach, build_lookup
from tabwright.runtime import materialize, resolve_output_dir


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and whether decoding restores the text."""
    return count_tokens(encode_documents(read_documents(spark, data_dir), model_path))


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and spam probabilities and predicted labels."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(docs, fit_toxicity_chain(docs, data_dir))
    return scored.select("doc_id", "toxic", "toxic_score", "spam", "spam_score")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document. The ``base`` columns cover name-only mentions of license families.

    ``score`` is the fraction of the document's words covered by license matches.
    """
    scanned = find_licenses(read_documents(spark, data_dir))
    mentions = F.filter(
        "matches", lambda match: match["label"].isin([label for label, _ in MENTIONS])
    )

    def format_labels(col_name: str) -> Column:
        return array_join(sort_array(array_distinct(f"{col_name}.label")), ",")

    return scanned.withColumn("mentions", mentions).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.first_word").alias("first_word"),
        array_max("mentions.first_word").alias("last_word"),
        format_labels("mentions").alias("base_labels"),
        format_labels("matches").alias("labels"),
        zeroifnull(try_divide("covered_words", "n_words")).alias("score"),
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as ``kind:start:end``, with counts and a digest of strong matches."""
    scanned = find_credentials(read_documents(spark, data_dir))
    strong_kinds = [detector.kind for detector in STRONG_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and return each page's record metadata."""
    archive_dir = write_archives(
        read_pages(spark, data_dir), resolve_output_dir(spark, output_dir, "archives")
    )
    fields = col("fields")
    corrupt_record_error = raise_error(
        format_string("No record starts in %s at %d.", "path", "offset")
    )
    records = materialize(
        read_archives(spark, archive_dir).select(
            fields["page-id"].cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            coalesce(fields["warc-type"], corrupt_record_error).alias("record_type"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses = records.filter(col("record_type") == "response")
    revisits = records.filter(col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    originals = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    revisited = originals.join(
        revisits.select("response").distinct(), "response"
    ).distinct()
    resolved = attach(revisits, build_lookup(revisited, ["response"]))
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped boilerplate line counts, and a digest of the remaining text."""
    cleaned = drop_duplicate_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id to keep from that group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents similar to it."""
    return find_near_duplicates(read_documents(spark, data_dir))


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passages duplicated from earlier documents, and a digest of the remaining text."""
    cleaned = drop_duplicate_passages(read_documents(spark, data_dir))
    removed_word_count = aggregate(
        "passages.words", lit(0).cast("long"), lambda acc, word_count: acc + word_count
    )
    return cleaned.select(
        "doc_id",
        (size("passages") > 0).alias("has_duplicate_passage"),
        removed_word_count.alias("n_removed_words"),
        "passages",
        sha2("text", 256).alias("kept_sha256"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, largest matched fraction of a benchmark item, and overlaps."""
    overlaps = find_overlaps(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    max_item_share = zeroifnull(array_max("overlaps.item_share")).alias("item_share")
    return overlaps.select(
        "doc_id",
        (size("overlaps") > 0).alias("contaminated"),
        max_item_share,
        "overlaps",
    )


def fit_toxicity_chain(docs: DataFrame, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on ``docs`` using the labels in ``data_dir``. Its last category is ``toxic``."""
    labels = read_labels(docs.sparkSession, data_dir)
    return fit_chain(docs, labels, labels.drop("doc_id").columns)


def count_tokens(encoded: DataFrame) -> DataFrame:
    """Add an ``n_tokens`` column to encoded documents."""
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "round_trips"
    )

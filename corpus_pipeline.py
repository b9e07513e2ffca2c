"""Five-stage pipeline from raw documents to training tokens; each stage reads the previous one's output.

Every stage takes a session, the documents and the directory of the other input tables. The first four
filter rows and leave all columns unchanged. Null text is treated as empty throughout, and empty input
produces empty output. See each operator's docstring for how it handles null and duplicate ids.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.corpus import read_benchmark, read_documents
from tabwright.llm.decontamination import drop_contaminated
from tabwright.llm.exact_dedup import drop_exact_duplicates
from tabwright.llm.jaccard_join import drop_near_duplicates
from tabwright.llm.jobs import count_tokens, fit_toxicity_chain
from tabwright.llm.pieces import encode_documents
from tabwright.llm.toxicity import drop_toxic
from tabwright.runtime import resolve_output_dir, start_session
from tabwright.sources.folders import VersionedFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier chain on the labelled documents and drop all documents it flags as toxic."""
    return drop_toxic(docs, fit_toxicity_chain(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of near-duplicates (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a 13-gram from a benchmark item, allowing up to two word substitutions."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id, n_tokens, ids, round_trips``."""
    return count_tokens(encode_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    with VersionedFolder(
        spark, resolve_output_dir(spark, output_dir, "corpus")
    ).new_version() as version:
        for name, stage in STAGES:
            docs = version.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir, arguments.output_dir)

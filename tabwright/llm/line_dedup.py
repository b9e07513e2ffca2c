"""Boilerplate line removal using an incremental, LSM-style index of line hashes.

The index is a set of *runs*: Parquet tables bucketed and sorted by hash. Each new batch is filtered
against them with a sort-merge anti join, which shuffles the batch but never the runs, and is written
as a level 0 run. When a level reaches ``fanout`` runs, they are compacted into one run on the next
level. Both the run count and write amplification are therefore logarithmic in the number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from tabwright.llm.corpus import TEXT_KEY, WHITESPACE, lower_ascii, select_texts
from tabwright.llm.sparse_join import join_sparse_lookup
from tabwright.operators.lookup import build_lookup
from tabwright.runtime import materialize_columns, resolve_output_dir, get_parallelism
from tabwright.sources.folders import VersionedFolder

RUN_SCHEMA = "hash binary, documents long, keep_id long"
MANIFEST_FILE = "runs.json"


@dataclass(frozen=True)
class LineRule:
    """Thresholds for classifying a line as boilerplate.

    Lines are normalized by trimming whitespace and lowercasing ASCII letters. A normalized line is
    boilerplate if it has at least ``min_length`` code points and occurs in at least ``min_documents`` documents.
    """

    min_length: int = 20
    min_documents: int = 3

    def hash_lines(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, version, line_no, hash`` for each line that meets ``min_length``."""
        texts = select_texts(docs).filter(col("doc_id").isNotNull())
        lines = texts.select(
            *TEXT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        trimmed = lines.withColumn("line", btrim("line", lit(WHITESPACE)))
        digest = unhex(substring(sha2(lower_ascii(col("line")), 256), 1, 32))
        eligible_lines = trimmed.filter(length("line") >= self.min_length)
        return eligible_lines.select(*TEXT_KEY, "line_no", digest.alias("hash"))


class LineIndex:
    """Tracks the document frequency of each line hash and the id of the document that retains the line.

    Counts are exact up to ``min_documents``. All rows of a ``doc_id`` must be in the same batch;
    batch order does not matter. The bucket count is fixed at the session's parallelism when the
    first batch is added.
    """

    def __init__(self, spark: SparkSession, path: str, rule: LineRule = LineRule()):
        self.spark, self.rule = spark, rule
        self._folder = VersionedFolder(spark, path)
        latest_version = self._folder.latest()
        empty_manifest = {
            "rule": asdict(rule),
            "buckets": get_parallelism(spark),
            "levels": [],
        }
        self._manifest = (
            latest_version.read_note(MANIFEST_FILE)
            if latest_version
            else empty_manifest
        )
        if self._manifest["rule"] != asdict(rule):
            raise ValueError(
                f"The index in {path} was built with another rule: {self._manifest['rule']}."
            )

    @property
    def levels(self) -> list[list[str]]:
        """Run paths grouped by level, starting at level 0."""
        return self._manifest["levels"]

    def add(self, lines: DataFrame, label: str, fanout: int = 4) -> None:
        """Add a batch of hashed lines in one commit. Skip it if ``label`` is already committed."""
        if self._folder.has(label):
            return
        levels = [[*runs] for runs in self.levels] + [[]]
        with self._folder.new_version(label) as version:
            levels[0].append(
                self._write_run(self.news(lines), version.path_of("level-0"))
            )
            for level, runs in enumerate(levels[:-1]):
                if len(runs) >= fanout:
                    compacted = self._write_run(
                        self._merge(runs), version.path_of(f"level-{level + 1}")
                    )
                    levels[level + 1].append(compacted)
                    runs.clear()
            manifest = {
                **self._manifest,
                "levels": levels if levels[-1] else levels[:-1],
            }
            version.write_note(MANIFEST_FILE, manifest)
        self._manifest = manifest

    def news(self, lines: DataFrame) -> DataFrame:
        """Return a batch's entries, excluding those a run already marks as boilerplate with an equal or larger id."""
        entries = lines.groupBy("hash").agg(
            count_distinct("doc_id").alias("documents"),
            F.max("doc_id").alias("keep_id"),
        )
        entries = entries.repartition(self._manifest["buckets"], "hash")
        for path in self._runs():
            boilerplate = self._read_run(path).filter(
                col("documents") >= self.rule.min_documents
            )
            join_condition = (entries["hash"] == boilerplate["hash"]) & (
                entries["keep_id"] <= boilerplate["keep_id"]
            )
            entries = entries.join(
                boilerplate.hint("merge"), join_condition, "left_anti"
            )
        return entries

    def boilerplate(self) -> DataFrame:
        """Return ``hash, keep_id`` for lines that meet ``min_documents``. Requires at least one committed batch."""
        self._folder.current("batch of lines")
        merged = self._merge(self._runs())
        return merged.filter(col("documents") >= self.rule.min_documents).drop(
            "documents"
        )

    def clean(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove boilerplate and return ``doc_id, text, n_lines, n_dropped``.

        The documents' hashed ``lines`` must already have been added to the index.
        """
        boilerplate_lines = join_sparse_lookup(
            lines, build_lookup(self.boilerplate(), ["hash"]), how="inner"
        )
        duplicate_lines = boilerplate_lines.filter(col("doc_id") != col("keep_id"))
        lines_to_drop = duplicate_lines.groupBy(*TEXT_KEY).agg(
            collect_set("line_no").alias("dropped")
        )
        joined = join_sparse_lookup(
            select_texts(docs), build_lookup(lines_to_drop, TEXT_KEY)
        ).withColumn("lines", split("text", "\n"))
        retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
        cleaned_text = array_join(
            transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
        )
        return joined.select(
            "doc_id",
            coalesce(cleaned_text, "text").alias("text"),
            size("lines").cast("long").alias("n_lines"),
            zeroifnull(array_size("dropped")).cast("long").alias("n_dropped"),
        )

    def _runs(self) -> list[str]:
        return [path for runs in reversed(self.levels) for path in runs]

    def _merge(self, paths: list[str]) -> DataFrame:
        # Use one unbucketed scan: Spark 4.1 plans a union of bucketed scans as co-located but does not run it that way.
        entries = (
            self.spark.read.schema(RUN_SCHEMA)
            .parquet(*paths)
            .repartition(self._manifest["buckets"], "hash")
        )
        aggregations = F.sum("documents").alias("documents"), F.max("keep_id").alias(
            "keep_id"
        )
        return entries.groupBy("hash").agg(*aggregations)

    def _write_run(self, entries: DataFrame, path: str) -> str:
        with self._table_name() as table:
            writer = entries.write.bucketBy(self._manifest["buckets"], "hash").sortBy(
                "hash"
            )
            writer.saveAsTable(table, format="parquet", path=path)
        return path

    def _read_run(self, path: str) -> DataFrame:
        bucket_spec = f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._manifest['buckets']} BUCKETS"
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION {path!r}"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only for catalog tables. The table is external, so dropping it keeps the files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def drop_duplicate_lines(
    docs: DataFrame,
    rule: LineRule = LineRule(),
    batches: int = 4,
    index_dir: str | None = None,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and return ``doc_id, text, n_lines, n_dropped`` per row.

    Only the largest ``doc_id`` containing a boilerplate line retains it, with all its occurrences. Null or
    empty text counts as one empty line. Rows that share an id count as one document, and rows with a null id
    are neither counted nor changed. Other columns are ignored, and empty input produces empty output.

    The corpus is split into ``batches`` batches and added to a ``LineIndex``. If ``index_dir`` contains
    an existing index, its lines also count toward the threshold.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, resolve_output_dir(spark, index_dir, "line-index"), rule)
    batched_lines = rule.hash_lines(docs).withColumn(
        "batch", pmod(F.hash("doc_id"), lit(batches))
    )
    lines = materialize_columns(batched_lines, partition_by=["batch"])
    # Derive batch labels from a checksum of the lines so that reruns do not double-count them.
    checksum = lines.agg(
        F.sum(xxhash64("doc_id", "hash").cast("decimal(38, 0)"))
    ).first()[0]
    for batch in range(batches):
        index.add(
            lines.filter(col("batch") == batch), f"{checksum}-{batch + 1}-of-{batches}"
        )
    return index.clean(docs, lines)

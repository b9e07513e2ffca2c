"""Write WARC archives and read them in parallel by byte range.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it
only lists *candidates*, each with the offset of its successor. A candidate is a real record if it is
reachable from offset 0. Pointer jumping resolves that chain in a logarithmic number of steps:
locally within each range, then across ranges using joins that shuffle only offsets.

Tasks access files through PyArrow, which supports local, HDFS, S3 and GCS paths.
"""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sequence,
    sha1,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.llm.sparse_join import join_sparse_lookup
from tabwright.llm.warc_records import format_record, find_magic_offsets, parse_record
from tabwright.llm.words import slice_batches
from tabwright.operators.lookup import attach, build_lookup
from tabwright.runtime import (
    materialize,
    materialize_with_aggregates,
    compute_num_partitions,
)
from tabwright.sources.folders import VersionedFolder

RANGE_BYTES = 4 * 1024 * 1024
BYTES_PER_TASK = 128 * 1024 * 1024
BUFFER_BYTES = 256 * 1024

RECORD_KEY = ["path", "offset"]
RECORD_SCHEMA = "path string, offset long, fields map<string, string>, payload binary"


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    date: str | None = None,
) -> str:
    """Write one record per ``page_id, url, html`` row to a new version under ``path`` and return its folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is
    written as a response, and the others as revisit records that refer to it. The id is stored in the
    ``Page-ID`` header field. ``date`` defaults to the current time.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and whitespace in urls is
    escaped. Null ids sort first. Rows that tie for the largest id are all responses, and duplicate
    rows produce duplicate records. Other columns are ignored, and empty input produces no archives.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"size": octet_length("payload"), "digest": unhex(sha1("payload"))}
    )
    # Use a deterministic, name-based UUID so that task retries write identical records.
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = hashed.withColumn("record_id", record_id)

    by_digest = records.where(col("size") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max(struct("page_id", "record_id")).alias("original"), count("*").alias("n")
    )
    joined = join_sparse_lookup(
        records, build_lookup(originals.where(col("n") > 1).drop("n"), ["digest"])
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    output_df = joined.withColumn(
        "refers_to", when(is_revisit, col("original.record_id"))
    ).drop("original")

    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    with VersionedFolder(pages.sparkSession, path).new_version() as version:
        folder = version.child("archives").create()
        manifest = output_df.mapInArrow(
            partial(_write_file, folder, date, compress), "name string, records long"
        )
        version.write("files", manifest)
    return folder


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return ``path, offset, fields, payload`` for every record in the files at or under ``path``.

    ``fields`` maps lowercase header names to their values. For a corrupt or truncated file, the last
    row has null ``fields`` and ``payload``, and the offset at which parsing failed.
    """
    listing = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where(col("length") > 0)
    )
    files, (total_bytes, max_length) = materialize_with_aggregates(
        listing, [F.sum("length"), F.max("length")]
    )
    num_partitions = compute_num_partitions(spark, total_bytes or 0, BYTES_PER_TASK)
    range_starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    ranges = files.withColumn("offset", range_starts).repartition(num_partitions)
    exit_offsets = ranges.mapInArrow(
        partial(_find_exit_offsets, range_bytes),
        "path string, offset long, target long",
    )

    file_starts = files.select("path", lit(0).cast("long").alias("offset"))
    entry_offsets = _find_reachable_offsets(
        file_starts,
        materialize(exit_offsets),
        math.ceil((max_length or 1) / range_bytes),
    )
    valid_ranges = (
        entry_offsets.join(files, "path")
        .where(col("offset") < col("length"))
        .repartition(num_partitions)
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    return valid_ranges.mapInArrow(
        partial(_read_ranges, range_bytes, schema), RECORD_SCHEMA
    )


def _find_reachable_offsets(
    reachable: DataFrame, pointers: DataFrame, max_chain_length: int
) -> DataFrame:
    """Expand the ``reachable`` offsets by pointer jumping, doubling the jump distance on each iteration."""

    def follow_pointers(df: DataFrame, pointer_df: DataFrame) -> DataFrame:
        return df.join(pointer_df, RECORD_KEY).drop("offset")

    targets = (
        pointers.select("path", col("target").alias("offset"))
        .union(reachable)
        .distinct()
    )
    pointers = pointers.join(targets, RECORD_KEY, "left_semi")
    for _ in range((max_chain_length - 1).bit_length()):
        pointers = materialize(pointers)
        reachable = materialize(reachable.union(follow_pointers(reachable, pointers)))
        pointers = follow_pointers(
            pointers.toDF("path", "origin", "offset"), pointers
        ).toDF(*RECORD_KEY, "target")
    return reachable


def _find_exit_offsets(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each candidate with an unbroken successor chain, yield the chain's first offset past the range."""
    for path, length, start, file in _open_ranges(batches):
        end = min(start + range_bytes, length)
        parsed = (
            (pos, parse_record(file, pos, length, with_block=False))
            for pos in find_magic_offsets(file, start, end)
        )
        pointers = [(pos, record.successor) for pos, record in parsed if record]
        offsets, targets = np.array(pointers, np.int64).reshape(-1, 2).T
        for _ in range(len(offsets).bit_length()):
            target_indices = np.searchsorted(offsets, targets).clip(
                max=len(offsets) - 1
            )
            targets = np.where(
                offsets[target_indices] == targets, targets[target_indices], targets
            )
        paths = pa.repeat(path, len(offsets))
        yield pa.record_batch(
            {"path": paths, "offset": offsets, "target": targets}
        ).filter(targets >= end)


def _read_ranges(
    range_bytes: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the records in each range, starting from its verified entry offset."""
    for path, length, offset, file in _open_ranges(batches):
        end = min((offset // range_bytes + 1) * range_bytes, length)
        rows = []
        while offset < end:
            record = parse_record(file, offset, length)
            rows.append({"path": path, "offset": offset})
            if record is None:
                break
            rows[-1].update(fields=list(record.fields.items()), payload=record.payload)
            offset = record.successor
        yield pa.RecordBatch.from_pylist(rows, schema)


def _open_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, int, io.BufferedReader]]:
    for batch in batches:
        for row in batch.to_pylist():
            file_system, fs_path = _locate(row["path"])
            with file_system.open_input_file(fs_path) as file:
                yield row["path"], row["length"], row["offset"], io.BufferedReader(
                    file, BUFFER_BYTES
                )


def _write_file(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file, then rename it. A retry overwrites the entire file."""
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    page = next(pages, None)
    if page is None:
        return
    task, (file_system, fs_path) = TaskContext.get(), _locate(folder)
    file_name = f"part-{task.partitionId():06d}.warc{'.gz' if compress else ''}"
    temp_path = f"{fs_path}/_{file_name}.{task.taskAttemptId()}"
    num_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as file:
        while page is not None:
            file.write(format_record(page, date, compress))
            page, num_records = next(pages, None), num_records + 1
    file_system.move(temp_path, f"{fs_path}/{file_name}")
    yield pa.record_batch({"name": [file_name], "records": [num_records]})


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path (unescaped, unlike a URI) to a file system and a path within it."""
    root_uri, subpath = re.fullmatch(
        r"(\w+:(?://[^/]*)?)(/.*)", path, re.DOTALL
    ).groups()
    file_system, root_path = FileSystem.from_uri(root_uri.replace("s3a:", "s3:") + "/")
    return file_system, root_path.rstrip("/") + subpath

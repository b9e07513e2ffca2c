"""Tests that WARC archives round-trip regardless of payload content or byte-range split boundaries."""

import gzip
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tabwright.llm.jobs import archive_pages
from tabwright.llm.jobs_sql import ARCHIVED_PAGES_SQL
from tabwright.llm.warc import read_archives, write_archives
from tabwright.runtime import create_small_dataframe
from tests.helpers import assert_matches_sql
from tests.llm.corpora import random_text


def record(name, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nname: folded\r\n\t{name}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


# Synthetic records to embed in a payload. The last one has no trailer, so it ends exactly
# where the enclosing record does and is followed by a real top-level record.
DECOYS = record("decoy", b"one") * 20 + record("decoy", b"two")[:-4]


@pytest.mark.parametrize("compress", [False, True])
def test_embedded_records_are_not_parsed_as_top_level_records(
    spark, tmp_path, compress
):
    payloads = [
        DECOYS.decode() if i % 3 else f"é {random_text(i, i * 9)}" for i in range(40)
    ]
    rows = [
        (page_id, f"http://example.com/{page_id} \r\n", html)
        for page_id, html in enumerate(payloads)
    ]
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    archive_dir = write_archives(
        pages_df, f"{tmp_path}/with space", min_revisit_bytes=10**6, compress=compress
    )

    records = read_archives(spark, archive_dir, range_bytes=300).collect()
    assert sorted(
        (int(row.fields["page-id"]), row.payload.decode()) for row in records
    ) == list(enumerate(payloads))
    assert all(row.fields["warc-target-uri"].endswith("%20%0D%0A") for row in records)
    for file in Path(archive_dir.removeprefix("file:")).iterdir():
        assert (gzip.decompress if compress else bytes)(file.read_bytes()).startswith(
            b"WARC/1.1\r\n"
        )


@pytest.mark.parametrize("range_bytes", [64, 1 << 20])
def test_reads_third_party_and_corrupt_files(spark, tmp_path, range_bytes):
    # At compression level 0, a nested gzip member appears verbatim in the file.
    members = [
        gzip.compress(record(name, gzip.compress(record("decoy", b""))), 0)
        for name in "abc"
    ]
    files = {
        "nested.warc.gz": b"".join(members),
        "cut.warc.gz": b"".join(members)[:-3],
        "garbled.warc": record("a", DECOYS)
        + b"damage made up for the test"
        + record("b", b""),
        "empty.warc": b"",
        "no.warc": b"not an archive " + DECOYS,
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    names_by_file = {}
    for row in (
        read_archives(spark, str(tmp_path), range_bytes).orderBy("offset").collect()
    ):
        names_by_file.setdefault(Path(row.path).name, []).append(
            row.fields and row.fields["name"].removeprefix("folded ")
        )
    assert names_by_file == {
        "nested.warc.gz": ["a", "b", "c"],
        "cut.warc.gz": ["a", "b", None],
        "garbled.warc": ["a", None],
        "no.warc": [None],
    }


def test_revisit_records_for_edge_case_pages_with_broadcast_disabled(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = random_text(0, 1_000_000)
    payloads = [
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        None,
        "",
        huge_html,
        huge_html,
    ]
    rows = [
        *((i, None, html) for i, html in enumerate(payloads)),
        (0, None, large_html),
        (2, None, large_html),
        (None, "", small_html),
    ]
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).withColumn("digest", lit(0))
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    archived_df = archive_pages(spark, str(tmp_path))
    assert_matches_sql(archived_df, tmp_path, ARCHIVED_PAGES_SQL)
    assert Counter(row.refers_to for row in archived_df.collect()) == {
        2: 3,
        8: 1,
        None: 8,
    }

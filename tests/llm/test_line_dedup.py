"""Tests for line deduplication and incremental updates to the line index."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tabwright.llm.line_dedup import LineIndex, LineRule, drop_duplicate_lines
from tests.helpers import physical_plan
from tests.llm.corpora import make_documents

FOOTER = "Subscribe to our list"
TWICE = "Only two documents have this"
SHORT = "é" * 19


def test_lines_in_three_or_more_documents_are_kept_only_in_last(spark, session_setting):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    long_text = "\n".join(f"{FOOTER}\n{i}" for i in range(30_000))
    cases = [
        (
            1,
            f"{FOOTER}\nown\n{TWICE}\n{TWICE}\n{SHORT}",
            f"own\n{TWICE}\n{TWICE}\n{SHORT}",
            5,
            1,
        ),
        (2, f"\t{FOOTER.upper()} \r\n{SHORT}\n", f"{SHORT}\n", 3, 1),
        (3, f"{TWICE}\n{FOOTER}", TWICE, 2, 1),
        (3, f"{TWICE}\n{FOOTER}", TWICE, 2, 1),
        (3, f"{FOOTER}\n{SHORT}", SHORT, 2, 1),
        (4, FOOTER, "", 1, 1),
        (5, None, "", 1, 0),
        (6, long_text, "\n".join(map(str, range(30_000))), 60_000, 30_000),
        (7, f"{FOOTER}\n{FOOTER}", f"{FOOTER}\n{FOOTER}", 2, 0),
        (8, f"\xa0{FOOTER}", f"\xa0{FOOTER}", 1, 0),
        (None, f"{FOOTER}\n{TWICE}", f"{FOOTER}\n{TWICE}", 2, 0),
    ]
    deduped_df = drop_duplicate_lines(
        make_documents(spark, [case[:2] for case in cases]), batches=2
    )
    assert Counter(deduped_df.collect()) == Counter(
        (case[0], *case[2:]) for case in cases
    )


def test_index_compacts_sorted_runs_and_persists_across_restarts(spark, tmp_path):
    def make_line_hashes(*doc_ids):
        rows = [
            (doc_id, f"{FOOTER}\nthe own line of document {doc_id}")
            for doc_id in doc_ids
        ]
        return LineRule().hash_lines(make_documents(spark, rows))

    runs_per_level = []
    for batch_id, doc_ids in enumerate([[5], [9, 2], [7], [3], [4]]):
        index = LineIndex(spark, str(tmp_path))
        index.add(make_line_hashes(*doc_ids), str(batch_id), fanout=2)
        runs_per_level.append([len(runs) for runs in index.levels])
    assert runs_per_level == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]

    index.add(make_line_hashes(99), "0")
    assert [row.keep_id for row in index.boilerplate().collect()] == [9]
    assert [index.news(make_line_hashes(doc_id)).count() for doc_id in (8, 10)] == [
        1,
        2,
    ]
    plan = physical_plan(index.news(make_line_hashes(8)))
    assert plan.count("SortMergeJoin LeftAnti") == plan.count("Bucketed: true") == 2
    for part_file in tmp_path.glob("*/level-*/*.parquet"):
        hashes = pq.read_table(part_file)["hash"].to_pylist()
        assert hashes == sorted(set(hashes))
    (compacted_run,) = index.levels[2]
    assert sorted(pq.read_table(compacted_run)["documents"].to_pylist()) == [
        1,
        1,
        1,
        1,
        1,
        3,
    ]
    assert spark.catalog.listTables() == []
    with pytest.raises(ValueError, match="another rule"):
        LineIndex(spark, str(tmp_path), LineRule(min_documents=2))

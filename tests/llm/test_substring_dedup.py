"""Tests that duplicate passages are removed at exact word boundaries and repeats below the minimum length are kept."""

import random
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from tabwright.llm.substring_dedup import (
    GEAR_TABLE,
    chunk_texts,
    drop_duplicate_passages,
    gear_hashes,
)
from tests.llm.corpora import make_documents, random_text, random_words


def brute_force_passages(rows, min_words):
    """Return the duplicate passages per document ID by comparing all sliding windows word by word."""
    first_doc_by_window, passages = {}, {}
    for doc_id, text in sorted(rows):
        words, spans = list(re.finditer(r"\S+", text, re.ASCII)), []
        for i in range(len(words) - min_words + 1):
            first_doc_id = first_doc_by_window.setdefault(
                tuple(word[0] for word in words[i : i + min_words]), doc_id
            )
            if first_doc_id < doc_id:
                span_start, _, source_id = (
                    spans.pop()
                    if spans and i <= spans[-1][1]
                    else (i, None, first_doc_id)
                )
                spans.append((span_start, i + min_words, min(source_id, first_doc_id)))
        passages[doc_id] = [
            (words[i].start(), words[end - 1].end(), end - i, source_id)
            for i, end, source_id in spans
        ]
    return passages


def assert_matches_brute_force(spark, rows, min_words=50):
    expected = brute_force_passages(rows, min_words)
    assert any(expected.values())
    deduped_df = drop_duplicate_passages(make_documents(spark, rows), min_words)
    assert {row.doc_id: row.passages for row in deduped_df.collect()} == expected


def test_gear_hashes_match_reference_rolling_hash():
    data = random.Random(0).randbytes(500)
    expected = [0]
    for byte in data:
        expected.append(((expected[-1] << 1) + int(GEAR_TABLE[byte])) % 2**16)
    assert gear_hashes(data).tolist() == expected[1:]


def test_insertion_changes_only_nearby_chunks():
    first_half = random_text(1, 1000)
    second_half = random_text(2, 1000)
    original, edited = chunk_texts(
        pa.array(
            [
                f"{first_half} {second_half}",
                f"new {first_half} more words {second_half}",
            ]
        )
    ).to_pylist()
    assert sum(chunk["words"] for chunk in original) == 2000
    assert len({chunk["words"] for chunk in original}) > 8
    assert (
        len(
            {chunk["digest"] for chunk in original}
            - {chunk["digest"] for chunk in edited}
        )
        <= 5
    )


def test_removes_only_passages_of_at_least_fifty_words(spark):
    rows, expected = [], {}
    for i in range(300):
        passage = random_text(f"passage {i}", [49, 50, 51, 120][i % 4])
        for doc_id in (i, 1000 + i, 2000 + i):
            prefix = "é " * (i % 3) + f"own{doc_id} "
            suffix = f" end{doc_id} {random_text(doc_id, i % 40)}"
            prefix, suffix = ("", "") if i % 7 == doc_id // 1000 else (prefix, suffix)
            rows.append(
                (doc_id, prefix + passage.replace(" ", "\n", doc_id % 5) + suffix)
            )
            span = (len(prefix), len(prefix + passage), len(passage.split()), i)
            is_removed = doc_id != i and i % 4
            expected[doc_id] = (
                (prefix + suffix, [span]) if is_removed else (rows[-1][1], [])
            )
    assert {
        row[0]: row[1:]
        for row in drop_duplicate_passages(make_documents(spark, rows)).collect()
    } == expected


def test_handles_edge_case_rows_with_broadcast_disabled(spark, session_setting):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    passage = random_text(1, 60)
    unshared_passage = random_text(2, 60)
    long_text = random_text(3, 100_000)
    cases = [
        (1, passage, passage),
        (1, passage, passage),
        (2, f"a {passage} b {passage}", "a  b "),
        (2, f"a {passage} b {passage}", "a  b "),
        (
            2,
            f"{unshared_passage} {unshared_passage}",
            f"{unshared_passage} {unshared_passage}",
        ),
        (3, None, ""),
        (4, "x" * 500_000, "x" * 500_000),
        (5, long_text, long_text),
        (6, f"{long_text} end", " end"),
        (7, "again " * 200, "again " * 200),
        (8, "again " * 200, " "),
        (None, passage, passage),
    ]
    deduped_df = drop_duplicate_passages(
        make_documents(spark, [case[:2] for case in cases])
    )
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        case[::2] for case in cases
    )


def test_finds_passage_when_earlier_document_shares_only_boundary_chunk(spark):
    rows = []
    for i in range(40):
        passage = random_words(f"passage {i}", 55)
        duplicate = ["own", *passage, "end"]
        (chunks,) = chunk_texts(pa.array([" ".join(duplicate)])).to_pylist()
        for side, chunk in enumerate((chunks[1], chunks[-2])):
            rows.append(
                (2 * i + side, " ".join(duplicate[chunk["first"] :][: chunk["words"]]))
            )
        rows += [(1000 + i, " ".join(passage)), (2000 + i, " ".join(duplicate))]
    assert_matches_brute_force(spark, rows)


def test_keeps_text_composed_of_short_repeats(spark):
    words = random_words("whole", 120)
    fragments = [
        (start, " ".join(words[start : start + 45])) for start in range(0, 80, 5)
    ]
    assert_matches_brute_force(
        spark, [*fragments, (100, " ".join(words)), (101, " ".join(words))]
    )


def test_handles_skew_from_heavily_repeated_window(spark):
    rows = [
        (doc_id, f"{random_text(doc_id % 5, 60)} own{doc_id} {'again ' * 2000}")
        for doc_id in range(10)
    ]
    assert_matches_brute_force(spark, rows)


def test_chunking_ignores_whitespace_differences():
    rng = random.Random(0)
    words = random_words(1, 500)
    respaced_text = "".join(
        rng.choice([" ", "  ", "\n", "\r\n", "\t", "\v\f"]) + word for word in words
    )
    chunks, blank_chunks, respaced_chunks = chunk_texts(
        pa.array([" ".join(words), " \n", respaced_text])
    ).to_pylist()
    assert (chunks, blank_chunks) == (respaced_chunks, [])


def test_removes_rewrapped_passages_in_full(spark):
    rows = []
    for i in range(200):
        passage = random_text(f"passage {i}", [49, 50, 51, 60, 100][i % 5])
        wrapped = ["\n", "\r\n", "\n    "][i % 3].join(
            textwrap.wrap(passage, [72, 20][i % 2])
        )
        rows += [
            (i, f"{random_text(i, i % 30)} {passage} end"),
            (1000 + i, f"own {wrapped} {random_text(1000 + i, 20)}"),
        ]
    assert_matches_brute_force(spark, rows)


def test_finds_passage_with_monotonically_increasing_hashes(spark):
    # The gear hash at the end of a 16-byte word does not depend on the preceding text.
    sorted_words = sorted(
        (word.rjust(16, "x") for word in random_words(1, 90)),
        key=lambda word: gear_hashes(word.encode())[-1],
    )
    assert_matches_brute_force(
        spark, [(1, " ".join(sorted_words[:70])), (2, " ".join(sorted_words[20:]))]
    )


@pytest.mark.parametrize("min_words", [1, 8, 20, 50])
def test_overlapping_excerpts_of_one_letter_words(spark, min_words):
    rng = random.Random(min_words)
    source_words = rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)
    rows = []
    for doc_id in range(200):
        excerpts = [
            source_words[rng.randrange(len(source_words)) :][: rng.randrange(120)]
            for _ in range(3)
        ]
        rows.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([" ", "\n\n"])
                    for excerpt in excerpts
                    for word in excerpt
                ),
            )
        )
    assert_matches_brute_force(spark, rows, min_words)

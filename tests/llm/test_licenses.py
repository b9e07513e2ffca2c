"""Tests for license template automata against equivalent regexes and known licenses."""

import re
from collections import Counter
from itertools import product

import pytest

from tabwright.llm.jobs import scan_licenses
from tabwright.llm.license_templates import FULL_TEXTS, MENTIONS
from tabwright.llm.licenses import MARKUP_PATTERN, TemplateAutomaton, find_licenses
from tests.helpers import read_rows
from tests.llm.corpora import make_documents

OPEN = "<<beginOptional>>"
CLOSE = "<<endOptional>>"
UP_TO_TWO = '<<var;name="any";match=".{0,10}">>'
EQUIVALENT_REGEXES = {
    f"a {OPEN} b {OPEN} c {CLOSE} a {CLOSE} {OPEN} c {CLOSE} b": "a(bc?a)?c?b",
    f"{OPEN} c {CLOSE} a a {UP_TO_TWO} b {OPEN} {UP_TO_TWO} c {CLOSE}": "aa.{0,2}b(.{0,2}c)?",
    f"b {OPEN} a {UP_TO_TWO} {CLOSE} {UP_TO_TWO} c c": "b(a.{0,2})?.{0,2}cc",
}


def test_automata_match_equivalent_regexes(spark):
    texts = ["".join(letters) for letters in product("abc", repeat=7)]
    docs_df = make_documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    for row in find_licenses(
        docs_df,
        [(pattern, template) for template, pattern in EQUIVALENT_REGEXES.items()],
    ).collect():
        longest_matches = {
            (start, pattern): end
            for pattern, start, end in product(
                EQUIVALENT_REGEXES.values(), range(7), range(8)
            )
            if re.fullmatch(pattern, texts[row.doc_id][start:end])
        }
        assert row.matches == sorted(
            (start, end, pattern) for (start, pattern), end in longest_matches.items()
        )


def test_full_texts_match_in_comments_but_not_with_changed_wording(spark):
    rows = []
    for doc_id, (_, template) in enumerate(FULL_TEXTS):
        rendered = MARKUP_PATTERN.sub(
            lambda tag: "Example Works, Inc." if "holder" in tag[2] else "", template
        )
        rows += [
            (doc_id, rendered.upper().replace("\n", "\n * ")),
            (-1, rendered.replace("In no event", "In any event")),
        ]
    matches_df = find_licenses(make_documents(spark, rows)).select(
        "doc_id", "matches.label"
    )
    actual = Counter((doc_id, *labels) for doc_id, labels in matches_df.collect())
    assert actual == {(-1,): len(FULL_TEXTS)} | {
        (doc_id, label): 1 for doc_id, (label, _) in enumerate(FULL_TEXTS)
    }


@pytest.mark.parametrize(
    "template", [f"a {OPEN} b", f"a {CLOSE}", f"{OPEN} a {CLOSE} {UP_TO_TWO}"]
)
def test_rejects_malformed_templates(template):
    with pytest.raises(ValueError, match="balanced markup"):
        TemplateAutomaton("broken", template)


def test_scan_licenses_counts_every_mention(spark, small_dir, tmp_path):
    edge_cases = [
        None,
        "",
        "cc",
        "by MIT_license",
        "MİT license, émit license",
        "cc by " * 50_000,
        "x" * 1_000_000,
    ]
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    rows += [(None, text) for text in edge_cases] + [
        (-1, "Licensed under CC BY-NC 4.0.")
    ] * 2
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    expected = Counter()
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        phrases = [(label, phrase.lower().split()) for label, phrase in MENTIONS]
        matches = [
            (i, label)
            for i in range(len(words))
            for label, phrase in phrases
            if words[i : i + len(phrase)] == phrase
        ]
        bounds = (matches[0][0], matches[-1][0]) if matches else (None, None)
        expected[
            doc_id,
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted({label for _, label in matches})),
        ] += 1
    results = scan_licenses(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in results) == expected
    assert all(0 <= row.score <= 1 for row in results)
    assert {row[6:] for row in results if row.doc_id == -1} == {
        ("cc-by,cc-by-nc-4.0", 6 / 7)
    }

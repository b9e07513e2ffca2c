"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from tabwright.llm import jaccard_join, shingles
from tabwright.llm.components import find_connected_components
from tabwright.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tabwright.llm.set_index import SetIndex
from tabwright.llm.shingles import SimilarityConfig
from tabwright.runtime import create_small_dataframe
from tests.llm.corpora import (
    make_documents,
    count_retained_rows,
    random_text,
    random_words,
)


def brute_force_components(rows, config):
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each row. IDs must be unique."""
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - config.width + 1, bool(words)))
        shingle_sets[doc_id] = {
            tuple(words[start : start + config.width]) for start in starts
        }
    neighbors = {
        node: [
            other
            for other, b in shingle_sets.items()
            if a and 100 * len(a & b) >= config.percent * len(a | b)
        ]
        for node, a in shingle_sets.items()
    }
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    while roots != (
        new_roots := {
            node: min(roots[other] for other in [node, *neighbors[node]])
            for node in shingle_sets
        }
    ):
        roots = new_roots
    return [
        (node, len(shingle_sets[node]), roots[node], max(0, len(neighbors[node]) - 1))
        for node in shingle_sets
    ]


def make_near_duplicate_texts(seed):
    """Generate star and chain clusters of near-duplicates around the similarity threshold, including short texts."""
    rng, texts = random.Random(seed), []
    for group in range(25):
        versions = [
            random_words(
                group, rng.choice([3, 6, 9, 14, 30, 60, 150]), rng.choice([3, 50_000])
            )
        ]
        for _ in range(rng.choice([1, 2, 8, 40])):
            edited = list(rng.choice([versions[0], versions[-1]]))
            position = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
            edited[position : position + rng.randrange(3)] = random_words(
                rng.random(), rng.randrange(3), 30
            )
            versions.append(edited)
        texts += map(" ".join, versions)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [1, 35, 50, 80, 95, 100])
def test_set_index_matches_brute_force(percent):
    rng = np.random.default_rng(percent)
    base_sets = [rng.choice(90, size, replace=False) for size in (1, 2, 5, 20, 22, 60)]
    variants = [
        np.setxor1d(base, rng.integers(100, size=rng.integers(6)))
        for base in base_sets * 25
    ]
    sets = [set(variant.tolist()) for variant in variants if len(variant)]
    index = SetIndex(
        np.concatenate([list(values) for values in sets]),
        np.array([len(values) for values in sets]),
    )
    query_mask = rng.random(len(sets)) < 0.7
    expected = [
        (i, [j for j, b in enumerate(sets) if 100 * len(a & b) >= percent * len(a | b)])
        for i, a in enumerate(sets)
        if query_mask[i]
    ]
    assert (
        sorted(
            (set_id, matches.tolist())
            for set_id, matches in index.answers(query_mask, percent)
        )
        == expected
    )


def test_matches_brute_force_near_similarity_threshold(spark):
    rows = make_near_duplicate_texts(1)
    assert sorted(
        find_near_duplicates(make_documents(spark, rows)).collect()
    ) == brute_force_components(rows, SimilarityConfig())


def test_matches_brute_force_with_split_groups_and_broadcast_disabled(
    spark, session_setting, monkeypatch
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(jaccard_join, "MOST_SETS_PER_BLOCK", 7)
    monkeypatch.setattr(shingles, "COMMON_MARGIN", 20)
    rows = make_near_duplicate_texts(2)
    config = SimilarityConfig(width=3, percent=70)
    expected = brute_force_components(rows, config)
    assert (
        sorted(find_near_duplicates(make_documents(spark, rows), config).collect())
        == expected
    )
    retained_counts = count_retained_rows(
        drop_near_duplicates(make_documents(spark, rows), config)
    )
    assert retained_counts == Counter({rows[root] for _, _, root, _ in expected})


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 150_000)
    twelve_words = random_text(2, 12)
    cases = [
        (1, None, 0, 1, 0),
        (2, " \n", 0, 2, 0),
        (3, "Two  words", 1, 3, 1),
        (4, "two\tWORDS\n", 1, 3, 1),
        (5, long_text, 149_996, 5, 1),
        (6, f"{long_text} more", 149_997, 5, 1),
        (7, twelve_words, 8, 7, 2),
        (7, twelve_words, 8, 7, 2),
        (8, f"{twelve_words} exactly eighty", 10, 7, 2),
        (8, "another text of that id", 1, 8, 0),
        (None, twelve_words, 8, None, 0),
    ]
    docs_df = make_documents(spark, [case[:2] for case in cases])
    assert Counter(find_near_duplicates(docs_df).collect()) == Counter(
        (case[0], *case[2:]) for case in cases
    )
    assert count_retained_rows(drop_near_duplicates(docs_df)) == Counter(
        {case[:2] for case in cases if case[0] == case[3]}
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
    ]
    roots = dict(
        find_connected_components(
            create_small_dataframe(spark, edges, "one long, other long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    )


def test_false_positive_common_shingles_do_not_split_candidate_group(spark):
    rows = [(doc_id, 0, 16, 1, 1, [], [1000 + doc_id, 1, 2, 3]) for doc_id in range(30)]
    schema = "doc_id long, version int, size long, needed long, copies long, rare array<long>, common array<long>"
    members, entries_df = jaccard_join._find_candidate_groups(
        create_small_dataframe(spark, rows, schema)
    )
    assert list(Counter(row.family for row in members.rows.collect()).values()) == [30]
    assert sorted(row.shingle for row in entries_df.collect()) == [1, 2, 3]


def test_large_group_is_not_replicated_per_overlapping_small_group(spark):
    members = [(0, 50, 1)] * 40 + [(group_id, 50, 1) for group_id in range(1, 41)]
    group_stats = jaccard_join._compute_group_stats(
        create_small_dataframe(spark, members, "family long, size long, needed long")
    )
    shared_shingles = [
        (shingle, group_id) for shingle in range(1, 41) for group_id in (0, shingle)
    ]
    tiles_df = jaccard_join._build_tiles(
        create_small_dataframe(spark, shared_shingles, "shingle long, family long"),
        group_stats,
        SimilarityConfig(),
    )
    assert Counter(row.family for row in tiles_df.collect()) == {0: 3} | dict.fromkeys(
        range(1, 41), 2
    )

"""Tests that the prefiltered join matches a regular join and reduces the number of shuffled rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tabwright.llm import jobs, jobs_sql, sparse_join
from tabwright.llm.decontamination import drop_contaminated
from tabwright.llm.jaccard_join import drop_near_duplicates
from tabwright.llm.sparse_join import BYTES_PER_PAGE, join_sparse_lookup
from tabwright.llm.substring_dedup import drop_duplicate_passages
from tabwright.operators.lookup import BROADCAST_LIMIT_SETTING, attach, build_lookup
from tabwright.runtime import create_small_dataframe
from tests.helpers import assert_matches_sql, physical_plan
from tests.llm.corpora import make_documents, count_retained_rows, random_text

ORIGINALS = [(doc_id, random_text(doc_id, 80)) for doc_id in range(60)] + [
    (60, None),
    (None, "no id"),
]
LONGER_COPIES = [
    (100 + doc_id, f"{text} end{doc_id}") for doc_id, text in ORIGINALS[:30]
]


@pytest.fixture
def room_for_one_page(session_setting):
    session_setting(BROADCAST_LIMIT_SETTING, str(BYTES_PER_PAGE))


@pytest.mark.parametrize(
    "how, null_safe",
    [("left", False), ("left", True), ("inner", True), ("left_anti", False)],
)
def test_prefilter_false_positives_do_not_affect_join_result(
    spark, room_for_one_page, how, null_safe
):
    keys = [None, None, *range(-50, 6000), *[12] * 3000]
    values_by_key = {key: f"about {key}" for key in [None, *range(0, 8000, 4)]}
    left_df = create_small_dataframe(spark, zip(keys), "key long")
    lookup = build_lookup(
        create_small_dataframe(spark, values_by_key.items(), "key int, finding string"),
        ["key"],
        null_safe,
    )
    joined_df = join_sparse_lookup(left_df, lookup, how)

    left_join_rows = [
        (key, values_by_key.get(key) if null_safe or key is not None else None)
        for key in keys
    ]
    expected = {
        "left": left_join_rows,
        "inner": [(key, value) for key, value in left_join_rows if value],
        "left_anti": [(key,) for key, value in left_join_rows if not value],
    }
    assert sparse_join.HASH in physical_plan(joined_df)
    assert Counter(joined_df.collect()) == Counter(expected[how])


@pytest.mark.parametrize(
    "pages, fewest, most",
    [(100, 5000, 6500), (4, 15_000, 35_000), (1, 100_000, 100_000)],
)
def test_shuffled_row_count_depends_on_broadcast_limit(
    spark, session_setting, monkeypatch, pages, fewest, most
):
    session_setting(BROADCAST_LIMIT_SETTING, str(pages * BYTES_PER_PAGE))
    shuffled_row_counts = []

    def attach_spy(df, lookup, how):
        shuffled_row_counts.append(df.count())
        return attach(df, lookup, how=how)

    monkeypatch.setattr(sparse_join, "attach", attach_spy)
    left_df = spark.range(100_000)
    assert (
        join_sparse_lookup(
            left_df, build_lookup(left_df.filter(col("id") % 20 == 0), ["id"]), "inner"
        ).count()
        == 5000
    )
    assert fewest <= shuffled_row_counts[0] <= most


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.archive_pages, jobs_sql.ARCHIVED_PAGES_SQL),
        (jobs.dedup_lines, jobs_sql.LINE_DEDUP_SQL),
    ],
    ids=["archives", "lines"],
)
def test_job_matches_reference_sql_with_prefilter(
    spark, medium_dir, room_for_one_page, job, statement
):
    assert_matches_sql(job(spark, medium_dir), medium_dir, statement)


def test_drops_near_duplicates_with_prefilter(spark, room_for_one_page):
    deduped_df = drop_near_duplicates(make_documents(spark, ORIGINALS + LONGER_COPIES))
    assert sparse_join.HASH in physical_plan(deduped_df)
    assert count_retained_rows(deduped_df) == Counter(ORIGINALS)


def test_drops_duplicate_passages_with_prefilter(spark, room_for_one_page):
    deduped_df = drop_duplicate_passages(
        make_documents(spark, ORIGINALS + LONGER_COPIES)
    ).select("doc_id", "text")
    assert sparse_join.HASH in physical_plan(deduped_df)
    unchanged_rows = [(doc_id, text or "") for doc_id, text in ORIGINALS]
    assert Counter(deduped_df.collect()) == Counter(
        unchanged_rows + [(100 + i, f" end{i}") for i in range(30)]
    )


def test_drops_contaminated_documents_with_prefilter(spark, room_for_one_page):
    benchmark_df = create_small_dataframe(
        spark, [(i, random_text(i, 15)) for i in range(30)], "item_id long, text string"
    )
    decontaminated_df = drop_contaminated(
        make_documents(spark, [*ORIGINALS, (None, random_text(0, 20))]), benchmark_df
    )
    assert sparse_join.HASH in physical_plan(decontaminated_df)
    assert count_retained_rows(decontaminated_df) == Counter(ORIGINALS[30:])

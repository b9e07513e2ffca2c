"""Tests for batch job outputs and rerun behavior."""

import math

import pyarrow.parquet as pq
import pytest

from tabwright.operators.blending import blend_weighted
from tabwright.operators.narrowing import plan_downcasts
from tabwright.plans import (
    cleaning,
    cleaning_sql,
    reports,
    reports_sql,
    review_stats,
    review_stats_sql,
)
from tabwright.plans.inputs import read_input
from tabwright.runtime import create_small_dataframe
from tabwright.sources.folders import VersionedFolder
from tests.helpers import (
    assert_matches_sql,
)


def test_downcast_types_strictly_contain_value_range(spark):
    df = create_small_dataframe(
        spark,
        [(0, 0, -128, 0), (126, 127, 0, 2**63 - 1)],
        "a long, b long, c int, d long",
    )
    assert [downcast.narrow_type for downcast in plan_downcasts(df)] == [
        "tinyint",
        "smallint",
        "smallint",
        "bigint",
    ]


def test_checkpoint_is_reused_only_when_committed_and_reuse_is_enabled(
    spark, odd_dir, small_dir, tmp_path
):
    with pytest.raises(InterruptedError), VersionedFolder(
        spark, str(tmp_path)
    ).new_version() as version:
        version.write("games", spark.range(3))
        raise InterruptedError
    for data_dir, reuse, expected_source_dir in [
        (odd_dir, True, odd_dir),
        ("nowhere", True, odd_dir),
        (small_dir, False, small_dir),
    ]:
        games_df = cleaning.feature_checkpoint_resume(
            spark, data_dir, str(tmp_path), reuse
        )
        assert_matches_sql(games_df, expected_source_dir, cleaning_sql.PREPARED_GAMES)


def test_batch_is_counted_exactly_once_after_failed_attempt(
    spark, odd_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    store = review_stats.yearly_stats_store(spark, str(tmp_path))
    review_stats.ingest_batch(
        store, read_input(spark, odd_dir, "games_train"), "games_train"
    )
    monkeypatch.setattr(store.stats, "add", raise_interrupted)
    with pytest.raises(InterruptedError):
        review_stats.ingest_batch(
            store, read_input(spark, odd_dir, "games_test"), "games_test"
        )

    for _ in range(2):
        stats_df = review_stats.refresh_group_stats(spark, odd_dir, str(tmp_path))
        assert_matches_sql(stats_df, odd_dir, review_stats_sql.REFRESHED_YEARLY_STATS)
    _, upserted_df = store.stats.layers()
    assert upserted_df.count() == stats_df.filter("status != 'unchanged'").count()


def test_train_test_comparison_saves_every_section(spark, odd_dir, tmp_path):
    reports.compare_train_test(spark, odd_dir, str(tmp_path))
    report = VersionedFolder(spark, str(tmp_path)).current()
    assert len(report.names()) == 10
    assert all(report.read(name).count() for name in report.names())
    assert_matches_sql(
        report.read("numeric_summaries"), odd_dir, reports_sql.NUMERIC_SUMMARIES
    )
    assert_matches_sql(
        report.read("top_categories"), odd_dir, reports_sql.TOP_CATEGORIES
    )
    assert_matches_sql(
        report.read("histograms"), odd_dir, reports_sql.SHARED_HISTOGRAMS
    )
    assert sorted(map(tuple, report.read("duplicate_rows").collect())) == [
        (0, 52, 10),
        (1, 162, 10),
    ]


def test_weighted_blend_with_invalid_weights_or_missing_files(spark):
    predictions_df = create_small_dataframe(
        spark, [("a", 0, 1.0)], "file_path string, id long, prediction double"
    )
    with pytest.raises(ValueError, match="2 files but 1 weights"):
        blend_weighted(predictions_df, ["a", "b"], [1.0])
    assert dict(blend_weighted(predictions_df, ["a"], [math.inf]).collect()) == {
        0: None
    }
    assert dict(
        blend_weighted(predictions_df, ["a", "lost"], [1.0, 0.0]).collect()
    ) == {0: None}
    assert blend_weighted(predictions_df, ["lost", "a"], [1.0, 1.0]).isEmpty()

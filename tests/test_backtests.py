"""Tests for walk-forward cross-validation and custom splitters."""

import json
import math
from bisect import bisect_left

import numpy as np
import pytest
from pyspark.sql.functions import col, expm1, lit

from tabwright.learning.folds import Split
from tabwright.plans.backtests import backtest_by_era
from tabwright.plans.cleaning import ERA_EDGES
from tabwright.plans.settings import Settings
from tests.helpers import read_log_labels, latest_version_dir, read_rows, score

FAST_SETTINGS = Settings(rounds=3, patience=2, leaf_rows=2)


def read_eras_by_line(data_dir):
    years = {
        game["line_no"]: game["year_of_release"] or 0
        for game in read_rows(data_dir, "games_train")
    }
    return {
        line: bisect_left(ERA_EDGES, year) - 1
        for line, year in years.items()
        if 0 < year <= ERA_EDGES[-1]
    }


def test_backtest_trains_only_on_earlier_eras(spark, odd_dir, tmp_path):
    rows = backtest_by_era(spark, odd_dir, str(tmp_path), FAST_SETTINGS).collect()
    eras_by_line = read_eras_by_line(odd_dir)
    labels = read_log_labels(odd_dir)
    assert sorted(row[:2] for row in rows) == sorted(
        item for item in eras_by_line.items() if item[1]
    )
    for row in rows:
        train_labels = [
            labels[line]
            for line, era in eras_by_line.items()
            if era < row.fold and line in labels
        ]
        assert (row.train_rows, row.log_baseline) == (
            len(train_labels),
            pytest.approx(np.mean(train_labels)),
        )
        assert row.prediction == pytest.approx(math.expm1(max(row.log_prediction, 0)))

    run_metadata = json.loads((latest_version_dir(tmp_path) / "run.json").read_text())
    assert run_metadata["score"] == pytest.approx(score(odd_dir, rows))
    folds = {row.fold for row in rows}
    expected = {
        str(fold): score(odd_dir, [row for row in rows if row.fold == fold])
        for fold in folds
    }
    assert run_metadata["fold_scores"] == pytest.approx(expected)


def test_model_outperforms_historical_mean_baseline(spark, medium_dir):
    rows = (
        backtest_by_era(spark, medium_dir)
        .withColumn("baseline", expm1("log_baseline"))
        .collect()
    )
    assert score(medium_dir, rows) < 0.9 * score(medium_dir, rows, "baseline")


def test_backtest_allows_overlapping_validation_sets_and_empty_training_sets(
    spark, odd_dir
):
    is_even = col("line_no") % 2 == 0
    splitter = {3: Split(~is_even, is_even), 8: Split(lit(False), is_even)}
    rows = backtest_by_era(
        spark, odd_dir, settings=FAST_SETTINGS, splitter=splitter
    ).collect()
    trained, untrained = (
        {row.line_no: row[2:] for row in rows if row.fold == fold} for fold in splitter
    )
    assert trained.keys() == untrained.keys()
    assert np.isfinite(list(trained.values())).all()
    assert set(untrained.values()) == {(0, None, None, None)}

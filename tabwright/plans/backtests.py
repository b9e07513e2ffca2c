"""Cross-validation with a configurable splitter, such as a walk-forward split."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from tabwright.functions.numbers import right_closed_bin, to_log_target
from tabwright.learning.cross_validation import (
    CrossValidation,
    FoldModels,
    prepare_training_rows,
    score_predictions,
    tree_features,
)
from tabwright.learning.folds import Splitter, forward_splitter, require_disjoint
from tabwright.learning.learners import fit_all
from tabwright.operators.encoders import fit_ordinal_encoding
from tabwright.plans.cleaning import ERA_EDGES
from tabwright.plans.experiments import (
    BASIC_CATEGORIES,
    BASIC_FEATURES,
    basic_table,
    read_train,
)
from tabwright.plans.inputs import TARGET, YEAR
from tabwright.plans.settings import DEFAULTS, Settings
from tabwright.runtime import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    union_all,
)
from tabwright.sources.folders import VersionedFolder


def backtest(
    games: DataFrame, splitter: Splitter, settings: Settings = DEFAULTS
) -> CrossValidation:
    """Cross-validate boosted trees on the basic features.

    Each fold fits its model and ordinal encoding on its own labelled training rows. Validation
    labels affect training only through early stopping. Each prediction row includes the fold's
    training label count, ``train_rows``, and mean label, ``log_baseline``.
    If a fold has no training labels, its baseline and predictions are null.
    """
    require_disjoint(games, splitter)
    games = games.withColumn("label", to_log_target(TARGET))

    def prepare_fold(fold: int) -> tuple[DataFrame, DataFrame]:
        train = games.filter(splitter[fold].train & col("label").isNotNull())
        train_count, log_baseline = train.agg(count("*"), avg("label")).first()
        encoding = materialize(fit_ordinal_encoding(train, BASIC_CATEGORIES))
        holdout = _with_features(games.filter(splitter[fold].validation), encoding)
        validation = materialize(
            holdout.withColumn("features", tree_features(col("features")))
        )
        examples = validation.limit(0)
        if train_count:
            encoded = _with_features(train, encoding)
            examples = prepare_training_rows(
                encoded, ["line_no"], len(BASIC_FEATURES), len(splitter), settings.bins
            )
        fold_metadata = {
            "fold": lit(fold),
            "train_rows": lit(train_count).cast("long"),
            "log_baseline": lit(log_baseline).cast("double"),
        }
        return examples, validation.withColumns(fold_metadata)

    fold_data = dict(
        zip(
            splitter,
            run_concurrently(games.sparkSession, prepare_fold, splitter),
            strict=True,
        )
    )
    fit_tasks = [
        (settings.boosted_trees(), train, val.dropna(subset=["label"]))
        for train, val in fold_data.values()
    ]
    fits = dict(zip(splitter, fit_all(games.sparkSession, fit_tasks), strict=True))
    predictions = [
        FoldModels.of({fold: fits[fold]}).predict(val)
        for fold, (_, val) in fold_data.items()
    ]
    return score_predictions(FoldModels.of(fits), union_all(predictions))


def backtest_by_era(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    splitter: Splitter | None = None,
) -> DataFrame:
    """Backtest each console era with a model trained only on earlier eras, and save the scores.

    Folds grouped by publisher mix release years, so they cannot measure performance on future
    releases. Games without an era are excluded. Pass ``splitter`` to override the era-based split.
    """
    if splitter is None:
        splitter = forward_splitter(
            right_closed_bin(YEAR, ERA_EDGES), range(1, len(ERA_EDGES) - 1)
        )
    run = backtest(read_train(spark, data_dir), splitter, settings)
    with VersionedFolder(
        spark, resolve_output_dir(spark, output_dir, "backtests")
    ).new_version() as version:
        run.record(version, asdict(settings) | {"folds": len(splitter)})
    return run.predictions.select(
        "line_no", "fold", "train_rows", "log_baseline", "log_prediction", "prediction"
    )


def _with_features(games: DataFrame, encoding: DataFrame) -> DataFrame:
    table = basic_table(games, encoding)
    return table.rows.select(
        "line_no", "label", table.vector(table.names).alias("features")
    )

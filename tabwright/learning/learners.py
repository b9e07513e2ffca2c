"""Learners: anything that turns training and validation rows into a fitted MLlib model.

Both sets of rows have a vector ``features`` and a non-null ``label``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stddev_pop

from tabwright.learning.boosting import Booster, train_boosters
from tabwright.learning.folds import split_fold
from tabwright.learning.tree_models import to_mllib_model
from tabwright.runtime import run_concurrently, union_all

# The best round usually comes before the trees' learning rates add up to this much.
INITIAL_BOOSTING_STEPS = 16
# Up to this many feature values, a pass costs little more than its start, which is quicker within the JVM.
MAX_REFIT_ELEMENTS = 1_000_000
# A table of no more rows than this is small however wide it is.
MAX_REFIT_ROWS = 50_000


@dataclass(frozen=True)
class FitResult:
    """A fitted model and, for a boosted one, the RMSE after each round that counted.

    ``losses`` are those of the validation rows.
    """

    model: Model
    losses: Sequence[float] = ()
    train_losses: Sequence[float] = ()


class Learner(Protocol):
    """What cross-validation needs of a learner. It may use the validation rows to stop early."""

    def fit(self, train: DataFrame, validation: DataFrame) -> FitResult: ...


@dataclass(frozen=True)
class Regressor:
    """Any MLlib regressor as a learner."""

    estimator: Estimator

    def fit(self, train: DataFrame, validation: DataFrame) -> FitResult:
        """Fit a copy of the estimator on the training rows."""
        # Folds are fitted side by side, and an estimator is not safe to share between threads.
        return FitResult(self.estimator.copy().fit(train))


@dataclass(frozen=True)
class Ridge:
    """The linear model that minimises the summed squared errors plus ``penalty`` times the summed
    squared coefficients. Features are not scaled, and the intercept is not penalised.
    """

    penalty: float = 1.0

    def fit(self, train: DataFrame, validation: DataFrame) -> FitResult:
        """Solve the normal equations of the training rows."""
        extremes = Summarizer.min(col("features")), Summarizer.max(col("features"))
        rows, deviation, low, high = train.agg(
            F.count("*"), stddev_pop("label"), *extremes
        ).first()
        # A constant feature adds nothing, but makes MLlib fall back to an inexact solver.
        varying = np.flatnonzero(low.toArray() < high.toArray()).tolist()
        slicer = VectorSlicer(
            inputCol="features", outputCol="_varying", indices=varying or [0]
        )
        # MLlib averages the errors and divides its penalty by the labels' standard deviation.
        regression = LinearRegression(
            featuresCol="_varying",
            regParam=self.penalty * deviation / rows,
            standardization=False,
            solver="normal",
        )
        return FitResult(Pipeline(stages=[slicer, regression]).fit(train))


@dataclass(frozen=True)
class BoostedTrees:
    """Squared-error gradient boosting that stops early and is cut back to its best round.

    Training stops once ``patience`` rounds have passed without a lower validation loss. MLlib's
    own stopping has no patience and it cannot resume a model, so when the rule has not fired, the
    same seeded sequence of trees is grown again, twice as long. On a large table, a ``Booster`` grows
    each tree once instead, by the same rules but with its own random draws. The first tree has its
    full weight, and the later ones are shrunk by ``learning_rate``.

    A leaf holds at least ``leaf_rows`` rows. A feature is split at up to ``bins - 1`` thresholds,
    or by its values themselves if ``prepare_examples`` has declared it a category.
    """

    max_rounds: int = 1000
    patience: int = 5
    learning_rate: float = 0.5
    max_depth: int = 4
    leaf_rows: int = 20
    bins: int = 32
    row_share: float = 1.0
    feature_share: float = 1.0
    seed: int = 42

    def fit(self, train: DataFrame, validation: DataFrame) -> FitResult:
        """Grow trees on the training rows, and keep as many as suit the validation rows best.

        Without validation rows, all ``max_rounds`` trees are grown.
        """
        booster = self.booster(train, validation)
        return (
            _fit_boosters(train.sparkSession, [booster])[booster]
            if booster
            else self._regrow(train, validation)
        )

    def booster(self, train: DataFrame, validation: DataFrame) -> Booster | None:
        """What grows the trees of a large table one by one; None for a small table."""
        parts = enumerate([train, validation])
        examples = union_all(
            rows.select("features", "label", lit(fold).alias("fold"))
            for fold, rows in parts
        )
        return self.fold_booster(examples, 1, train.count())

    def fold_booster(self, examples: DataFrame, fold: int, rows: int) -> Booster | None:
        """``booster`` for labelled examples that all have a fold, of which ``rows`` lie outside this one."""
        width = (
            len(examples.select("features").first()[0]) if rows > MAX_REFIT_ROWS else 0
        )
        return (
            Booster(self, examples, fold, (rows, width))
            if rows * width > MAX_REFIT_ELEMENTS
            else None
        )

    def _regrow(self, train: DataFrame, validation: DataFrame) -> FitResult:
        if validation.isEmpty():
            model = self._grow(train, self.max_rounds)
            return FitResult(model, train_losses=_compute_loss_curve(model, train))
        rounds = min(
            self.max_rounds,
            math.ceil(INITIAL_BOOSTING_STEPS / self.learning_rate) + self.patience,
        )
        while True:
            model = self._grow(train, rounds)
            losses = _compute_loss_curve(model, validation)
            best = best_round(losses, self.patience)
            last = best + self.patience
            if last <= rounds or rounds == self.max_rounds:
                kept = _truncate_model(train.sparkSession, model, best)
                return FitResult(
                    kept, losses[:last], _compute_loss_curve(model, train)[:last]
                )
            rounds = min(self.max_rounds, 2 * rounds)

    def _grow(self, train: DataFrame, rounds: int) -> GBTRegressionModel:
        return GBTRegressor(**self._parameters(rounds)).fit(train)

    def _parameters(self, rounds: int) -> dict:
        return {
            "maxIter": rounds,
            # MLlib fits each tree to twice the residual.
            "stepSize": self.learning_rate / 2,
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.leaf_rows,
            "maxBins": self.bins,
            "subsamplingRate": float(self.row_share),
            "featureSubsetStrategy": str(float(self.feature_share)),
            "seed": self.seed,
        }


def fit_all(
    spark: SparkSession, wanted: Sequence[tuple[Learner, DataFrame, DataFrame]]
) -> list[FitResult | None]:
    """Fit each learner on its training and validation rows; without training rows there is no fit.

    Boosted trees on large tables share their passes over the rows, and all others are fitted side by side.
    """

    def start(one: tuple[Learner, DataFrame, DataFrame]) -> Booster | FitResult | None:
        learner, train, validation = one
        if train.isEmpty():
            return None
        booster = (
            learner.booster(train, validation)
            if isinstance(learner, BoostedTrees)
            else None
        )
        return booster or learner.fit(train, validation)

    return _complete_fits(spark, run_concurrently(spark, start, wanted))


def fit_folds(
    spark: SparkSession, wanted: Sequence[tuple[Learner, DataFrame, int]]
) -> list[FitResult | None]:
    """``fit_all`` for learners that each hold out one ``fold`` of some examples.

    Examples that several boosted fits share are counted and binned once for all of them.
    """
    usable = col("label").isNotNull() & col("fold").isNotNull()
    labelled = {id(examples): examples.filter(usable) for _, examples, _ in wanted}
    sizes = {
        key: rows.groupBy("fold").count().collect() for key, rows in labelled.items()
    }

    def start(one: tuple[Learner, DataFrame, int]) -> Booster | FitResult | None:
        learner, examples, fold = one
        rows = labelled[id(examples)]
        count = sum(size for other, size in sizes[id(examples)] if other != fold)
        if not count:
            return None
        booster = (
            learner.fold_booster(rows, fold, count)
            if isinstance(learner, BoostedTrees)
            else None
        )
        return booster or learner.fit(
            *(part.select("features", "label") for part in split_fold(rows, fold))
        )

    return _complete_fits(spark, run_concurrently(spark, start, wanted))


def best_round(losses: Sequence[float], patience: int) -> int:
    """The round, from 1, with the earliest lowest loss before patience runs out."""
    best = 0
    for at, loss in enumerate(losses):
        if loss < losses[best]:
            best = at
        if at - best >= patience:
            break
    return best + 1


def split_counts(model: GBTRegressionModel) -> Counter[int]:
    """How often a tree ensemble splits on each feature position."""
    return Counter(map(int, re.findall(r"If \(feature (\d+) ", model.toDebugString)))


def _complete_fits(
    spark: SparkSession, started: Sequence[Booster | FitResult | None]
) -> list[FitResult | None]:
    boosters = [one for one in started if isinstance(one, Booster)]
    grown = _fit_boosters(spark, boosters) if boosters else {}
    return [grown[one] if isinstance(one, Booster) else one for one in started]


def _fit_boosters(
    spark: SparkSession, boosters: Sequence[Booster]
) -> dict[Booster, FitResult]:
    def as_fit(booster: Booster) -> tuple[Booster, FitResult]:
        model = to_mllib_model(
            spark, booster, booster.best, booster.rules._parameters(booster.best)
        )
        return booster, FitResult(model, booster.losses, booster.train_losses)

    train_boosters(boosters)
    return dict(run_concurrently(spark, as_fit, boosters))


def _compute_loss_curve(model: GBTRegressionModel, rows: DataFrame) -> list[float]:
    return [math.sqrt(loss) for loss in model.evaluateEachIteration(rows, "squared")]


def _truncate_model(
    spark: SparkSession, model: GBTRegressionModel, count: int
) -> GBTRegressionModel:
    """The model cut back to its first trees, by a constructor that PySpark does not wrap."""
    if count == model.getNumTrees:
        return model
    gateway = spark.sparkContext._gateway
    regression = gateway.jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(regression.DecisionTreeRegressionModel, count)
    weights = gateway.new_array(gateway.jvm.double, count)
    trees[:] = list(model._java_obj.trees())[:count]
    weights[:] = model.treeWeights[:count]
    return GBTRegressionModel(
        regression.GBTRegressionModel(model.uid, trees, weights, model.numFeatures)
    )

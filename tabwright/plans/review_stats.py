"""Review statistics jobs: critic and user ratings aggregated over each game's groups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, get, lit, try_add

from tabwright.functions.numbers import finite_or_null
from tabwright.operators.encoders import melt_categories
from tabwright.operators.group_features import (
    GroupFeature,
    GroupFeatureBlock,
    Grouping,
    attach_group_stats,
)
from tabwright.operators.group_stats import STATISTICS, key_set_stats, statistic_columns
from tabwright.operators.key_sets import key_set_name, subsets
from tabwright.operators.lookup import attach, build_lookups
from tabwright.operators.sketches import approx_distinct_by_key_set
from tabwright.operators.splits import split_train_test
from tabwright.operators.stored_stats import GroupStatsStore
from tabwright.plans.cleaning import with_scalar_features
from tabwright.plans.inputs import GAME_KEY, YEAR, read_games, read_input
from tabwright.plans.selection import leading_feature_names
from tabwright.runtime import resolve_output_dir, spread
from tabwright.sources.folders import VersionedFolder

# Grouping keys, measures to aggregate, and lags in years.
CATEGORY_KEYS = ["platform", "genre", "developer", "rating"]
SINGLE_KEYS = [*CATEGORY_KEYS, "fe_cat_year"]
MEASURES = [
    "critic_score",
    "critic_count",
    "user_score",
    "user_count",
    "fe_product_critic_score_count",
    "fe_product_user_score_count",
]
YEAR_LAGS = (0, 1, 2, 3)


def yearly_groupings(keys: Sequence[str]) -> list[Grouping]:
    """Return a release-year grouping for each key and each lag in ``YEAR_LAGS``."""
    return [Grouping((key,), YEAR, lag) for key in keys for lag in YEAR_LAGS]


def build_feature_grid(
    groupings: Iterable[Grouping], measures: Sequence[str] = MEASURES
) -> dict[str, GroupFeature]:
    """Build a feature for every grouping, measure and statistic, keyed by feature name.

    Single-key groupings over all years exclude pending and zero user scores.
    """
    grid = {}
    for grouping, measure, statistic in product(groupings, measures, STATISTICS):
        scope = (
            [f"{grouping.lag}year", *grouping.keys]
            if grouping.period
            else grouping.keys
        )
        positive_only = measure == "user_score" and len(grouping.key_set) == 1
        name = "_".join(["fe_group", *scope, measure, statistic])
        grid[name] = GroupFeature(
            grouping, measure, statistic, positive_only=positive_only
        )
    return grid


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the keys, release year and review measures of the combined train and test games."""
    games = with_scalar_features(spread(read_games(spark, data_dir)))
    return games.select(*GAME_KEY, YEAR, *SINGLE_KEYS, *MEASURES)


def group_stats_single_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game, with a column for each single-key review statistic."""
    grid = build_feature_grid(map(Grouping, subsets(SINGLE_KEYS, [1])))
    block = GroupFeatureBlock(grid.values())
    games = read_reviews(spark, data_dir)
    feature_exprs = (
        f"CAST(features[{index}] AS {'bigint' if feature.statistic == 'nunique' else 'double'}) AS {name}"
        for index, (name, feature) in enumerate(grid.items())
    )
    return block.fit_transform(games, "features").selectExpr(*GAME_KEY, *feature_exprs)


def group_stats_key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group review statistics for each game and pair of grouping keys."""
    pairs = subsets(SINGLE_KEYS, [2])
    enriched_df = attach_group_stats(
        read_reviews(spark, data_dir),
        GAME_KEY,
        [Grouping(pair) for pair in pairs],
        MEASURES,
    )
    key_set = get(lit([",".join(pair) for pair in pairs]), "grouping")
    return enriched_df.select(
        *GAME_KEY, key_set.alias("key_set"), *statistic_columns(MEASURES)
    )


def group_stats_triples_quads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the review statistics for every three-key and four-key grouping set."""
    stats_df = key_set_stats(
        read_reviews(spark, data_dir), subsets(SINGLE_KEYS, [3, 4]), MEASURES
    )
    output_df = stats_df.select(
        key_set_name(SINGLE_KEYS).alias("key_set"),
        *SINGLE_KEYS,
        "row_count",
        *statistic_columns(MEASURES),
    )
    with VersionedFolder(
        spark, resolve_output_dir(spark, output_dir, "stats")
    ).new_version() as version:
        return version.write("statistics", output_df)


def yearly_lagged_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review statistics per game and key for the release year and each of the three prior years."""
    groupings = yearly_groupings(SINGLE_KEYS)
    enriched_df = attach_group_stats(
        read_reviews(spark, data_dir), GAME_KEY, groupings, MEASURES
    )
    return enriched_df.select(
        *GAME_KEY,
        get(lit([grouping.keys[0] for grouping in groupings]), "grouping").alias(
            "key_name"
        ),
        get(lit([grouping.lag for grouping in groupings]), "grouping").alias(
            "lag_years"
        ),
        *statistic_columns(MEASURES),
    )


def build_ranked_group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each game's vector of the multi-key features selected by the saved ranking."""
    grid = build_feature_grid(map(Grouping, subsets(SINGLE_KEYS, [2, 3, 4])))
    ranked_names = leading_feature_names(read_input(spark, data_dir, "feature_ranking"))
    block = GroupFeatureBlock([grid[name] for name in ranked_names if name in grid])
    games = read_reviews(spark, data_dir)
    return block.fit_transform(games, "features").select(*GAME_KEY, "features")


def mean_critic_score(
    games: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Group by ``keys`` and return the mean critic score as ``output_col``."""
    return games.groupBy(*keys).agg(
        avg(finite_or_null("critic_score")).alias(output_col)
    )


def previous_year_means(games: DataFrame) -> DataFrame:
    """Return each platform's yearly mean critic score, keyed by the following year."""
    shifted_df = games.withColumn(YEAR, try_add(YEAR, lit(1)))
    return mean_critic_score(shifted_df, ["platform", YEAR], "previous_year_mean")


def developer_frequencies(train_df: DataFrame) -> DataFrame:
    """Count the games per developer."""
    return train_df.groupBy("developer").agg(count("*").alias("fe_freq_developer"))


def platform_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each game with its platform's mean critic score, overall and in the year before release,
    and its developer's frequency in the training set."""
    games = read_games(spark, data_dir)
    train_df, _ = split_train_test(games)
    lookups = build_lookups(
        mean_critic_score(games, ["platform"], "platform_mean"),
        previous_year_means(games),
        developer_frequencies(train_df),
    )
    enriched_df = attach(
        games.select(*GAME_KEY, "platform", YEAR, "developer"), *lookups
    )
    return enriched_df.drop("platform", YEAR, "developer")


def yearly_stats_store(spark: SparkSession, path: str) -> GroupStatsStore:
    """Return the store of review statistics per category value and release year."""
    return GroupStatsStore(spark, path, ["key_name", "key_value"], YEAR, MEASURES)


def ingest_batch(store: GroupStatsStore, games: DataFrame, batch_label: str) -> None:
    """Merge a batch of raw games into a ``yearly_stats_store``. Idempotent per ``batch_label``."""
    melted_df = melt_categories(
        with_scalar_features(games), CATEGORY_KEYS, keep=[YEAR, *MEASURES]
    )
    renamed_df = melted_df.withColumnsRenamed(
        {"column_name": "key_name", "category": "key_value"}
    )
    store.add(renamed_df, batch_label)


def refresh_group_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store yearly statistics for the training games, then update them with the test games."""
    store = yearly_stats_store(
        spark, resolve_output_dir(spark, output_dir, "yearly-stats")
    )
    for table_name in ("games_train", "games_test"):
        ingest_batch(store, spread(read_input(spark, data_dir, table_name)), table_name)
    return store.read()


def approx_group_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of the review measures for every combination of category keys."""
    measures = [
        "critic_score",
        "critic_count",
        "user_count",
        "fe_product_critic_score_count",
    ]
    estimates = approx_distinct_by_key_set(
        read_reviews(spark, data_dir), subsets(CATEGORY_KEYS, [1, 2, 3, 4]), measures
    )
    return estimates.select(key_set_name(CATEGORY_KEYS).alias("key_set"), "*")

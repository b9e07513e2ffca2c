"""Row-level jobs: record fixes, title cleaning and per-row features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tabwright.functions.numbers import (
    finite_or_null,
    to_indicator,
    parse_number_with_sentinel,
    safe_multiply,
    right_closed_bin,
)
from tabwright.functions.text import clean_text
from tabwright.operators.splits import apply_fixes
from tabwright.plans.inputs import (
    GAME_KEY,
    SCHEMAS,
    TARGET,
    YEAR,
    has_input,
    read_games,
    read_input,
)
from tabwright.runtime import resolve_output_dir, create_small_dataframe
from tabwright.sources.folders import VersionedFolder

UNKNOWN_TITLE = "unknown"

# Title cleaning rules: punctuation is removed first, then the replacements are applied in order.
TITLE_PUNCTUATION = ":()!.-"
STOP_PHRASES = (" of ", " the ", " in ", " a ", " an ", " vol", "'s")
ROMAN_NUMERALS = (
    (" iii", " 3"),
    (" ii", " 2"),
    (" iv", " 4"),
    (" v ", " 5 "),
    (" i ", " 1 "),
)
SPACE_RUNS = (("   ", " "), ("  ", " "))
TITLE_REPLACEMENTS = (
    *((phrase, " ") for phrase in STOP_PHRASES),
    *ROMAN_NUMERALS,
    *SPACE_RUNS,
)

# Title keywords that indicate a franchise, sport or release type.
TITLE_KEYWORDS = """
    soccer dragon wars ds battle disney lego collection party ultimate edition baseball fantasy
    gundam legend mario ninja monster sonic samurai tennis batman harry yugioh assassin
""".split()

# Reference year for game age, bin edges for console eras, and handheld platforms.
REFERENCE_YEAR = 2020
ERA_EDGES = (0, 1992, 1999, 2004, 2009, 2021)
HANDHELD_PLATFORMS = ("DS", "PSP", "GBA", "3DS", "PSV", "GB")

# Placeholder for a pending user score, and its numeric sentinel value.
PENDING_SCORE = "tbd"
PENDING_SCORE_VALUE = -1

KEYWORD_FLAGS = [f"fe_is_{keyword}_in_name" for keyword in TITLE_KEYWORDS]
SCALAR_FEATURES = [
    "fe_diff_from_now",
    "fe_is_tbd",
    "fe_is_mobile",
    "fe_cat_year",
    "user_score",
    "fe_product_critic_score_count",
    "fe_product_user_score_count",
]


def raw_title() -> Column:
    """Return the raw title, or ``UNKNOWN_TITLE`` if it is null."""
    return coalesce("name", lit(UNKNOWN_TITLE))


def clean_title() -> Column:
    """Normalize the title so that it is formatted consistently across ports and sequels."""
    return clean_text(raw_title(), TITLE_PUNCTUATION, TITLE_REPLACEMENTS)


def repair_games(games: DataFrame, fixes: DataFrame) -> DataFrame:
    """Drop or correct games that match ``fixes`` on raw title, then fill in missing titles."""
    fixed = apply_fixes(games, fixes, "name", blanks={"blank_year": YEAR})
    return fixed.withColumnRenamed("blank_year", "year_blanked").withColumn(
        "name", raw_title()
    )


def with_scalar_features(games: DataFrame) -> DataFrame:
    """Add ``SCALAR_FEATURES``, parsing ``user_score`` as a number and setting non-finite inputs to null."""
    parsed = games.withColumns(
        {
            "fe_diff_from_now": REFERENCE_YEAR - col(YEAR).cast("long"),
            "fe_is_tbd": to_indicator(col("user_score") == PENDING_SCORE),
            "fe_is_mobile": to_indicator(col("platform").isin(*HANDHELD_PLATFORMS)),
            "fe_cat_year": right_closed_bin(YEAR, ERA_EDGES),
            "user_score": parse_number_with_sentinel(
                "user_score", PENDING_SCORE, PENDING_SCORE_VALUE
            ),
            **{
                name: finite_or_null(name)
                for name in ("critic_score", "critic_count", "user_count")
            },
        }
    )
    return parsed.withColumns(
        {
            "fe_product_critic_score_count": safe_multiply(
                "critic_score", "critic_count"
            ),
            "fe_product_user_score_count": safe_multiply("user_score", "user_count"),
        }
    )


def with_keyword_flags(games: DataFrame) -> DataFrame:
    """Add ``KEYWORD_FLAGS`` using substring matching. Expects ``name`` to be cleaned already."""
    flags = (to_indicator(col("name").contains(keyword)) for keyword in TITLE_KEYWORDS)
    return games.withColumns(dict(zip(KEYWORD_FLAGS, flags, strict=True)))


def read_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the optional ``title_fixes`` table, or return an empty DataFrame if it is missing."""
    if has_input(spark, data_dir, "title_fixes"):
        return read_input(spark, data_dir, "title_fixes")
    return create_small_dataframe(spark, [], SCHEMAS["title_fixes"])


def read_repaired_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the combined train and test games and apply the fixes from ``read_fixes``."""
    return repair_games(read_games(spark, data_dir), read_fixes(spark, data_dir))


def repair_known_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop or correct known bad records and return the remaining games."""
    return read_repaired_games(spark, data_dir).select(
        *GAME_KEY, "name", YEAR, "year_blanked"
    )


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase titles, remove punctuation and stop phrases, and convert Roman numerals to digits."""
    return read_games(spark, data_dir).select(
        *GAME_KEY, clean_title().alias("clean_name")
    )


def scalar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's age, era, pending-score and handheld flags, and score-count products."""
    return with_scalar_features(read_games(spark, data_dir)).select(
        *GAME_KEY, *SCALAR_FEATURES
    )


def title_keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the keywords that occur anywhere in each game's cleaned title."""
    games = read_games(spark, data_dir).select(*GAME_KEY, clean_title().alias("name"))
    return with_keyword_flags(games).drop("name")


def feature_checkpoint_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse: bool = True,
) -> DataFrame:
    """Load the repaired games and their basic features from a checkpoint in ``output_dir``.

    A new checkpoint is written first if no complete one exists or ``reuse`` is false.
    """
    checkpoint = VersionedFolder(
        spark, resolve_output_dir(spark, output_dir, "prepared")
    )
    if not (reuse and checkpoint.latest()):
        games = with_scalar_features(read_repaired_games(spark, data_dir)).select(
            *GAME_KEY,
            "name",
            "publisher",
            "rating",
            YEAR,
            "fe_diff_from_now",
            "user_score",
            "fe_product_user_score_count",
            finite_or_null(TARGET).alias(TARGET),
        )
        with checkpoint.new_version() as version:
            version.write("games", games)
    return checkpoint.current().read("games")

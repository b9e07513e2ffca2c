"""Shared SQL fragments for the DuckDB reference queries, which compute expected results without Spark.

Each ``*_sql`` module corresponds to the job module of the same name, and tests compare their output.
Input tables must be registered as views under their table names.
"""

from __future__ import annotations

from collections.abc import Iterable


def finite_or_null(expression: str) -> str:
    """Build SQL that casts an expression to double, replacing NaN and infinity with null."""
    return (
        f"(CASE WHEN isfinite(({expression})::DOUBLE) THEN ({expression})::DOUBLE END)"
    )


def nan_to_null(column: str) -> str:
    """Build SQL that replaces NaN with null."""
    return f"(CASE WHEN NOT isnan({column}) THEN {column} END)"


def to_sales(log_value: str) -> str:
    """Build SQL that converts a log prediction to non-negative sales, or null on overflow or non-finite input."""
    is_valid = f"isfinite({log_value}) AND {log_value} < 709.78"
    return f"(CASE WHEN {is_valid} THEN exp(greatest({log_value}, 0)) - 1 END)"


def union_all(queries: Iterable[str]) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(queries)


GAMES_CTE = """games AS (
    SELECT 1 AS is_train, * FROM games_train
    UNION ALL BY NAME
    SELECT 0 AS is_train, 0.0::DOUBLE AS global_sales, * FROM games_test
)"""

USER_SCORE = finite_or_null("""CASE WHEN user_score = 'tbd' THEN -1
            WHEN regexp_full_match(user_score, '[0-9]+([.][0-9]+)?')
            THEN try_cast(user_score AS DOUBLE) END""")

ERA = """(CASE WHEN year_of_release <= 0 THEN NULL
    WHEN year_of_release <= 1992 THEN 0 WHEN year_of_release <= 1999 THEN 1
    WHEN year_of_release <= 2004 THEN 2 WHEN year_of_release <= 2009 THEN 3
    WHEN year_of_release <= 2021 THEN 4 END)"""

REVIEWS_CTE = f"""{GAMES_CTE}, reviews AS (
    SELECT is_train, line_no, year_of_release, platform, genre, developer, rating,
           {ERA} AS fe_cat_year,
           {finite_or_null("critic_score * critic_count")} AS fe_product_critic_score_count,
           {finite_or_null(f"{USER_SCORE} * user_count")} AS fe_product_user_score_count,
           {finite_or_null("critic_score")} AS critic_score,
           {finite_or_null("critic_count")} AS critic_count,
           {USER_SCORE} AS user_score,
           {finite_or_null("user_count")} AS user_count
    FROM games
)"""

RANKED_FEATURES_CTE = """ranked AS (
    SELECT feature, min(line_no) AS first_line
    FROM (SELECT * FROM feature_ranking ORDER BY line_no LIMIT 3000)
    WHERE feature IS NOT NULL GROUP BY feature
)"""

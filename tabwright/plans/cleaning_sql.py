"""DuckDB reference queries for the row-level jobs."""

from tabwright.plans.cleaning import (
    HANDHELD_PLATFORMS,
    TITLE_KEYWORDS,
    TITLE_REPLACEMENTS,
)
from tabwright.plans.inputs_sql import ERA, GAMES_CTE, USER_SCORE, finite_or_null


def _build_clean_name_sql() -> str:
    expression = "lower(translate(coalesce(name, 'unknown'), ':()!.-', ''))"
    for old, new in TITLE_REPLACEMENTS:
        expression = f"replace({expression}, $${old}$$, $${new}$$)"
    return expression


CLEAN_NAME = _build_clean_name_sql()

_REPAIRED_CTE = f"""{GAMES_CTE}, marked AS (
    SELECT *, EXISTS (FROM title_fixes f WHERE f.name = g.name AND fix = 'blank_year') AS year_blanked
    FROM games g WHERE NOT EXISTS (FROM title_fixes f WHERE f.name = g.name AND fix = 'drop')
), repaired AS (
    SELECT * REPLACE (coalesce(name, 'unknown') AS name,
                      CASE WHEN NOT year_blanked THEN year_of_release END AS year_of_release)
    FROM marked
)"""

REPAIRED_GAMES = f"""
WITH {_REPAIRED_CTE} SELECT is_train, line_no, name, year_of_release, year_blanked FROM repaired
"""

CLEAN_TITLES = (
    f"WITH {GAMES_CTE} SELECT is_train, line_no, {CLEAN_NAME} AS clean_name FROM games"
)

SCALAR_FEATURES = f"""
WITH {GAMES_CTE}
SELECT is_train, line_no, 2020 - year_of_release::BIGINT AS fe_diff_from_now,
       coalesce(user_score = 'tbd', false)::INT AS fe_is_tbd,
       coalesce(platform IN {HANDHELD_PLATFORMS}, false)::INT AS fe_is_mobile,
       {ERA} AS fe_cat_year, {USER_SCORE} AS user_score,
       {finite_or_null("critic_score * critic_count")} AS fe_product_critic_score_count,
       {finite_or_null(f"{USER_SCORE} * user_count")} AS fe_product_user_score_count
FROM games
"""

_FLAG_EXPRS = ", ".join(
    f"contains(clean_name, '{word}')::INT AS fe_is_{word}_in_name"
    for word in TITLE_KEYWORDS
)

KEYWORD_FLAGS = f"SELECT is_train, line_no, {_FLAG_EXPRS} FROM ({CLEAN_TITLES})"

PREPARED_GAMES = f"""
WITH {_REPAIRED_CTE}
SELECT is_train, line_no, name, publisher, rating, year_of_release,
       2020 - year_of_release::BIGINT AS fe_diff_from_now, {USER_SCORE} AS user_score,
       {finite_or_null(f"{USER_SCORE} * user_count")} AS fe_product_user_score_count,
       {finite_or_null("global_sales")} AS global_sales
FROM repaired
"""

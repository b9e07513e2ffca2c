"""DuckDB reference queries for the feature selection jobs."""

from tabwright.plans.inputs_sql import (
    GAMES_CTE,
    RANKED_FEATURES_CTE,
    USER_SCORE,
    finite_or_null,
)
from tabwright.plans.selection import (
    CATEGORY_FEATURES,
    NUMERIC_INPUTS,
    RESERVED_COLUMNS,
)

TOP_RANKED_FEATURES = f"""
WITH {RANKED_FEATURES_CTE}
SELECT r.feature, (row_number() OVER (ORDER BY first_line) - 1)::INT AS feature_index,
       {finite_or_null("importance")} AS importance,
       r.feature IN {CATEGORY_FEATURES} OR regexp_matches(r.feature, '^fe_(is|cat)_') AS is_category
FROM ranked r JOIN feature_ranking ON line_no = first_line
WHERE r.feature NOT IN {RESERVED_COLUMNS}
"""

_INPUT_COLUMN_CASES = " ".join(
    f"WHEN '{column}' THEN {USER_SCORE if column == 'user_score' else finite_or_null(column)}"
    for column in NUMERIC_INPUTS
)

DESIGN_MATRIX = f"""
WITH {GAMES_CTE}, {RANKED_FEATURES_CTE}, named AS (
    SELECT *, (SELECT coalesce(list(feature ORDER BY first_line), []) FROM ranked
               WHERE feature IN {tuple(NUMERIC_INPUTS)}) AS chosen
    FROM games
)
SELECT is_train, line_no, publisher, [CASE wanted {_INPUT_COLUMN_CASES} END FOR wanted IN chosen] AS features,
       CASE WHEN is_train = 1 AND {finite_or_null("global_sales")} >= 0 THEN ln(1 + global_sales) END AS label
FROM named
"""

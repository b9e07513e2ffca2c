"""DuckDB reference queries for the encoding jobs."""

from tabwright.plans.cleaning_sql import CLEAN_NAME
from tabwright.plans.encoding import CATEGORY_COLUMNS, FREQUENCY_COLUMNS
from tabwright.plans.inputs_sql import ERA, GAMES_CTE

_FREQUENCY_EXPRS = ", ".join(
    f"""nullif(count({column}) FILTER (is_train = 1) OVER (PARTITION BY {column}), 0)
        AS fe_freq_{column}""" for column in FREQUENCY_COLUMNS
)

TRAINING_FREQUENCIES = f"""
WITH {GAMES_CTE}
SELECT is_train, line_no, {_FREQUENCY_EXPRS} FROM (SELECT * REPLACE ({CLEAN_NAME} AS name) FROM games)
"""

_ORDINAL_CODE_EXPRS = ", ".join(
    f"dense_rank() OVER (ORDER BY g.{column} NULLS LAST) AS {column}"
    for column in ("name", *CATEGORY_COLUMNS, "fe_is_tbd", "fe_cat_year")
)

ORDINAL_CODES = f"""
WITH {GAMES_CTE}
SELECT is_train, line_no, {_ORDINAL_CODE_EXPRS}
FROM (SELECT *, coalesce(user_score = 'tbd', false) AS fe_is_tbd, {ERA} AS fe_cat_year FROM games) g
"""

_LOOKUP_EXPRS = ", ".join(
    f"coalesce({column}s.code, -1) AS {column}_code, {column}s.frequency AS {column}_freq"
    for column in CATEGORY_COLUMNS
)
_DICTIONARY_JOINS = "\n".join(
    f"""LEFT JOIN (SELECT {column} AS value, row_number() OVER (ORDER BY min(line_no)) AS code,
                          nullif(count({column}), 0) AS frequency
                   FROM games_train GROUP BY 1) {column}s
        ON {column}s.value IS NOT DISTINCT FROM g.{column}"""
    for column in CATEGORY_COLUMNS
)

ENCODED_TEST_GAMES = (
    f"SELECT line_no, {_LOOKUP_EXPRS} FROM games_test g {_DICTIONARY_JOINS}"
)

"""DuckDB reference queries for the game streams' output after all input is processed."""

from tabwright.plans.encoding import FREQUENCY_COLUMNS
from tabwright.plans.inputs_sql import REVIEWS_CTE, union_all
from tabwright.plans.loading_sql import PARSED_LINES_CTE
from tabwright.plans.review_stats_sql import build_statistics_sql

RECORDS_PER_FILE = f"""
WITH {PARSED_LINES_CTE}
SELECT file_path, is_train, count(*) FILTER (accepted) AS accepted_rows,
       count(*) FILTER (NOT accepted) AS rejected_rows
FROM parsed GROUP BY ALL
"""

PLATFORM_YEAR_STATS = f"""
WITH {REVIEWS_CTE}
SELECT platform, year_of_release, count(*) AS row_count, {build_statistics_sql()}
FROM reviews WHERE is_train = 1 AND platform IS NOT NULL AND year_of_release IS NOT NULL GROUP BY ALL
"""

FREQUENCY_DICTIONARY = union_all(
    f"""SELECT '{column}' AS column_name, {column} AS category, count(*) AS frequency,
               min(line_no) AS first_line_no
        FROM games_train WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column in FREQUENCY_COLUMNS
)

_MEAN_SCORE = (
    "SELECT avg(o.critic_score) FROM games_train o WHERE isfinite(o.critic_score)"
)

ENRICHED_TEST_GAMES = f"""
SELECT line_no, ({_MEAN_SCORE} AND o.developer = g.developer) AS developer_mean,
       ({_MEAN_SCORE} AND o.platform = g.platform AND o.genre = g.genre) AS platform_genre_mean,
       ({_MEAN_SCORE} AND o.platform = g.platform
        AND o.year_of_release = g.year_of_release::BIGINT - 1) AS previous_year_mean,
       nullif((SELECT count(*) FROM games_train o WHERE o.developer = g.developer), 0) AS fe_freq_developer
FROM games_test g
"""

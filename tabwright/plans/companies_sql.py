"""DuckDB reference queries for the company jobs with exact results."""

from tabwright.plans.companies import PROFILE_ATTRIBUTES
from tabwright.plans.inputs_sql import GAMES_CTE, union_all

EMBEDDING_WIDTHS = f"WITH {GAMES_CTE} " + union_all(
    f"""SELECT '{entity_type}' AS entity_type,
               {" + ".join(f"count(DISTINCT {column})" for column in columns)} AS total_distinct,
               total_distinct // 5 AS n_components
        FROM games""" for entity_type, columns in PROFILE_ATTRIBUTES.items()
)

PUBLISHER_PLATFORM_COUNTS = f"""
WITH {GAMES_CTE}, counts AS (
    SELECT publisher, platform, count(name) AS named FROM games
    WHERE publisher IS NOT NULL AND platform IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT publisher, unnest((SELECT list(DISTINCT platform) FROM counts)) AS platform
    FROM (SELECT DISTINCT publisher FROM counts)
)
SELECT publisher, platform, 'Count_Platform_' || platform AS column_name, coalesce(named, 0) AS game_count
FROM cells LEFT JOIN counts USING (publisher, platform)
"""

COMPANY_PROFILES = f"WITH {GAMES_CTE} " + union_all(
    f"""SELECT '{entity_type}' AS entity_type, {entity_type} AS entity, '{column}' AS attribute,
               {column}::VARCHAR AS attribute_value, count(*) AS game_count
        FROM games
        WHERE {column} IS NOT NULL AND {entity_type} IN (SELECT {entity_type} FROM games WHERE year_of_release IS NOT NULL)
        GROUP BY {entity_type}, {column}"""
    for entity_type, columns in PROFILE_ATTRIBUTES.items()
    for column in columns
)

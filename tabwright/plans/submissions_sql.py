"""DuckDB reference queries for the jobs that process prediction files."""

from tabwright.plans.inputs_sql import finite_or_null, to_sales

_FILES_CTE = f"""files AS (
    SELECT file_path, regexp_full_match(file_path, 'ensemble/[^/]*[.]csv') AS is_member,
           row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1 AS id,
           {finite_or_null("global_sales")} AS value
    FROM submission_rows
), members AS (SELECT DISTINCT file_path FROM files WHERE is_member)"""

_TEST_GAMES_CTE = "test_games AS (SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS id FROM games_test)"

MEAN_BLEND = f"""
WITH {_FILES_CTE}
SELECT id, CASE WHEN count(value) = (SELECT count(*) FROM members) THEN avg(value) END AS global_sales,
       (SELECT count(*) FROM members)::INT AS members
FROM files WHERE is_member GROUP BY id HAVING min(file_path) = (SELECT min(file_path) FROM members)
"""

WEIGHTED_BLEND = f"""
WITH {_FILES_CTE}
SELECT id, CASE WHEN count(value * {finite_or_null("weight")}) = (SELECT count(*) FROM blend_weights)
                THEN sum(value * weight) END AS global_sales
FROM files JOIN blend_weights USING (file_path)
GROUP BY id HAVING min(member_no) = (SELECT min(member_no) FROM blend_weights)
"""

FILE_CHECKS = f"""
WITH {_FILES_CTE}
SELECT file_path, is_member, count(*) AS row_count, (SELECT count(*) FROM games_test) AS expected_rows,
       count(*) - count(value) AS missing_rows, count(*) FILTER (value < 0) AS negative_rows,
       min(id) FILTER (value IS NULL OR value < 0) AS first_bad_id,
       count(*) = (SELECT count(*) FROM games_test) AND first_bad_id IS NULL AS is_valid
FROM files GROUP BY file_path, is_member
"""

PREDICTIONS_BY_GAME = f"""
WITH {_FILES_CTE}, {_TEST_GAMES_CTE}
SELECT file_path, line_no, id, name, platform, CASE WHEN value < 0 THEN 0 ELSE value END AS prediction
FROM (SELECT *, unnest((SELECT list(file_path) FROM members)) AS file_path FROM test_games)
LEFT JOIN files USING (file_path, id)
"""

FOLD_AVERAGES = f"""
WITH {_TEST_GAMES_CTE}
SELECT line_no, id, count(output)::INT AS models_present,
       CASE WHEN count(output) = (SELECT count(DISTINCT fold) FROM fold_outputs)
            THEN {to_sales("avg(output)")} END AS global_sales
FROM test_games
LEFT JOIN (SELECT DISTINCT line_no, fold, {finite_or_null("log_prediction")} AS output FROM fold_outputs)
USING (line_no) GROUP BY line_no, id
"""

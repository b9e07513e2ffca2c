"""DuckDB reference queries for the evaluation jobs with exact results."""

from tabwright.plans.evaluation import FEATURE_FAMILIES, SEGMENT_COLUMNS
from tabwright.plans.inputs_sql import finite_or_null, to_sales, union_all

_HELD_OUT_CTE = f"""held_out AS (
    SELECT *, {to_sales("log_prediction")} AS prediction,
           CASE WHEN {finite_or_null("global_sales")} >= 0 THEN ln(1 + global_sales) END AS label,
           CASE WHEN isfinite(log_prediction) THEN greatest(log_prediction, 0) - label END AS miss
    FROM (SELECT DISTINCT * FROM holdout_outputs)
    LEFT JOIN (SELECT *, true AS known FROM games_train) USING (line_no)
)"""

CV_SCORES = f"""
WITH {_HELD_OUT_CTE}
SELECT run_name, fold, count(miss) AS scored_rows, count(*) - count(miss) AS rejected_rows,
       sqrt(avg(miss * miss)) AS rmsle
FROM held_out GROUP BY run_name, ROLLUP (fold)
"""

SEGMENT_ERRORS = f"WITH {_HELD_OUT_CTE} " + union_all(
    f"""SELECT run_name, '{column}' AS segment_column, {column} AS segment_value,
               count(*) AS scored_rows, sqrt(avg(miss * miss)) AS rmsle, avg(miss) AS bias
        FROM held_out WHERE miss IS NOT NULL GROUP BY run_name, {column}"""
    for column in SEGMENT_COLUMNS
)

HELD_OUT_FILES = f"""
WITH {_HELD_OUT_CTE}
SELECT run_name, line_no, row_number() OVER (PARTITION BY run_name ORDER BY line_no) - 1 AS file_row,
       prediction AS global_sales,
       'oof_score_'
       || coalesce(printf('%.4f', sqrt(avg(miss * miss) OVER (PARTITION BY run_name))), 'nan')
       || '.csv' AS file_name
FROM held_out WHERE known
"""

RUN_PAIR_SCORES = f"""
WITH {_HELD_OUT_CTE}, scored AS (FROM held_out WHERE label IS NOT NULL AND prediction IS NOT NULL)
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS shared_rows,
       sqrt(avg(a.miss * a.miss)) AS rmsle_a, sqrt(avg(b.miss * b.miss)) AS rmsle_b,
       sqrt(avg(pow(ln(1 + a.prediction / 2 + b.prediction / 2) - a.label, 2))) AS rmsle_blend
FROM scored a JOIN scored b ON a.line_no = b.line_no AND a.run_name < b.run_name GROUP BY ALL
"""

EARLY_STOPPING_ROUNDS = """
WITH walked AS (
    SELECT run_id, fold, iteration,
           min({'loss': eval_rmse, 'round': iteration})
               OVER (PARTITION BY run_id, fold ORDER BY iteration) AS best
    FROM eval_log WHERE isfinite(eval_rmse)
)
SELECT run_id, fold, best.round AS best_iteration, best.loss AS best_eval_rmse,
       iteration AS stop_iteration, iteration::BIGINT - best.round >= 500 AS stopped_early
FROM walked
QUALIFY 1 = row_number() OVER (PARTITION BY run_id, fold
    ORDER BY CASE WHEN stopped_early THEN iteration END NULLS LAST, iteration DESC)
"""

IMPORTANCE_RANKING = """
SELECT run_id, feature, coalesce(sum(splits), 0) / models AS importance,
       row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature)::INT AS importance_rank
FROM (SELECT DISTINCT * FROM split_counts)
JOIN (SELECT run_id, count(DISTINCT fold) AS models FROM split_counts GROUP BY run_id) USING (run_id)
GROUP BY run_id, feature, models
"""

_FAMILY_CASES = " ".join(
    f"WHEN regexp_matches(feature, '{pattern}') THEN '{family}'"
    for family, pattern in FEATURE_FAMILIES.items()
)

FAMILY_IMPORTANCE = f"""
SELECT *, importance / nullif(sum(importance) OVER (PARTITION BY run_id), 0) AS share
FROM (SELECT run_id, CASE {_FAMILY_CASES} ELSE 'own_column' END AS family, count(*) AS features,
             sum(importance) AS importance
      FROM ({IMPORTANCE_RANKING}) GROUP BY ALL)
"""

"""DuckDB reference queries for the prediction and training metric streams after all input is processed."""

from tabwright.plans.inputs_sql import finite_or_null, to_sales

COMPLETE_FOLD_AVERAGES = f"""
SELECT line_no, avg(log_prediction) AS mean_log_prediction,
       {to_sales("avg(log_prediction)")} AS global_sales
FROM (SELECT DISTINCT * FROM fold_outputs WHERE fold BETWEEN 1 AND 5 AND isfinite(log_prediction))
GROUP BY line_no HAVING count(*) = 5
"""

TRAINING_WINDOWS = f"""
SELECT run_id, fold, time_bucket(INTERVAL 10 MINUTE, logged_at) AS window_start,
       count(DISTINCT iteration) AS rounds, max(iteration) AS last_iteration,
       last({finite_or_null("eval_rmse")} ORDER BY iteration) AS last_eval_rmse,
       min({finite_or_null("eval_rmse")}) AS best_eval_rmse
FROM eval_log GROUP BY ALL
"""

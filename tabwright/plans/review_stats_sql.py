"""DuckDB reference queries for the review statistics jobs."""

from __future__ import annotations

from collections.abc import Sequence

from tabwright.operators.group_stats import statistic_columns
from tabwright.operators.key_sets import subsets
from tabwright.plans.inputs_sql import RANKED_FEATURES_CTE, REVIEWS_CTE, union_all
from tabwright.plans.review_stats import CATEGORY_KEYS, MEASURES, SINGLE_KEYS, YEAR_LAGS

_AGGREGATES = {
    "mean": "avg({})",
    "sum": "sum({})",
    "std": "stddev_samp({})",
    "max": "max({})",
    "min": "min({})",
    "nunique": "count(DISTINCT {})",
}
_STATISTIC_COLUMNS = ", ".join(statistic_columns(MEASURES))


def build_statistics_sql(measures: Sequence[str] = MEASURES, prefix: str = "") -> str:
    """Build a SELECT list that computes every statistic for each measure."""
    return ", ".join(
        f"{aggregate.format(measure)} AS {prefix}{measure}_{name}"
        for measure in measures
        for name, aggregate in _AGGREGATES.items()
    )


def _build_group_stats_join(keys: Sequence[str]) -> str:
    keys_sql = ", ".join(keys)
    return f"LEFT JOIN (SELECT {keys_sql}, {build_statistics_sql()} FROM reviews GROUP BY ALL) USING ({keys_sql})"


_SINGLE_KEY_JOINS = "\n".join(
    f"""LEFT JOIN (SELECT {key}, {build_statistics_sql([measure], f"fe_group_{key}_")} FROM reviews
                   {"WHERE user_score > 0" if measure == "user_score" else ""} GROUP BY ALL) USING ({key})"""
    for key in SINGLE_KEYS
    for measure in MEASURES
)

SINGLE_KEY_STATS = f"""
WITH {REVIEWS_CTE} SELECT is_train, line_no, COLUMNS('^fe_group_') FROM reviews {_SINGLE_KEY_JOINS}
"""

KEY_PAIR_STATS = f"WITH {REVIEWS_CTE} " + union_all(
    f"SELECT is_train, line_no, '{','.join(keys)}' AS key_set, {_STATISTIC_COLUMNS} FROM reviews {_build_group_stats_join(keys)}"
    for keys in subsets(SINGLE_KEYS, [2])
)

TRIPLE_AND_QUAD_STATS = f"WITH {REVIEWS_CTE} " + union_all(
    f"""SELECT '{",".join(keys)}' AS key_set,
               {", ".join(key if key in keys else f"NULL AS {key}" for key in SINGLE_KEYS)},
               count(*) AS row_count, {build_statistics_sql()}
        FROM reviews WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
        GROUP BY {", ".join(keys)}""" for keys in subsets(SINGLE_KEYS, [3, 4])
)

LAGGED_YEARLY_STATS = f"WITH {REVIEWS_CTE} " + union_all(
    f"""SELECT is_train, line_no, '{key}' AS key_name, lag_years, {_STATISTIC_COLUMNS}
        FROM (SELECT *, unnest({list(YEAR_LAGS)}) AS lag_years FROM reviews) g
        LEFT JOIN (SELECT {key}, year_of_release, {build_statistics_sql()} FROM reviews GROUP BY ALL) s
        ON g.{key} = s.{key} AND g.year_of_release::BIGINT - lag_years = s.year_of_release"""
    for key in SINGLE_KEYS
)

_MULTI_KEY_VALUES = union_all(
    f"""SELECT is_train, line_no,
               unnest({["_".join(["fe_group", *keys, name]) for name in statistic_columns(MEASURES)]})
                   AS feature,
               unnest([{_STATISTIC_COLUMNS}]::DOUBLE[]) AS value
        FROM reviews {_build_group_stats_join(keys)}"""
    for keys in subsets(SINGLE_KEYS, [2, 3, 4])
)

RANKED_GROUP_FEATURES = f"""
WITH {REVIEWS_CTE}, {RANKED_FEATURES_CTE}, vectors AS (
    SELECT is_train, line_no, list(value ORDER BY first_line) AS features
    FROM ({_MULTI_KEY_VALUES}) JOIN ranked USING (feature) GROUP BY ALL
)
SELECT is_train, line_no, coalesce(features, []) AS features
FROM reviews LEFT JOIN vectors USING (is_train, line_no)
"""

PLATFORM_CONTEXT = f"""
WITH {REVIEWS_CTE}
SELECT is_train, line_no,
       (SELECT avg(critic_score) FROM reviews o WHERE o.platform = g.platform) AS platform_mean,
       (SELECT avg(critic_score) FROM reviews o WHERE o.platform = g.platform
        AND o.year_of_release = g.year_of_release::BIGINT - 1) AS previous_year_mean,
       nullif((SELECT count(*) FROM games_train o WHERE o.developer = g.developer), 0) AS fe_freq_developer
FROM reviews g
"""

REFRESHED_YEARLY_STATS = f"WITH {REVIEWS_CTE} " + union_all(
    f"""SELECT '{key}' AS key_name, {key} AS key_value, year_of_release,
               CASE WHEN max(is_train) = 0 THEN 'inserted' WHEN min(is_train) = 0 THEN 'updated'
                    ELSE 'unchanged' END AS status,
               count(*) AS row_count, {build_statistics_sql()}
        FROM reviews WHERE {key} IS NOT NULL AND year_of_release IS NOT NULL
        GROUP BY {key}, year_of_release""" for key in CATEGORY_KEYS
)

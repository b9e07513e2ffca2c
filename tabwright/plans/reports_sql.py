"""DuckDB reference queries for the report jobs with exact results."""

from itertools import combinations, permutations

from tabwright.operators.profiling import QUANTILES
from tabwright.plans.encoding import CATEGORY_COLUMNS
from tabwright.plans.inputs import GAME_FIELDS, SALES_COLUMNS
from tabwright.plans.inputs_sql import GAMES_CTE, finite_or_null, nan_to_null, union_all
from tabwright.plans.reports import SHARED_NUMERIC_COLUMNS

_TEXT_COLUMNS = [name for name, dtype in GAME_FIELDS.items() if dtype == "string"]
_SPLITS = (
    (1, "games_train", [*SHARED_NUMERIC_COLUMNS, *SALES_COLUMNS]),
    (0, "games_test", SHARED_NUMERIC_COLUMNS),
)


def _build_column_comparison_sql(column: str) -> str:
    value = column if column in _TEXT_COLUMNS else finite_or_null(column)
    test_metrics = {
        "test_rows": "count(*) FROM games_test",
        "test_missing": f"count(*) - count({value}) FROM games_test",
        "test_distinct": f"count(DISTINCT {value}) FROM games_test",
        "shared_distinct": f"""count(DISTINCT {value}) FROM games_test
                               WHERE {value} IN (SELECT {value} FROM games_train)""",
    }
    test_subqueries = ", ".join(
        f"(SELECT {'NULL::BIGINT' if column in SALES_COLUMNS else metric_sql}) AS {name}"
        for name, metric_sql in test_metrics.items()
    )
    return f"""SELECT '{column}' AS column_name, '{"text" if column in _TEXT_COLUMNS else "numeric"}' AS kind,
        count(*) AS train_rows, count(*) - count({value}) AS train_missing,
        count(DISTINCT {value}) AS train_distinct, {test_subqueries} FROM games_train"""


COLUMN_COMPARISON = union_all(map(_build_column_comparison_sql, GAME_FIELDS))

_QUANTILE_EXPRS = ", ".join(
    f"quantile_cont(x, {probability}) AS {name}"
    for name, probability in QUANTILES.items()
)

NUMERIC_SUMMARIES = union_all(
    f"""SELECT {is_train} AS is_train, '{column}' AS column_name, count(x) AS value_count,
               count(*) FILTER (x = 0) AS zero_count, min(x) AS min_value, max(x) AS max_value,
               avg(x) AS mean, stddev_samp(x) AS std, {_QUANTILE_EXPRS},
               CASE WHEN min(x) < max(x) THEN skewness(centred) END AS skewness,
               CASE WHEN min(x) < max(x) THEN kurtosis(centred) END AS kurtosis
        FROM (SELECT {finite_or_null(column)} AS x, x - avg(x) OVER () AS centred FROM {table})"""
    for is_train, table, columns in _SPLITS
    for column in columns
)

EXTREME_VALUES = union_all(
    f"""SELECT {is_train} AS is_train, '{column}' AS column_name, '{kind}' AS kind,
               row_number() OVER (ORDER BY {order_by})::INT AS value_rank, x AS value, count(*) AS row_count
        FROM (SELECT {finite_or_null(column)} AS x FROM {table}) WHERE x IS NOT NULL
        GROUP BY x QUALIFY value_rank <= 5"""
    for is_train, table, columns in _SPLITS
    for column in columns
    for kind, order_by in {
        "smallest": "x",
        "largest": "x DESC",
        "commonest": "count(*) DESC, x",
    }.items()
)


def _build_category_counts_cte(columns: list[str]) -> str:
    counts_sql = union_all(
        f"""SELECT '{column}' AS column_name, {column} AS category,
                   count(*) FILTER (is_train = 1) AS train_count, count(*) FILTER (is_train = 0) AS test_count
            FROM games WHERE {column} IS NOT NULL GROUP BY {column}"""
        for column in columns
    )
    return f"{GAMES_CTE}, counts AS ({counts_sql})"


_SHARE_EXPRS = ", ".join(
    f"{split}_count / nullif(sum({split}_count) OVER (PARTITION BY column_name), 0) AS {split}_share"
    for split in ("train", "test")
)

TOP_CATEGORIES = f"""
WITH {_build_category_counts_cte(_TEXT_COLUMNS)}, ranked AS (
    SELECT *, least(11, row_number() OVER (PARTITION BY column_name
                  ORDER BY train_count DESC, test_count DESC, category))::INT AS value_rank
    FROM counts
), merged AS (
    SELECT column_name, value_rank, min(category) FILTER (value_rank <= 10) AS category,
           sum(train_count)::BIGINT AS train_count, sum(test_count)::BIGINT AS test_count
    FROM ranked GROUP BY column_name, value_rank
)
SELECT *, {_SHARE_EXPRS} FROM merged
"""

CATEGORY_DRIFT = f"""
WITH {_build_category_counts_cte(["name", *CATEGORY_COLUMNS])}
SELECT column_name, count(*) FILTER (test_count = 0) AS train_only_values,
       count(*) FILTER (train_count = 0) AS test_only_values,
       sum(test_share * (train_count = 0)::INT) AS unseen_row_share,
       sum(abs(train_share - test_share)) / 2 AS total_variation
FROM (SELECT unnest({["name", *CATEGORY_COLUMNS]}) AS column_name)
LEFT JOIN (SELECT *, {_SHARE_EXPRS} FROM counts) USING (column_name) GROUP BY column_name
"""

_BIN_EXPR = """(CASE WHEN x IS NULL THEN NULL WHEN low = high THEN 0
                ELSE least(9, floor(10 * (x - low) / (high - low))) END)::INT"""


def _build_range_sql(column: str, table: str) -> str:
    return f"""SELECT *, '{column}' AS column_name, {finite_or_null(column)} AS x,
                      min(x) OVER () AS low, max(x) OVER () AS high FROM {table}"""


SHARED_HISTOGRAMS = f"""
WITH {GAMES_CTE}, binned AS (
    SELECT column_name, low, high, is_train, {_BIN_EXPR} AS bin
    FROM ({union_all(_build_range_sql(column, "games") for column in SHARED_NUMERIC_COLUMNS)}) WHERE x IS NOT NULL
), counts AS (
    SELECT column_name, bin, low + bin * (high - low) / 10 AS bin_low,
           low + (bin + 1) * (high - low) / 10 AS bin_high,
           count(*) FILTER (is_train = 1) AS train_count, count(*) FILTER (is_train = 0) AS test_count
    FROM (SELECT *, unnest(range(10))::INT AS bin FROM (SELECT DISTINCT column_name, low, high FROM binned))
    LEFT JOIN binned USING (column_name, low, high, bin) GROUP BY ALL
)
SELECT *, {_SHARE_EXPRS} FROM counts
"""

_BUCKETS = union_all(
    [
        *(
            f"SELECT '{column}' AS column_name, {column} AS bucket, global_sales FROM labelled"
            for column in CATEGORY_COLUMNS
        ),
        *(
            f"SELECT column_name, {_BIN_EXPR}::VARCHAR, global_sales FROM ({_build_range_sql(column, 'labelled')})"
            for column in SHARED_NUMERIC_COLUMNS
        ),
    ]
)

MEAN_SALES_BY_BUCKET = f"""
WITH labelled AS (SELECT * FROM games_train WHERE isfinite(global_sales))
SELECT column_name, bucket, count(*) AS row_count, avg(global_sales) AS mean_sales
FROM ({_BUCKETS}) GROUP BY ALL
"""

_RECORD_EXPRS = ", ".join(
    nan_to_null(name) if dtype == "double" else name
    for name, dtype in GAME_FIELDS.items()
)

DUPLICATE_RECORDS = f"""
WITH {GAMES_CTE}
SELECT is_train, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS copies,
       name, platform
FROM games GROUP BY is_train, {_RECORD_EXPRS} HAVING copies > 1
"""

NUMERIC_CORRELATIONS = union_all(
    f"""SELECT {is_train} AS is_train, '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM {table} WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
    for is_train, table, columns in _SPLITS
    for a, b in combinations(sorted(columns), 2)
)

UNCERTAINTY_COEFFICIENTS = f"WITH {GAMES_CTE} " + union_all(
    f"""SELECT is_train, '{explained_column}' AS explained_column, '{given_column}' AS given_column,
               avg(ln(total / own)) AS entropy,
               CASE WHEN bool_and(own = total) THEN 1
                    ELSE 1 - avg(ln(given / joint)) / avg(ln(total / own)) END AS uncertainty
        FROM (SELECT is_train, count(*) OVER (PARTITION BY is_train) AS total,
                     count(*) OVER (PARTITION BY is_train, {explained_column}) AS own,
                     count(*) OVER (PARTITION BY is_train, {given_column}) AS given,
                     count(*) OVER (PARTITION BY is_train, {explained_column}, {given_column}) AS joint FROM games)
        GROUP BY is_train"""
    for explained_column, given_column in permutations(CATEGORY_COLUMNS, 2)
)

CORRELATION_RATIOS = union_all(
    f"""SELECT {is_train} AS is_train, '{cat_column}' AS category_column, '{num_column}' AS numeric_column,
               count(*) AS row_count, count(DISTINCT [{cat_column}]) AS categories,
               CASE WHEN min(x) = max(x) THEN 0 ELSE sqrt(var_pop(own_mean) / var_pop(x)) END
               AS correlation_ratio
        FROM (SELECT {cat_column}, {num_column}::DOUBLE AS x, avg(x) OVER (PARTITION BY {cat_column}) AS own_mean
              FROM {table} WHERE isfinite({num_column}::DOUBLE))"""
    for is_train, table, numeric_columns in _SPLITS
    for cat_column in CATEGORY_COLUMNS
    for num_column in numeric_columns
)

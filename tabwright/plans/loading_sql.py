"""DuckDB reference queries for the loading jobs."""

from tabwright.plans.inputs import GAME_FIELDS, SALES_COLUMNS
from tabwright.plans.inputs_sql import GAMES_CTE, finite_or_null, nan_to_null, union_all

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _build_typed_records_sql(is_train: int, columns: list[str]) -> str:
    checks = [f"well_quoted AND len(fields) = {len(columns)}"]
    select_exprs = []
    for position, column in enumerate(columns, start=1):
        field = f"fields[{position}]"
        dtype = GAME_FIELDS[column]
        select_exprs.append(f"try_cast({field} AS {dtype}) AS {column}")
        if dtype != "string":
            fraction_pattern = "0" if dtype == "int" else "[0-9]"
            format_check = (
                f"regexp_full_match({field}, '-?[0-9]+([.]{fraction_pattern}+)?')"
            )
            checks.append(
                f"({field} IS NULL OR {format_check} AND try_cast({field} AS {dtype}) IS NOT NULL)"
            )
    return f"""SELECT is_train, id, file_path, {" AND ".join(checks)} AS accepted, {", ".join(select_exprs)}
        FROM records WHERE is_train = {is_train}"""


PARSED_LINES_CTE = f"""lines AS (
    SELECT *, CASE WHEN ends_with(file_path, '/train.csv') THEN 1
                   WHEN ends_with(file_path, '/test.csv') THEN 0 END AS is_train
    FROM game_csv_lines WHERE line_text <> '' AND NOT starts_with(line_text, 'Name,Platform,')
), records AS (
    SELECT is_train, file_path,
           row_number() OVER (PARTITION BY is_train ORDER BY file_path, line_no) - 1 AS id,
           regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') AS well_quoted,
           [CASE WHEN text NOT IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan') THEN text END
            FOR text IN [CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END
                         FOR raw IN regexp_extract_all(',' || line_text, ',{_CSV_FIELD_PATTERN}', 1)]] AS fields
    FROM lines WHERE is_train IS NOT NULL
), parsed AS (
    {_build_typed_records_sql(1, list(GAME_FIELDS))}
    UNION ALL BY NAME
    SELECT *, 0.0::DOUBLE AS global_sales
    FROM ({_build_typed_records_sql(0, [name for name in GAME_FIELDS if name not in SALES_COLUMNS])})
)"""

ACCEPTED_GAMES = f"""
WITH {PARSED_LINES_CTE} SELECT is_train, id, {", ".join(GAME_FIELDS)} FROM parsed WHERE accepted
"""

_FIELDS_WITHOUT_NAN = ", ".join(
    f"{nan_to_null(name)} AS {name}" if dtype == "double" else name
    for name, dtype in GAME_FIELDS.items()
)

COMBINED_SPLITS = f"""
WITH {GAMES_CTE}
SELECT is_train, row_number() OVER (PARTITION BY is_train ORDER BY line_no) - 1 AS id, line_no,
       {_FIELDS_WITHOUT_NAN}
FROM games
"""

_COLUMN_RANGES = union_all(
    f"""SELECT '{name}' AS column_name, '{dtype}' AS own_type,
               min({finite_or_null(name)}) AS min_value, max({finite_or_null(name)}) AS max_value
        FROM games {"WHERE is_train = 1" if name in SALES_COLUMNS else ""}"""
    for name, dtype in {"is_train": "int", "line_no": "bigint", **GAME_FIELDS}.items()
    if dtype != "string"
)

DOWNCAST_TYPES = f"""
WITH {GAMES_CTE}
SELECT column_name, min_value, max_value,
       CASE WHEN own_type = 'double' THEN 'float'
            WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
            WHEN min_value IS NOT NULL THEN 'bigint' ELSE own_type END AS narrow_type,
       CASE WHEN own_type = 'double'
            THEN coalesce(min_value > -65504 AND max_value < 65504, false) END AS fits_half
FROM ({_COLUMN_RANGES})
"""

"""DuckDB reference queries for the CSV jobs."""

from skyclass.jobs.weather_sql import (
    HAS_FEATURES,
    MEASUREMENTS,
    MONTH,
    render_each,
    sigma_filter_ctes,
)

_HEADER = "'date,precip,temp_max,temp_min,wind,weather'"
_DECIMAL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_INTEGER = "' *[+-]?[0-9]+ *'"

_LINES = """
lines AS (
    SELECT *, list_transform(
        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
    FROM csv_lines
)"""


def _parse_date(expr: str) -> str:
    is_iso_date = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso_date} THEN try_cast({expr} AS DATE) END"


def _is_number(expr: str) -> str:
    return f"(regexp_full_match({expr}, {_DECIMAL}) OR {expr} = 'NaN')"


def _parse_measurement(expr: str) -> str:
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN {_is_number(expr)} AND NOT isinf({value}) THEN {value} END"


_COLUMNS = ("obs_date", *MEASUREMENTS, "weather")
_BAD_FIELDS = " + ".join(
    f"(fields[{i}] <> '' AND {name} IS NULL)::INT" for i, name in enumerate(_COLUMNS, 1)
)

TYPED_LINES = f"""{_LINES},
typed AS (
    SELECT line_id, file_name, raw_line, {_parse_date("fields[1]")} AS obs_date,
           {", ".join(f"{_parse_measurement(f'fields[{i}]')} AS {name}" for i, name in enumerate(MEASUREMENTS, 2))},
           nullif(fields[6], '') AS weather, {_BAD_FIELDS} AS n_bad
    FROM lines WHERE len(fields) = 6
)"""

_ACCEPTED = f"""{TYPED_LINES},
accepted AS (
    SELECT * EXCLUDE (raw_line) FROM typed
    WHERE raw_line <> {_HEADER}
      AND file_name IN (SELECT file_name FROM csv_lines WHERE line_no = 1 AND raw_line = {_HEADER})
)"""

TYPED_ROWS = f"WITH {_ACCEPTED} FROM accepted"

CLEAN_TABLE = f"""
WITH {_ACCEPTED},
complete AS (
    SELECT DISTINCT month, {render_each("{} + 0 AS {}", MEASUREMENTS)}, weather
    FROM (SELECT *, {MONTH} FROM accepted) WHERE weather IS NOT NULL AND {HAS_FEATURES}
),{sigma_filter_ctes()}
FROM survivors
"""

INFERRED_TYPES = f"""
WITH {_LINES},
headers AS (
    SELECT file_name, raw_line AS header, len(fields) AS width,
           generate_subscripts(fields, 1)::INT AS col_no, unnest(fields) AS column_name
    FROM lines WHERE line_no = 1 AND raw_line <> ''
),
cells AS (
    SELECT file_name, col_no, column_name, nullif(fields[col_no], '') AS value
    FROM headers JOIN lines USING (file_name) WHERE line_no > 1 AND raw_line <> header AND len(fields) = width
    UNION ALL
    SELECT file_name, col_no, column_name, NULL FROM headers
)
SELECT file_name, col_no, column_name, count(value) AS n_values,
       CASE WHEN n_values = 0 THEN 'string'
            WHEN count_if(regexp_full_match(value, {_INTEGER}) AND try_cast(value AS INT) IS NOT NULL) = n_values
                THEN 'int'
            WHEN count_if(regexp_full_match(value, {_INTEGER}) AND try_cast(value AS BIGINT) IS NOT NULL) = n_values
                THEN 'bigint'
            WHEN count_if({_is_number("value")}) = n_values THEN 'double'
            WHEN count({_parse_date("value")}) = n_values THEN 'date'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY file_name, col_no, column_name
"""

FILE_LAYOUTS = f"""
WITH {_LINES},
headers AS (
    SELECT file_name, arg_min(raw_line, line_no) AS header, arg_min(fields, line_no) AS names FROM lines GROUP BY 1
),
judged AS (
    SELECT file_name, names, raw_line NOT IN ('', header) AS is_data, len(fields) = len(names) AS fits,
           len(list_filter(
               fields, lambda f, i: names[i] NOT IN ('date', 'weather') AND f <> '' AND NOT {_is_number("f")}
           )) > 0 AS has_text
    FROM lines JOIN headers USING (file_name)
)
SELECT file_name, len(names)::INT AS n_columns, 'date' IN names AS has_date, names[-1] = 'weather' AS class_last,
       count_if(is_data)::BIGINT AS n_data, count_if(is_data AND NOT fits)::BIGINT AS n_ragged,
       count_if(is_data AND fits AND has_text)::BIGINT AS n_non_numeric,
       has_date AND class_last AND n_non_numeric = 0 AS usable
FROM judged GROUP BY file_name, names
"""

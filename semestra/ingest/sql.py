"""DuckDB reference queries that compute each ingestion job's expected output from its inputs."""

from semestra.plans.sql import DECIMAL_REGEX, GRADE, try_cast_number
from semestra.sources.schemas import LOG_EXPORT_SCHEMA, RUNNING_MEAN_COLUMNS, TEXT

_FIELD_PATTERN = r"""("(?:[^"]|"")*"|[^",\r\n]*)"""
_COLUMN_TYPES = {
    field.name: field.dataType.simpleString() for field in LOG_EXPORT_SCHEMA
}
_TEXT_COLUMNS = [field.name for field in LOG_EXPORT_SCHEMA if field.dataType == TEXT]


def build_parsed_lines_ctes(lines_table: str) -> str:
    """Build a chain of CTEs ending in ``parsed``, which has each line's status and typed values."""
    field_columns = ", ".join(
        f"fields[{index}] AS {name}"
        for index, name in enumerate(_COLUMN_TYPES, start=1)
    )
    has_bad_integer = " OR ".join(
        f"""{name} IS NOT NULL AND (NOT regexp_full_match({name}, ' *[+-]?[0-9]+ *')
            OR TRY_CAST({name} AS {data_type}) IS NULL)"""
        for name, data_type in _COLUMN_TYPES.items()
        if name not in _TEXT_COLUMNS
    )
    exceeds_max_length = " OR ".join(f"length({name}) > 255" for name in _TEXT_COLUMNS)
    typed_columns = ", ".join(
        f"CASE WHEN status = 'loaded' THEN CAST({name} AS {data_type}) END AS {name}"
        for name, data_type in _COLUMN_TYPES.items()
    )
    return f"""
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
    ) AS fields
    FROM {lines_table}
),
named AS (SELECT file_name, line_no, line_text, {field_columns} FROM split),
checked AS (
    SELECT *, CASE WHEN NOT regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{21}}')
                   THEN 'malformed'
                   WHEN {has_bad_integer} THEN 'bad_integer'
                   WHEN {exceeds_max_length} THEN 'too_long' ELSE 'loaded' END AS status
    FROM named
),
parsed AS (SELECT file_name, line_no, line_text, status, {typed_columns} FROM checked)"""


INIT_PORTAL_DATABASE = """
SELECT coalesce(depart, id) AS depart, name AS department_name, count(loaded_at) AS log_rows,
       coalesce(sum(s_all), 0)::BIGINT AS events,
       count(loaded_at) FILTER (namer_level IS NULL) AS null_grades,
       count(*) FILTER (namer_level = '') AS empty_grades,
       count(*) FILTER (s_all_avg LIKE '%,%') AS comma_means
FROM user_logs FULL JOIN departments ON depart = id GROUP BY 1, 2
"""

LOAD_USER_LOGS = f"""
WITH {build_parsed_lines_ctes("log_csv_lines")}
SELECT * EXCLUDE (line_text) FROM parsed WHERE line_no <> 1
"""

LOAD_LOG_FILES_STRICT = f"""
WITH {build_parsed_lines_ctes("log_csv_lines")},
files AS (
    SELECT file_name, count(*) FILTER (line_no <> 1) AS data_lines,
           count(*) FILTER (line_no <> 1 AND status <> 'loaded') AS bad_lines,
           min(line_no) FILTER (line_no <> 1 AND status <> 'loaded') AS first_bad_line,
           coalesce(sum(s_all) FILTER (line_no <> 1), 0)::BIGINT AS events
    FROM parsed GROUP BY file_name
)
SELECT file_name, bad_lines = 0 AS accepted, data_lines, bad_lines, first_bad_line,
       if(accepted, data_lines, 0) AS rows_loaded, if(accepted, events, 0) AS events_loaded
FROM files
"""

_NUMERIC_CASTS = {
    name: try_cast_number(name, DECIMAL_REGEX, "FLOAT") for name in RUNNING_MEAN_COLUMNS
}
_NUMERIC_CASTS["namer_level"] = GRADE

CLEAN_USER_LOGS = f"""
SELECT * REPLACE (
           {", ".join(f"{cast_expr} AS {name}" for name, cast_expr in _NUMERIC_CASTS.items())},
           left(date_vatt, 255) AS date_vatt
       ),
       round({try_cast_number("s_q_attempt_viewed_avg", DECIMAL_REGEX, "DECIMAL(27, 18)")})::INTEGER
           AS s_q_attempt_viewed_avg_int
FROM user_logs
"""

REJECTED_LOG_VALUES = " UNION ALL ".join(
    f"""
SELECT userid, courseid, num_week, loaded_at, '{name}' AS column_name, {name} AS value
FROM user_logs WHERE {name} IS NOT NULL AND {cast_expr} IS NULL"""
    for name, cast_expr in _NUMERIC_CASTS.items()
)

LOG_MERGE_CORRECTIONS = """
SELECT userid, courseid, num_week, s_all, namer_level, loaded_at FROM user_logs
WHERE userid IS NOT NULL AND courseid IS NOT NULL AND num_week IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userid, courseid, num_week
    ORDER BY loaded_at DESC, s_all DESC NULLS LAST, namer_level DESC NULLS LAST
) = 1
"""

"""DuckDB reference queries that define the expected results of the data quality checks."""

from semestra.plans.sql import (
    DECIMAL_REGEX,
    ENROLLED_CTE,
    LOGS_CTE,
    INTEGER_REGEX,
    try_cast_number,
)
from semestra.sources.schemas import RUNNING_MEAN_COLUMNS, TABLE_SCHEMAS

_NUMERIC_PATTERNS = dict.fromkeys(RUNNING_MEAN_COLUMNS, DECIMAL_REGEX) | {
    "namer_level": INTEGER_REGEX
}

CAST_READINESS = " UNION ALL ".join(f"""(
    WITH tested AS (
        SELECT {name} AS value, regexp_full_match(trim({name}, ' '), {pattern}) AS converts
        FROM user_logs
    )
    SELECT '{name}' AS column_name, count(*) - count(value) AS null_values,
           count(*) FILTER (converts) AS convertible, count(*) FILTER (NOT converts) AS failing,
           count(*) FILTER (value LIKE '%,%') AS with_comma,
           (SELECT value FROM tested WHERE NOT converts
            GROUP BY value ORDER BY count(*) DESC, value LIMIT 1) AS commonest_failure
    FROM tested
)""" for name, pattern in _NUMERIC_PATTERNS.items())

TABLE_CATALOG = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{field.name}' AS column_name, {ordinal} AS ordinal,
       '{field.dataType.simpleString()}' AS data_type, count(*) AS table_rows,
       count(*) - count({field.name}) AS null_values
FROM {table}"""
    for table in ("user_logs", "departments")
    for ordinal, field in enumerate(TABLE_SCHEMAS[table], start=1)
)

MART_CONSTRAINT_VIOLATIONS = f"""
WITH {LOGS_CTE},
candidates AS (
    SELECT DISTINCT userid, courseid, depart, num_sem, kurs, grade FROM logs WHERE grade IS NOT NULL
)
SELECT 'not_null' AS rule, userid, courseid, count(*) AS candidates FROM candidates
WHERE userid IS NULL OR courseid IS NULL GROUP BY userid, courseid
UNION ALL
SELECT 'primary_key', userid, courseid, count(*) FROM candidates
WHERE userid IS NOT NULL AND courseid IS NOT NULL GROUP BY userid, courseid HAVING count(*) > 1
UNION ALL
SELECT 'grade_check', userid, courseid, count(*) FROM candidates
WHERE grade NOT BETWEEN 2 AND 5 GROUP BY userid, courseid
"""

MART_DISAGREEMENTS = f"""
WITH {ENROLLED_CTE},
compared AS (
    SELECT userid AS student_id, courseid AS course_id,
           grade AS latest_grade, max(grade) OVER enrolment AS max_grade,
           depart AS latest_department, max(depart) OVER enrolment AS max_department
    FROM enrolled WHERE grade IS NOT NULL
    WINDOW enrolment AS (PARTITION BY userid, courseid)
    QUALIFY row_number() OVER (
        enrolment
        ORDER BY num_week DESC NULLS FIRST, loaded_at DESC, grade DESC, depart DESC NULLS FIRST
    ) = 1
)
SELECT *, CASE WHEN max_grade NOT BETWEEN 2 AND 5 THEN 'not_in_student_mart'
               WHEN latest_grade <> max_grade THEN 'grade'
               WHEN latest_department IS DISTINCT FROM max_department THEN 'department'
          END AS reason
FROM compared WHERE reason IS NOT NULL
"""

ENROLMENT_STATUS_CONFLICTS = f"WITH {ENROLLED_CTE}" + " UNION ALL ".join(
    f"""
SELECT userid, courseid, '{name}' AS column_name, count(DISTINCT [{name}]) AS distinct_values
FROM enrolled GROUP BY userid, courseid HAVING distinct_values > 1"""
    for name in ("depart", "name_osno", "leveled", "num_sem", "kurs")
)

EMPLOYEE_NAME_CONFLICTS = """
SELECT employee_id, count(DISTINCT full_name) AS spellings, max(full_name) AS shown_name,
       count(DISTINCT replace(full_name, ' ', '')) = 1 AS only_spacing
FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING spellings > 1
"""

RUNNING_AVERAGE_AUDIT = f"""
WITH {ENROLLED_CTE},
kept AS (
    SELECT userid, courseid, num_week, s_all,
           {try_cast_number("s_all_avg", DECIMAL_REGEX, "DECIMAL(27, 18)")} AS stated
    FROM enrolled WHERE num_week IS NOT NULL AND s_all IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid, courseid, num_week
        ORDER BY loaded_at DESC, s_all DESC, stated DESC NULLS LAST
    ) = 1
),
checked AS (
    SELECT *, abs(stated * count(*) OVER so_far - (sum(s_all) OVER so_far)::BIGINT)
              > 0.01 * count(*) OVER so_far AS is_off
    FROM kept WINDOW so_far AS (PARTITION BY userid, courseid ORDER BY num_week)
)
SELECT userid, courseid, count(stated)::INTEGER AS weeks_checked,
       (count(*) FILTER (is_off))::INTEGER AS weeks_off,
       min(num_week) FILTER (is_off) AS first_week_off
FROM checked GROUP BY userid, courseid HAVING weeks_off > 0
"""

LATE_DELIVERY_REPORT = """
WITH delays AS (
    SELECT num_week, loaded_at,
           epoch_us(loaded_at) - epoch_us(TIMESTAMP '2024-12-30 02:00' + to_days(7 * num_week))
               AS delay
    FROM user_logs WHERE num_week BETWEEN 1 AND 52
)
SELECT num_week, count(*) AS log_rows, count(*) FILTER (delay >= 0) AS late_rows,
       max(if(delay >= 0, 1 + delay // 86400000000, 0))::INTEGER AS max_nights_missed,
       max(loaded_at) AS last_loaded_at
FROM delays GROUP BY num_week
"""

MISSING_LOG_WEEKS = f"""
WITH {ENROLLED_CTE},
spans AS (
    SELECT userid, courseid, min(num_week) AS first_week, max(num_week) AS last_week,
           unnest(range(first_week, last_week))::INTEGER AS num_week
    FROM enrolled WHERE enrolled.num_week BETWEEN 6 AND 29 GROUP BY userid, courseid
)
SELECT userid, courseid, first_week, last_week, list(num_week ORDER BY num_week) AS missing_weeks
FROM spans ANTI JOIN enrolled USING (userid, courseid, num_week) GROUP BY ALL
"""

LOG_REPEAT_INFLATION = f"""
WITH {ENROLLED_CTE},
numbered AS (
    SELECT num_week, s_all, row_number() OVER (
               PARTITION BY userid, courseid, num_week
               ORDER BY loaded_at DESC, s_all DESC NULLS LAST
           ) = 1 AS is_current
    FROM enrolled WHERE num_week IS NOT NULL
)
SELECT num_week, count(*) FILTER (is_current) AS enrolments,
       count(*) FILTER (NOT is_current) AS surplus_rows, coalesce(sum(s_all), 0)::BIGINT AS events,
       coalesce(sum(s_all) FILTER (is_current), 0)::BIGINT AS current_events
FROM numbered GROUP BY num_week
"""

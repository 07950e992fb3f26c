"""DuckDB SQL fragments shared by each package's ``sql`` module.

Those modules define simple reference queries. The tests compare their results with those of the
Spark plans, which are optimised for scale.
"""

INTEGER_REGEX = "'[+-]?[0-9]{1,9}'"
DECIMAL_REGEX = "'[+-]?[0-9]{1,9}([.,][0-9]{1,18})?'"


def try_cast_number(column: str, pattern: str, data_type: str) -> str:
    """Build SQL that casts a string column to a number, or null if it does not match ``pattern``."""
    return f"""CASE WHEN regexp_full_match(trim({column}, ' '), {pattern})
               THEN CAST(replace(trim({column}, ' '), ',', '.') AS {data_type}) END"""


def rounded_quotient(numerator: str, denominator: str, data_type: str) -> str:
    """Build SQL that divides integers, rounding half-up to two decimals without floating point."""
    return f"""TRY_CAST(CAST(sign({numerator}) * ((200 * abs({numerator}) + {denominator})
               // nullif(2 * {denominator}, 0)) AS DECIMAL(30, 0)) * 0.01 AS {data_type})"""


def activity_category_sql(rank: str) -> str:
    """Build SQL that maps a percent rank to an activity category."""
    return f"""CASE WHEN {rank} <= 0.25 THEN 'низкая' WHEN {rank} <= 0.75 THEN 'средняя'
               ELSE 'высокая' END"""


GRADE = try_cast_number("namer_level", INTEGER_REGEX, "INTEGER")
LEVEL = "CASE leveled WHEN '1' THEN 'бакалавриат' WHEN '2' THEN 'магистратура' ELSE 'иное' END"
FUNDING = (
    "CASE name_osno WHEN '1' THEN 'бюджет' WHEN '2' THEN 'контракт' ELSE 'иное' END"
)
CATEGORY = activity_category_sql(
    "percent_rank() OVER (ORDER BY total_events NULLS LAST)"
)

LOGS_CTE = f"logs AS (SELECT *, {GRADE} AS grade FROM user_logs)"

ENROLLED_CTE = f"""{LOGS_CTE},
enrolled AS (SELECT * FROM logs WHERE userid IS NOT NULL AND courseid IS NOT NULL)"""

ENROLMENTS_CTE = f"""{ENROLLED_CTE},
enrolments AS (
    SELECT userid, courseid, sum(s_all)::BIGINT AS total_events, max(grade) AS best_grade,
           CASE WHEN max(grade) BETWEEN 2 AND 5 THEN max(grade) END AS final_grade
    FROM enrolled GROUP BY userid, courseid
)"""

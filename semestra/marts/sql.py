"""DuckDB reference queries that compute each mart job's output, excluding ``last_update``."""

from semestra.ingest.sql import build_parsed_lines_ctes
from semestra.plans.sql import (
    CATEGORY,
    ENROLLED_CTE,
    FUNDING,
    GRADE,
    LEVEL,
    rounded_quotient,
)


def _build_loaded_before_sql(day: str) -> str:
    return f"(SELECT * FROM enrolled WHERE loaded_at < TIMESTAMP '{day} 02:00')"


def _build_latest_records_sql(source: str) -> str:
    return f"""(
    SELECT userid AS student_id, courseid AS course_id, depart AS department_id,
           {LEVEL} AS education_level, {FUNDING} AS education_base,
           num_sem AS semester, kurs AS course_year, grade AS final_grade
    FROM {source} WHERE grade IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid, courseid
        ORDER BY num_week DESC NULLS FIRST, loaded_at DESC, grade DESC, depart DESC NULLS FIRST,
                 num_sem DESC NULLS FIRST, kurs DESC NULLS FIRST,
                 leveled DESC NULLS FIRST, name_osno DESC NULLS FIRST
    ) = 1
)"""


def build_measures_sql(source: str) -> str:
    """Build a subquery that computes the activity measures for each enrolment in ``source``."""
    return f"""(
    SELECT *, {rounded_quotient("total_events", "weeks", "DECIMAL(10, 2)")} AS avg_weekly_events,
           {rounded_quotient("active_weeks", "weeks", "DECIMAL(5, 2)")} AS consistency_score
    FROM (
        SELECT userid AS student_id, courseid AS course_id, sum(s_all)::BIGINT AS total_events,
               sum(s_course_viewed)::BIGINT AS total_course_views,
               sum(s_q_attempt_viewed)::BIGINT AS total_quiz_views,
               sum(s_a_course_module_viewed)::BIGINT AS total_module_views,
               sum(s_a_submission_status_viewed)::BIGINT AS total_submissions,
               count(DISTINCT num_week)::INTEGER AS weeks,
               count(DISTINCT num_week) FILTER (s_all > 0) AS active_weeks,
               first(num_week ORDER BY s_all DESC NULLS FIRST, num_week NULLS LAST)
                   AS peak_activity_week
        FROM {source} GROUP BY userid, courseid
    )
)"""


def build_student_mart_sql(source: str) -> str:
    """Build a subquery for the rows that a student mart run writes, given ``source`` as input."""
    return f"""(
    SELECT userid AS student_id, courseid AS course_id, max(depart) AS department_id,
           max(num_sem) AS semester, max(kurs) AS course_year, max(grade) AS final_grade
    FROM {source} WHERE grade IS NOT NULL GROUP BY userid, courseid HAVING max(grade) BETWEEN 2 AND 5
)"""


_LOADED_BY_MAY = _build_loaded_before_sql("2025-05-01")

PERFORMANCE_MART_REBUILD = f"""
WITH {ENROLLED_CTE}
SELECT student_id, course_id, department_id, name AS department_name, education_level,
       education_base, semester, course_year, final_grade, total_events, avg_weekly_events,
       total_course_views, total_quiz_views, total_module_views, total_submissions,
       peak_activity_week, consistency_score, {CATEGORY} AS activity_category
FROM {_build_latest_records_sql("enrolled")} JOIN {build_measures_sql("enrolled")} USING (student_id, course_id)
LEFT JOIN departments ON department_id = id
"""

PERFORMANCE_MART_REFRESH = f"""
WITH {ENROLLED_CTE},
offered AS (
    SELECT *, 1 AS inserted_by_run FROM {_build_latest_records_sql(_LOADED_BY_MAY)}
    UNION ALL SELECT *, 2 FROM {_build_latest_records_sql("enrolled")}
),
stored AS (
    SELECT * FROM offered
    QUALIFY inserted_by_run = min(inserted_by_run) OVER (PARTITION BY student_id, course_id)
)
SELECT student_id, course_id, department_id, name AS department_name, semester, course_year,
       final_grade, total_events, {CATEGORY} AS activity_category, inserted_by_run
FROM stored JOIN {build_measures_sql("enrolled")} USING (student_id, course_id)
LEFT JOIN departments ON department_id = id
"""

PERFORMANCE_MART_DRIFT = f"""
WITH {ENROLLED_CTE}
SELECT student_id, course_id, may.final_grade AS stored_grade, now.final_grade AS current_grade,
       may.department_id AS stored_department, now.department_id AS current_department
FROM {_build_latest_records_sql(_LOADED_BY_MAY)} AS may JOIN {_build_latest_records_sql("enrolled")} AS now USING (student_id, course_id)
WHERE stored_grade <> current_grade OR stored_department IS DISTINCT FROM current_department
"""

PERFORMANCE_MART_RESTART = f"WITH {ENROLLED_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{phase}' AS moment, activity_category, count(*) AS pairs,
       sum(total_events)::BIGINT AS events
FROM (
    SELECT total_events, {CATEGORY} AS activity_category
    FROM {_build_latest_records_sql(source)} JOIN {build_measures_sql(source)} USING (student_id, course_id)
) GROUP BY activity_category"""
    for phase, source in [
        ("before", _LOADED_BY_MAY),
        ("stopped", _LOADED_BY_MAY),
        ("retried", "enrolled"),
    ]
)

STUDENT_MART_UPSERT = f"""
WITH {ENROLLED_CTE},
written AS (
    SELECT *, 1 AS written_by_run FROM {build_student_mart_sql(_LOADED_BY_MAY)}
    UNION ALL SELECT *, 2 FROM {build_student_mart_sql("enrolled")}
)
SELECT * FROM written
QUALIFY written_by_run = max(written_by_run) OVER (PARTITION BY student_id, course_id)
"""

_NIGHTLY_SNAPSHOTS = [
    *map(_build_loaded_before_sql, ["2025-01-01", "2025-04-01", "2025-06-01"]),
    "enrolled",
]
_NIGHTLY_WRITES = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, * FROM {build_student_mart_sql(source)}"
    for run_no, source in enumerate(_NIGHTLY_SNAPSHOTS, start=1)
)

STUDENT_MART_NIGHTLY_RUNS = f"""
WITH {ENROLLED_CTE},
written AS (
    SELECT run_no, [department_id, semester, course_year, final_grade] AS now,
           lag(now) OVER (PARTITION BY student_id, course_id ORDER BY run_no) AS before
    FROM ({_NIGHTLY_WRITES})
),
runs AS (
    SELECT run_no, count(now) AS upserted, count(now) - count(before) AS inserted,
           count(before) FILTER (before IS DISTINCT FROM now) AS changed
    FROM (VALUES (1), (2), (3), (4)) AS nights (run_no) LEFT JOIN written USING (run_no)
    GROUP BY run_no
)
SELECT run_no, if(upserted = 0, 'no_data', 'updated') AS status, upserted, inserted, changed,
       (sum(inserted) OVER (ORDER BY run_no))::BIGINT AS mart_rows
FROM runs
"""

STUDENT_MART_DATABASE_SYNC = (
    f"WITH {ENROLLED_CTE} SELECT * FROM {build_student_mart_sql('enrolled')}"
)

PERFORMANCE_MART_DATABASE_SYNC = PERFORMANCE_MART_REBUILD

WEEKLY_EXPORT_CYCLE = f"""
WITH {ENROLLED_CTE}, {build_parsed_lines_ctes("(FROM followup_csv_lines WHERE line_no <> 1)")},
extended AS (
    FROM enrolled UNION ALL BY NAME
    SELECT *, {GRADE} AS grade, TIMESTAMP '9999-01-01' AS loaded_at
    FROM parsed WHERE userid IS NOT NULL AND courseid IS NOT NULL
),
latest AS (
    FROM (
        SELECT *, 1 AS inserted_by_run FROM {_build_latest_records_sql("enrolled")}
        UNION ALL SELECT *, 2 FROM {_build_latest_records_sql("extended")}
    ) QUALIFY inserted_by_run = min(inserted_by_run) OVER (PARTITION BY student_id, course_id)
),
best AS (
    SELECT student_id, course_id, max(run) AS written_by_run, max_by(final_grade, run) AS best_grade
    FROM (
        SELECT *, 1 AS run FROM {build_student_mart_sql("enrolled")}
        UNION ALL SELECT *, 2 FROM {build_student_mart_sql("extended")}
    ) GROUP BY student_id, course_id
)
SELECT student_id, course_id, inserted_by_run, final_grade, department_id, total_events,
       {CATEGORY} AS activity_category, written_by_run, best_grade
FROM latest JOIN {build_measures_sql("extended")} USING (student_id, course_id)
LEFT JOIN best USING (student_id, course_id)
"""

"""DuckDB reference queries for the streaming jobs' results after all rows are processed."""

from semestra.marts.sql import build_measures_sql, build_student_mart_sql
from semestra.plans.sql import ENROLLED_CTE
from semestra.reports.sql import ENROLMENT_WEEKS
from semestra.skills.sql import build_graph_ctes

STREAM_STUDENT_MART = (
    f"WITH {ENROLLED_CTE} SELECT * FROM {build_student_mart_sql('enrolled')}"
)

STREAM_PERFORMANCE_METRICS = f"""
WITH {ENROLLED_CTE}
SELECT student_id, course_id, total_events, weeks, avg_weekly_events, consistency_score,
       peak_activity_week
FROM {build_measures_sql("enrolled")}
"""

STREAM_WEEKLY_DEPARTMENT_ACTIVITY = """
SELECT id AS department_id, num_week, name AS department_name, count(*) AS log_rows,
       count(*) FILTER (s_all > 0) AS active_rows, avg(s_all) AS avg_events
FROM user_logs JOIN departments ON depart = id WHERE num_week IS NOT NULL GROUP BY ALL
"""

STREAM_INACTIVITY_WATCHLIST = f"""
WITH {ENROLMENT_WEEKS}
SELECT userid, courseid, last_active AS last_active_week, max(num_week) AS last_week,
       count(*)::INTEGER AS quiet_weeks
FROM weekly WHERE last_active IS NULL OR num_week > last_active GROUP BY ALL HAVING count(*) >= 3
"""

STREAM_LOG_DEDUP = """
SELECT courseid, num_week, count(*) AS records, coalesce(sum(s_all), 0)::BIGINT AS events
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM user_logs) GROUP BY courseid, num_week
"""

STREAM_COMPETENCY_AWARDS = f"""
WITH {build_graph_ctes(with_edits=False)},
learned AS (
    SELECT employee_id, knowledge_id, min(edited_at) AS learned_at FROM skill_edits
    WHERE edit_kind = 'add_knowledge' GROUP BY ALL
)
SELECT employee_id, competency_id, count(*)::INTEGER AS items_learned,
       max(learned_at) AS awarded_at
FROM lacks_knowledge LEFT JOIN learned USING (employee_id, knowledge_id)
GROUP BY ALL HAVING count(learned_at) = count(*)
"""

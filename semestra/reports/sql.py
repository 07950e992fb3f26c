"""DuckDB reference queries that define each report's expected output from the input tables."""

from semestra.plans.sql import (
    CATEGORY,
    DECIMAL_REGEX,
    ENROLLED_CTE,
    ENROLMENTS_CTE,
    FUNDING,
    LEVEL,
    LOGS_CTE,
    activity_category_sql,
    try_cast_number,
)
from semestra.sources.schemas import COUNTER_COLUMNS

PORTAL_COUNTS = """
SELECT count(*) AS log_rows, count(DISTINCT depart) AS departments,
       count(DISTINCT userid) AS students
FROM user_logs
"""

AVERAGE_ACTIVITY = f"""
SELECT avg(stated::DOUBLE) AS average_activity, count(stated) AS values_used
FROM (SELECT {try_cast_number("s_all_avg", DECIMAL_REGEX, "FLOAT")} AS stated FROM user_logs)
"""

LOGS_WITH_DEPARTMENT = """
SELECT userid, courseid, num_week, name AS department_name
FROM user_logs JOIN departments ON depart = id
"""

COURSES_PER_DEPARTMENT = """
SELECT name AS department_name, count(DISTINCT courseid) AS course_count,
       (row_number() OVER (ORDER BY course_count DESC, name))::INTEGER AS place
FROM user_logs JOIN departments ON depart = id GROUP BY name
"""

SHARED_COURSES = """
SELECT courseid, string_agg(DISTINCT name, ', ' ORDER BY name) AS departments,
       count(*) OVER () AS shared_course_count
FROM user_logs LEFT JOIN departments ON depart = id WHERE courseid IS NOT NULL
GROUP BY courseid HAVING count(DISTINCT depart) > 1 AND count(name) > 0
"""

GRADE_DISTRIBUTION = f"""
WITH {LOGS_CTE}
SELECT grade, count(DISTINCT userid) AS students FROM logs WHERE grade BETWEEN 2 AND 5
GROUP BY grade ORDER BY grade
"""

MOST_ACTIVE_STUDENT = """
SELECT userid, max(s_all) AS max_events FROM user_logs GROUP BY userid
ORDER BY max_events DESC NULLS FIRST, userid NULLS LAST LIMIT 1
"""

WEEKLY_AVERAGE_EVENTS = """
WITH weeks AS (
    SELECT num_week, avg(s_all) AS avg_events, nullif(count(s_all), 0) AS n,
           1000 * abs(sum(s_all)) // n AS thousandths,
           2 * (1000 * abs(sum(s_all)) % n) AS twice_rest
    FROM user_logs GROUP BY num_week
)
SELECT num_week, avg_events,
       ((thousandths + (twice_rest + thousandths % 2 > n)::INTEGER)::DECIMAL(30, 0)
        * sign(avg_events) * 0.001)::VARCHAR AS avg_text
FROM weeks ORDER BY num_week NULLS LAST
"""

TOP_DEPARTMENT_BY_GRADE = f"""
WITH {LOGS_CTE}
SELECT grade, name AS department_name, count(DISTINCT userid) AS student_count
FROM logs JOIN departments ON depart = id WHERE grade IN (2, 5) GROUP BY grade, name
QUALIFY row_number() OVER (PARTITION BY grade ORDER BY student_count DESC, name) = 1
"""

_VIEW_MEANS = """avg(s_all) AS avg_s_all, avg(s_course_viewed) AS avg_s_course_viewed,
    avg(s_q_attempt_viewed) AS avg_s_q_attempt_viewed"""

PEAK_ACTIVITY_BY_FUNDING = f"""
WITH ranked AS (
    SELECT name_osno AS code, num_week AS week_number, {_VIEW_MEANS}, row_number() OVER (
               ORDER BY avg_s_all DESC NULLS FIRST, num_week NULLS LAST, name_osno NULLS LAST
           ) AS choice
    FROM user_logs GROUP BY name_osno, num_week
)
SELECT (row_number() OVER (ORDER BY week_number NULLS LAST, choice))::INTEGER AS row_no,
       CASE code WHEN '1' THEN 'бюджет' WHEN '2' THEN 'контракт' ELSE code END AS name_osno,
       * EXCLUDE (code, choice)
FROM ranked WHERE choice <= 10
"""

_HEADLINES = {
    "departments": f"SELECT departments FROM ({PORTAL_COUNTS})",
    "students": f"SELECT students FROM ({PORTAL_COUNTS})",
    "shared_courses": f"SELECT count(*) FROM ({SHARED_COURSES})",
    **{
        f"grade_{g}": f"WITH {LOGS_CTE} SELECT count(DISTINCT userid) FROM logs WHERE grade = {g}"
        for g in (2, 3, 4, 5)
    },
    "most_courses": f"SELECT department_name FROM ({COURSES_PER_DEPARTMENT}) WHERE place = 1",
    "most_excellent": f"SELECT department_name FROM ({TOP_DEPARTMENT_BY_GRADE}) WHERE grade = 5",
    "most_failing": f"SELECT department_name FROM ({TOP_DEPARTMENT_BY_GRADE}) WHERE grade = 2",
    "most_active_student": f"SELECT userid FROM ({MOST_ACTIVE_STUDENT})",
    "peak_week": """SELECT num_week FROM user_logs GROUP BY num_week
                    ORDER BY sum(s_all) DESC NULLS FIRST, num_week NULLS LAST LIMIT 1""",
}

PORTAL_REPORT = " UNION ALL ".join(
    f"SELECT '{metric}' AS question, ({query})::VARCHAR AS answer"
    for metric, query in _HEADLINES.items()
)

ACTIVITY_RANK_WITHIN_COURSE = f"""
WITH {ENROLMENTS_CTE}
SELECT userid AS student_id, courseid AS course_id, total_events,
       percent_rank() OVER (PARTITION BY courseid ORDER BY total_events NULLS LAST)
           AS activity_rank,
       {activity_category_sql("activity_rank")} AS activity_category
FROM enrolments WHERE best_grade IS NOT NULL
"""

GRADE_BY_ACTIVITY_CATEGORY = f"""
WITH {ENROLMENTS_CTE}
SELECT activity_category, count(*) AS pairs,
       count(*) FILTER (final_grade = 2) AS grade_2, count(*) FILTER (final_grade = 3) AS grade_3,
       count(*) FILTER (final_grade = 4) AS grade_4, count(*) FILTER (final_grade = 5) AS grade_5,
       avg(final_grade) AS mean_grade
FROM (SELECT *, {CATEGORY} AS activity_category FROM enrolments WHERE final_grade IS NOT NULL)
GROUP BY activity_category
"""

STUDENT_SUMMARY = f"""
WITH {ENROLMENTS_CTE}
SELECT userid, count(*)::INTEGER AS courses, count(final_grade)::INTEGER AS graded_courses,
       (count(*) FILTER (final_grade = 2))::INTEGER AS failed_courses,
       avg(final_grade) AS mean_grade, coalesce(sum(total_events), 0)::BIGINT AS total_events,
       if(mean_grade IS NULL, NULL, rank() OVER (ORDER BY mean_grade DESC NULLS LAST))
           AS grade_rank
FROM enrolments GROUP BY userid
"""

_COUNTER_TOTALS = " UNION ALL ".join(
    f"""SELECT courseid, '{counter}' AS counter, sum({counter}) AS total, max(grade) AS final_grade
    FROM enrolled GROUP BY userid, courseid HAVING final_grade BETWEEN 2 AND 5"""
    for counter in COUNTER_COLUMNS
)

ACTIVITY_GRADE_CORRELATION = f"""
WITH {ENROLLED_CTE}
SELECT courseid, counter, count(total) AS pairs,
       CASE WHEN abs(corr(total, final_grade)) < 1e-9 THEN 0
            WHEN isfinite(corr(total, final_grade)) THEN corr(total, final_grade) END AS correlation
FROM ({_COUNTER_TOTALS}) GROUP BY courseid, counter
"""

ACTIVITY_HISTOGRAM = f"""
WITH {ENROLLED_CTE},
totals AS (
    SELECT CASE WHEN max(grade) BETWEEN 2 AND 5 THEN max(grade) END AS final_grade,
           sum(s_all) FILTER (s_all > 0) AS total
    FROM enrolled GROUP BY userid, courseid
)
SELECT final_grade, coalesce(2 ** floor(log2(total)), 0)::BIGINT AS bin_from, count(*) AS pairs,
       pairs / sum(pairs) OVER (PARTITION BY final_grade) AS share
FROM totals GROUP BY final_grade, bin_from
"""

OUTCOMES_BY_ASSESSMENT = f"""
WITH {ENROLLED_CTE},
totals AS (
    SELECT name_vatt AS assessment, name_formopril AS study_form, sum(s_all) AS total,
           CASE WHEN max(grade) BETWEEN 2 AND 5 THEN max(grade) END AS final_grade
    FROM enrolled GROUP BY userid, courseid, name_vatt, name_formopril
)
SELECT assessment, study_form, count(*) AS pairs, count(final_grade) AS graded_pairs,
       count(*) FILTER (final_grade = 2) AS failed_pairs, avg(final_grade) AS mean_grade,
       avg(total) AS mean_events
FROM totals GROUP BY assessment, study_form
"""

GRADE_HISTORY = f"""
WITH {ENROLLED_CTE},
weekly AS (
    SELECT userid, courseid, num_week, first(grade ORDER BY loaded_at DESC, grade DESC) AS grade
    FROM enrolled WHERE grade IS NOT NULL AND num_week IS NOT NULL GROUP BY ALL
),
starts AS (
    SELECT * FROM weekly
    QUALIFY grade IS DISTINCT FROM lag(grade) OVER (PARTITION BY userid, courseid ORDER BY num_week)
)
SELECT userid, courseid, (row_number() OVER in_order)::INTEGER AS version, grade,
       num_week AS from_week, lead(num_week) OVER in_order AS until_week
FROM starts WINDOW in_order AS (PARTITION BY userid, courseid ORDER BY num_week)
"""

ENROLMENT_WEEKS = f"""{ENROLLED_CTE},
weekly AS (
    SELECT userid, courseid, num_week, count(*) FILTER (s_all > 0) > 0 AS is_active,
           max(if(is_active, num_week, NULL)) OVER (PARTITION BY userid, courseid) AS last_active
    FROM enrolled WHERE num_week IS NOT NULL GROUP BY userid, courseid, num_week
)"""

INACTIVITY_SPELLS = f"""
WITH {ENROLMENT_WEEKS},
idle AS (
    SELECT *, num_week - row_number() OVER (PARTITION BY userid, courseid ORDER BY num_week) AS run
    FROM weekly WHERE NOT is_active
)
SELECT userid, courseid, min(num_week) AS first_week, max(num_week) AS last_week,
       count(*)::INTEGER AS weeks, coalesce(max(last_active) > last_week, false) AS returned
FROM idle GROUP BY userid, courseid, run HAVING weeks >= 3
"""

WEEKLY_RETENTION = f"""
WITH {ENROLMENT_WEEKS},
cohorts AS (
    SELECT userid, courseid, min(num_week) AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_pairs
    FROM weekly WHERE is_active GROUP BY userid, courseid
)
SELECT cohort_week, num_week, cohort_pairs, count(*) AS active_pairs,
       active_pairs / cohort_pairs AS retention
FROM weekly JOIN cohorts USING (userid, courseid) WHERE is_active
GROUP BY cohort_week, num_week, cohort_pairs
"""

PRE_EXAM_ACTIVITY = f"""
WITH spellings AS (
    SELECT unnest([strftime(day, '%d.%m.%Y'), strftime(day, '%Y-%m-%d')]) AS spelling,
           1 + (day::DATE - DATE '2024-12-30') // 7 AS exam_week
    FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS days (day)
)
SELECT {FUNDING} AS funding, (exam_week - num_week)::INTEGER AS weeks_before,
       count(*) AS log_rows, {_VIEW_MEANS}
FROM user_logs JOIN spellings ON trim(date_vatt, ' ') = spelling
WHERE num_week BETWEEN 1 AND 52 GROUP BY funding, weeks_before
"""

ACTIVITY_OUTLIERS = f"""
WITH {ENROLLED_CTE}
SELECT courseid, num_week, userid, max(s_all) AS events,
       quantile_cont(events::DOUBLE, 0.25) OVER class AS q1,
       quantile_cont(events::DOUBLE, 0.75) OVER class AS q3
FROM enrolled WHERE num_week IS NOT NULL AND s_all > 0 GROUP BY courseid, num_week, userid
WINDOW class AS (PARTITION BY courseid, num_week)
QUALIFY events > q3 + 3 * (q3 - q1)
"""

DEPARTMENT_SCORECARD = f"""
WITH {LOGS_CTE},
labelled AS (
    SELECT *, name AS department_name, {LEVEL} AS education_level, {FUNDING} AS education_base
    FROM logs LEFT JOIN departments ON depart = id
)
SELECT (3 - bit_count(grouping(department_name, education_level, education_base)))::INTEGER
           AS depth,
       department_name, education_level, education_base,
       count(DISTINCT userid) AS students, count(DISTINCT courseid) AS courses,
       count(DISTINCT userid) FILTER (grade = 5) AS excellent_students,
       count(DISTINCT userid) FILTER (grade = 2) AS failing_students,
       coalesce(sum(s_all), 0)::BIGINT AS events
FROM labelled GROUP BY ROLLUP (department_name, education_level, education_base)
HAVING count(*) > 0
"""

DEPARTMENT_WEEKLY_TREND = """
WITH calendar AS (SELECT *, unnest(range(6, 30))::INTEGER AS week FROM departments),
series AS (
    SELECT id AS department_id, week AS num_week, name AS department_name,
           coalesce(sum(s_all), 0)::BIGINT AS events
    FROM calendar LEFT JOIN user_logs ON depart = id AND num_week = week GROUP BY id, week, name
)
SELECT *, (sum(events) OVER in_order)::BIGINT AS cumulative_events,
       events - lag(events) OVER in_order AS weekly_change,
       avg(events) OVER (in_order ROWS 3 PRECEDING) AS moving_avg
FROM series WINDOW in_order AS (PARTITION BY department_id ORDER BY num_week)
"""

TOP_STUDENTS_PER_DEPARTMENT = """
SELECT id AS department_id,
       (row_number() OVER (PARTITION BY id ORDER BY sum(s_all) DESC, userid))::INTEGER AS place,
       name AS department_name, userid, sum(s_all)::BIGINT AS total_events
FROM user_logs JOIN departments ON depart = id WHERE userid IS NOT NULL AND s_all IS NOT NULL
GROUP BY id, name, userid QUALIFY place <= 10
"""

COURSE_PEAK_WEEK = """
SELECT courseid, num_week AS peak_week, sum(s_all)::BIGINT AS peak_events,
       avg(s_all) FILTER (name_osno = '1') AS budget_avg_events,
       avg(s_all) FILTER (name_osno = '2') AS contract_avg_events
FROM user_logs WHERE courseid IS NOT NULL AND num_week IS NOT NULL AND s_all IS NOT NULL
GROUP BY courseid, num_week
QUALIFY row_number() OVER (PARTITION BY courseid ORDER BY peak_events DESC, num_week) = 1
"""

_COURSE_PAIRS = """
rosters AS (
    SELECT userid, courseid, count(*) OVER (PARTITION BY courseid) AS students FROM user_logs
    WHERE userid IS NOT NULL AND courseid IS NOT NULL GROUP BY userid, courseid
),
pairs AS (
    SELECT a.courseid AS course_a, b.courseid AS course_b, count(*) AS shared_students,
           max(a.students + b.students) - count(*) AS in_either
    FROM rosters AS a JOIN rosters AS b USING (userid) GROUP BY course_a, course_b
)"""

COURSE_OVERLAP = f"""
WITH {_COURSE_PAIRS}
SELECT course_a, course_b, shared_students, shared_students / in_either AS jaccard
FROM pairs WHERE course_a < course_b
"""

COURSE_CLUSTERS = f"""
WITH RECURSIVE {_COURSE_PAIRS},
links AS (SELECT course_a, course_b FROM pairs WHERE 10 * shared_students >= 3 * in_either),
reachable (courseid, other) AS (
    SELECT * FROM links
    UNION SELECT courseid, course_b FROM reachable JOIN links ON other = course_a
)
SELECT courseid, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY courseid
"""

APPROX_BUSIEST_COURSES = """
SELECT (row_number() OVER (ORDER BY sum(s_all) DESC, courseid))::INTEGER AS place, courseid,
       sum(s_all)::BIGINT AS events
FROM user_logs WHERE courseid IS NOT NULL AND s_all > 0 GROUP BY courseid QUALIFY place <= 20
"""

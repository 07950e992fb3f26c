"""Test the published report, and compare approximate queries with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from semestra.functions.labels import HIGH, LOW, MEDIUM
from semestra.ingest import cleaning
from semestra.plans.sql import ENROLMENTS_CTE
from semestra.quality import queries as quality
from semestra.reports import bulletin, estimates, queries, sql
from semestra.sources.tables import read_table, read_tables, shallow_copy
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    collect_sorted_rows,
)

STORED_RESULTS = (
    "average_activity",
    "courses_per_department",
    "shared_courses",
    "grade_distribution",
    "weekly_average_events",
    "peak_activity_by_funding",
)


def test_report_rerun_overwrites_every_table(spark, sample_dir, awkward_dir, namespace):
    for input_dir in (sample_dir, awkward_dir):
        bulletin.publish_report(
            *read_tables(spark, input_dir, "user_logs", "departments"), namespace
        )
    for name in STORED_RESULTS:
        assert_matches_sql(
            namespace.read(name), getattr(sql, name.upper()), awkward_dir
        )


def test_queries_accept_cleaned_table(spark, awkward_dir, namespace):
    shallow_copy(awkward_dir, "user_logs", namespace)
    cleaning.clean_table(namespace)
    for query in (queries.average_activity, queries.grade_distribution):
        statement = getattr(sql, query.__name__.upper())
        assert_matches_sql(query(spark, namespace.location), statement, awkward_dir)
    assert cleaning.rejected_values(namespace.read("user_logs")).isEmpty()
    cast_profile_df = quality.cast_readiness(spark, namespace.location)
    assert {row.failing for row in cast_profile_df.collect()} == {0}


def test_approx_distinct_students_are_within_five_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT ['department_week', 'department', 'week', 'portal']
                  [grouping(depart, num_week) + 1],
                  depart, num_week, count(DISTINCT userid)
           FROM user_logs
           WHERE s_all > 0 AND userid IS NOT NULL AND depart IS NOT NULL AND num_week IS NOT NULL
           GROUP BY CUBE (depart, num_week) HAVING count(*) > 0""",
    )
    actual = queries.approx_distinct_students(spark, data_dir).collect()
    assert len(actual) == len(exact)
    expected = pytest.approx({row[:3]: row[3] for row in exact}, rel=0.05)
    assert {row[:3]: row.students for row in actual} == expected


def test_sketches_of_overlapping_batches_count_each_student_once(
    spark, awkward_dir, namespace
):
    logs_df = read_table(spark, awkward_dir, "user_logs")
    for batch_df in (logs_df.filter("userid < 15"), logs_df.filter("userid > 5")):
        estimates.store_student_sketches(batch_df, namespace)
    single_pass_df = queries.approx_distinct_students(spark, awkward_dir)
    assert collect_sorted_rows(
        estimates.estimate_distinct_students(namespace)
    ) == collect_sorted_rows(single_pass_df)


def test_approx_activity_categories_are_within_rank_tolerance(spark, data_dir):
    actual = queries.approx_activity_category(spark, data_dir).collect()
    graded_sql = "SELECT userid, courseid, total_events FROM enrolments WHERE best_grade IS NOT NULL"
    assert_same_rows(
        [row[:3] for row in actual],
        fetch_sql_rows(data_dir, f"WITH {ENROLMENTS_CTE} {graded_sql}"),
    )

    rank_bounds = {LOW: (0, 0.25), MEDIUM: (0.25, 0.75), HIGH: (0.75, 1)}
    totals = [
        float("inf") if row.total_events is None else row.total_events for row in actual
    ]
    sorted_totals = sorted(totals)
    for total, row in zip(totals, actual):
        rank = bisect_left(sorted_totals, total) / (len(actual) - 1)
        tolerance = 0.001 + 2 / len(actual)
        lower, upper = rank_bounds[row.activity_category]
        assert lower - tolerance <= rank <= upper + tolerance


def test_approx_weekly_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    statement = """SELECT num_week, list(s_all ORDER BY s_all) FROM user_logs
                   WHERE num_week IS NOT NULL AND s_all IS NOT NULL GROUP BY num_week"""
    values_by_week = dict(fetch_sql_rows(data_dir, statement))
    actual = queries.approx_weekly_quantiles(spark, data_dir).collect()
    assert {row.num_week: row.n for row in actual} == {
        week: len(values_by_week[week]) for week in values_by_week
    }
    for week, n, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values_by_week[week]
            assert (
                bisect_left(values_by_week[week], value)
                <= (probability + 0.001) * n + 1
            )
            assert (
                bisect_right(values_by_week[week], value)
                >= (probability - 0.001) * n - 1
            )

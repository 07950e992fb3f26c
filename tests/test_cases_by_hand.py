"""Tests for audits and reports on small synthetic inputs with hand-computed results.

A query and its reference SQL can share a bug, so these expected values depend on neither.
"""

from datetime import datetime

import pytest

from semestra.ingest import cleaning
from semestra.ingest import queries as ingest
from semestra.quality import deliveries
from semestra.quality import queries as quality
from semestra.reports import queries as reports
from semestra.skills import queries as skills
from tests.support import (
    make_log_record,
    make_logs_df,
    collect_sorted_rows,
    records_from_tuples,
    write_tables,
)

JUNE_START = datetime(2025, 6, 1)


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_tables(tmp_path, **tables))
    )


def test_mixed_null_and_non_null_values_are_a_status_conflict(result_of):
    logs = [
        make_log_record(depart=3, kurs=1),
        make_log_record(num_week=7, kurs=1),
        make_log_record(userid=2, depart=4),
    ]
    assert result_of(quality.enrolment_status_conflicts, user_logs=logs) == [
        (1, 1, "depart", 2)
    ]


def test_cleaning_does_not_change_running_average_audit(spark):
    logs_df = make_logs_df(
        spark,
        make_log_record(s_all=5, s_all_avg="5,01"),
        make_log_record(userid=2, s_all=5, s_all_avg="5,02"),
    )
    for df in (logs_df, cleaning.cleaned(logs_df)):
        assert collect_sorted_rows(
            deliveries.running_average_audit(df).select("userid")
        ) == [(2,)]


def test_only_unparseable_values_are_rejected(result_of):
    logs = [
        make_log_record(
            namer_level="4,0",
            s_all_avg=" 1,5 ",
            s_course_viewed_avg="",
            loaded_at=JUNE_START,
        )
    ]
    assert result_of(ingest.rejected_log_values, user_logs=logs) == [
        (1, 1, 6, JUNE_START, "namer_level", "4,0"),
        (1, 1, 6, JUNE_START, "s_course_viewed_avg", ""),
    ]


def test_name_conflicts_include_whitespace_and_case_variants(result_of):
    names = [
        (1, "Ann Lee"),
        (1, "Ann  Lee"),
        (2, "Bo"),
        (2, "BO"),
        (3, "Cy"),
        (3, "Cy"),
        (3, None),
    ]
    employees = records_from_tuples("employees", *((*name, 1) for name in names))
    assert result_of(quality.employee_name_conflicts, employees=employees) == [
        (1, 2, "Ann Lee", True),
        (2, 2, "Bo", False),
    ]


def test_missing_weeks_include_only_gaps_between_logged_weeks(result_of):
    logs = [make_log_record(num_week=week) for week in (8, 9, 12)] + [
        make_log_record(userid=2, num_week=9)
    ]
    ((userid, courseid, *_, missing_weeks),) = result_of(
        quality.missing_log_weeks, user_logs=logs
    )
    assert (userid, courseid, missing_weeks) == (1, 1, [10, 11])


def test_duplicates_and_corrections_inflate_weekly_totals(result_of):
    logs = [make_log_record(s_all=5)] * 2 + [
        make_log_record(s_all=2, loaded_at=JUNE_START),
        make_log_record(userid=2, s_all=1),
    ]
    assert result_of(quality.log_repeat_inflation, user_logs=logs) == [(6, 2, 2, 13, 3)]


def test_aggregates_outcomes_for_single_assessment_type(result_of):
    exam = {"name_vatt": "exam", "name_formopril": "1"}
    logs = [
        make_log_record(userid=1, namer_level="2", s_all=1, **exam),
        make_log_record(userid=2, namer_level="3", s_all=4, **exam),
        make_log_record(userid=2, namer_level="5", s_all=5, **exam),
    ]
    assert result_of(reports.outcomes_by_assessment, user_logs=logs) == [
        ("exam", "1", 2, 2, 1, 3.5, 5.0)
    ]


def test_training_plan_lists_only_missing_knowledge(result_of):
    tables = {
        "knowledge": [(1, "a"), (2, "b"), (3, "c")],
        "competencies": [(1, "x"), (2, "y")],
        "job_positions": [(9, "p")],
        "competency_knowledge": [(1, 1), (1, 2), (2, 2), (2, 3)],
        "position_competency": [(9, 1), (9, 2)],
        "employees": [(1, None, 1), (2, None, 1), (2, None, 2), (2, None, 3)],
        "position_assignments": [(1, 9), (2, 9)],
    }
    records = {name: records_from_tuples(name, *rows) for name, rows in tables.items()}
    assert result_of(skills.assignment_training_plan, **records) == [(1, 9, [2, 3])]

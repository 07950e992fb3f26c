"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from semestra.ingest import corrections
from semestra.operators.upsert import anti_join_null_safe
from semestra.plans.enrolments import enrolment_weeks
from semestra.quality import deliveries
from semestra.reports import courses, engagement, grades, portal
from semestra.reports import queries as reports
from semestra.skills import queries as skills
from semestra.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def logs(spark, sample_dir):
    return read_table(spark, sample_dir, "user_logs")


def get_plan_before_first_shuffle(plan):
    return plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "report",
    [
        enrolment_weeks,
        corrections.latest_rows,
        courses.course_peak_week,
        deliveries.running_average_audit,
        engagement.grade_history,
        grades.activity_grade_correlation,
        portal.portal_counts,
    ],
)
def test_logs_are_partially_aggregated_before_shuffle(plan_of, logs, report):
    assert re.search(
        "partial_|Partial", get_plan_before_first_shuffle(plan_of(report(logs)))
    )


def test_null_safe_anti_join_sorts_by_row_hash(plan_of, logs, nothing_is_small):
    plan = plan_of(anti_join_null_safe(logs, logs.filter("num_week = 6")))
    assert plan.count("Sort [xxhash64(") == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, plan_of, sample_dir):
    plan = plan_of(reports.approx_busiest_courses(spark, sample_dir), "formatted")
    assert "ReadSchema: struct<courseid:bigint,s_all:int>" in plan
    assert re.search(r"PushedFilters: .*GreaterThan\(s_all,0\)", plan)
    assert "TakeOrderedAndProject" in plan


def test_nearest_position_is_selected_without_sort(spark, plan_of, sample_dir):
    plan = plan_of(skills.nearest_position_plan(spark, sample_dir))
    assert not re.search(r"Window|\bSort\b", plan)


def test_lookup_table_is_broadcast_only_when_small(spark, plan_of, sample_dir, request):
    assert "BroadcastHashJoin" in plan_of(
        reports.logs_with_department(spark, sample_dir)
    )
    request.getfixturevalue("nothing_is_small")
    assert "Broadcast" not in plan_of(reports.logs_with_department(spark, sample_dir))


@pytest.mark.parametrize("query", [skills.employee_profile, skills.competency_gaps])
def test_rule_matching_avoids_nested_loops_and_extra_employee_shuffles(
    spark, plan_of, sample_dir, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert plan.count("Exchange hashpartitioning(employee_id") <= 2

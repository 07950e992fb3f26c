"""Workforce planning on the skill graph: training plans, position supply and team selection."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from semestra.operators.division import (
    find_partial_matches,
    find_missing_items,
    with_matched_rules,
    find_near_matches,
)
from semestra.operators.joins import cross_join_catalogue
from semestra.operators.sizing import broadcast_if_small, repartition_for_fanout
from semestra.skills import model
from semestra.skills.graph import SkillGraph
from semestra.sources.scratch import materialise
from semestra.sources.tables import create_small_df

PROGRAMME_SCHEMA = "round_no int, knowledge_id bigint, gain bigint, total_gain bigint"
TEAM_SCHEMA = (
    "round_no int, employee_id bigint, added_competencies array<bigint>, covered int"
)


def nearest_position_plan(graph: SkillGraph) -> DataFrame:
    """Return the position with the smallest non-empty knowledge gap for each employee.

    Positions are compared in an array on the employee's row, which avoids row fan-out and a sort.
    """

    def build_plan(rule: Column) -> Column:
        missing = array_except(rule.required, "knowledge_ids")
        missing_count = size(missing).alias("missing_count")
        plan = struct(
            missing_count,
            rule.position_id.alias("position_id"),
            missing.alias("missing"),
        )
        return when(missing_count > 0, plan)

    rules = graph.position_knowledge_rules()
    all_rules = rules.agg(
        collect_list(struct("position_id", "required")).alias("rules")
    )
    nearest_plan = array_min(transform("rules", build_plan))
    employees = cross_join_catalogue(
        repartition_for_fanout(graph.knowledge_sets(), "employee_id"), all_rules
    )
    plans = employees.select("employee_id", inline(array_compact(array(nearest_plan))))
    missing = col("missing").alias("missing_knowledge")
    return plans.select("employee_id", "position_id", "missing_count", missing)


def assignment_training_plan(graph: SkillGraph, assignments: DataFrame) -> DataFrame:
    """Return the missing knowledge for each assignment that the employee does not qualify for."""
    valid_assignments = graph.catalogued(assignments, model.POSITION).distinct()
    rules = broadcast_if_small(graph.position_knowledge_rules())
    missing = array_except("required", "knowledge_ids").alias("missing_knowledge")
    plans = (
        graph.knowledge_sets()
        .join(valid_assignments, "employee_id")
        .join(rules, "position_id")
    )
    return plans.select("employee_id", "position_id", missing).filter(
        "size(missing_knowledge) > 0"
    )


def knowledge_for_all_positions(graph: SkillGraph) -> DataFrame:
    """Count the positions each employee qualifies for and list what they need for the rest."""
    rules = graph.position_knowledge_rules()
    all_required = rules.select(explode("required").alias("item")).agg(
        sort_array(collect_set("item")).alias("required")
    )
    employees = with_matched_rules(
        graph.knowledge_sets(), "knowledge_ids", rules, "position_ids"
    )
    return find_missing_items(employees, "knowledge_ids", all_required).select(
        "employee_id",
        size("position_ids").alias("positions_open"),
        col("missing").alias("missing_knowledge"),
    )


def position_supply(graph: SkillGraph, assignments: DataFrame) -> DataFrame:
    """Count the employees per position who qualify, are one competency short, or are assigned.

    ``reserve`` counts employees who qualify for the position but are not assigned to it.
    """
    assignments_by_employee = (
        graph.catalogued(assignments, model.POSITION)
        .groupBy("employee_id")
        .agg(collect_set("position_id").alias("assigned_ids"))
    )
    employees = graph.competent().select("employee_id", "competency_ids")
    employees = materialise(
        employees.join(assignments_by_employee, "employee_id", "left")
    )

    is_qualified = size("missing") == 0
    is_assigned = array_contains(coalesce("assigned_ids", array()), col("position_id"))
    candidate_counts = (
        find_near_matches(
            employees, "competency_ids", graph.rules(model.REQUIRES_COMPETENCY), 1
        )
        .groupBy("position_id")
        .agg(
            count_if(is_qualified).alias("qualified"),
            count_if(~is_qualified).alias("one_short"),
            count_if(is_qualified & ~is_assigned).alias("reserve"),
        )
    )
    assigned_counts = _count_array_elements(
        employees, "assigned_ids", "position_id", "assigned"
    )
    supply = _with_counts(
        graph.read(model.POSITION.table),
        "position_id",
        candidate_counts,
        assigned_counts,
    )
    return supply.select(
        "position_id", "position_name", "qualified", "one_short", "assigned", "reserve"
    )


def knowledge_unlock_value(graph: SkillGraph) -> DataFrame:
    """Count who knows each item, and the competency and position gaps it alone would close."""
    employees = graph.knowledge_sets()

    def count_unlocked(rules: DataFrame, count_col: str) -> DataFrame:
        near_matches = find_near_matches(
            employees, "knowledge_ids", rules, max_missing=1
        )
        return _count_array_elements(near_matches, "missing", "knowledge_id", count_col)

    return _with_counts(
        graph.read(model.KNOWLEDGE.table).select("knowledge_id"),
        "knowledge_id",
        _count_array_elements(employees, "knowledge_ids", "knowledge_id", "known_by"),
        count_unlocked(graph.rules(model.REQUIRES_KNOWLEDGE), "competencies_unlocked"),
        count_unlocked(graph.position_knowledge_rules(), "positions_unlocked"),
    )


def plan_training_programme(graph: SkillGraph, max_items: int = 10) -> DataFrame:
    """Greedily select up to ``max_items`` knowledge items to teach all employees.

    Each round picks the item that unlocks the most competencies given the earlier selections.
    Employees are scanned once to build a frequency table of knowledge gaps, so each round needs
    only one small aggregation over that table.
    """
    gap_counts = materialise(
        _count_knowledge_gaps(graph).filter(size("missing").between(1, max_items))
    )
    programme, selected_ids, total_gain = [], [], 0
    while len(selected_ids) < max_items:
        remaining_gaps = gap_counts.withColumn(
            "missing", array_except("missing", _id_array(selected_ids))
        )
        gains = (
            remaining_gaps.filter(size("missing") == 1)
            .groupBy(get("missing", 0).alias("item"))
            .agg(F.sum("cases").alias("gain"))
        )
        best = gains.orderBy(desc("gain"), "item").first()
        if best is None:
            break
        selected_ids.append(best.item)
        total_gain += best.gain
        programme.append((len(selected_ids), best.item, best.gain, total_gain))
    return create_small_df(gap_counts.sparkSession, programme, PROGRAMME_SCHEMA)


def select_covering_team(graph: SkillGraph) -> DataFrame:
    """Select a small team with every competency held by any employee, using greedy set cover.

    Ties go to the lowest id, so employees with identical competencies are deduplicated to that id.
    There is at most one selection per competency, and each collects a single row to the driver.
    """
    candidates = materialise(
        graph.competent()
        .groupBy("competency_ids")
        .agg(F.min("employee_id").alias("employee_id"))
    )
    team, covered_ids = [], []
    while True:
        added_competencies = array_except("competency_ids", _id_array(covered_ids))
        gains = candidates.withColumn("added", added_competencies)
        best = gains.orderBy(desc(size("added")), "employee_id").first()
        if best is None or not best.added:
            return create_small_df(candidates.sparkSession, team, TEAM_SCHEMA)
        covered_ids += best.added
        team.append((len(team) + 1, best.employee_id, best.added, len(covered_ids)))


def _count_knowledge_gaps(graph: SkillGraph) -> DataFrame:
    """Count the employee-competency pairs (``cases``) for each set of ``missing`` items.

    The baseline assumes that every employee lacks all the knowledge for every competency. It is
    then corrected for the few pairs where the employee knows at least one required item.
    """
    employees = graph.knowledge_sets()
    rules = graph.rules(model.REQUIRES_KNOWLEDGE)
    baseline = rules.select("required", employees.agg(count("*")).scalar())
    match_counts = (
        find_partial_matches(employees, "knowledge_ids", rules)
        .groupBy("required", "missing")
        .count()
    )
    corrections = match_counts.selectExpr("stack(2, missing, count, required, -count)")
    gap_counts = baseline.union(corrections).toDF("missing", "cases")
    return (
        gap_counts.groupBy("missing")
        .agg(F.sum("cases").alias("cases"))
        .filter("cases > 0")
    )


def _count_array_elements(
    df: DataFrame, array_col: str, key_col: str, count_col: str
) -> DataFrame:
    return (
        df.select(explode(array_col).alias(key_col))
        .groupBy(key_col)
        .agg(count("*").alias(count_col))
    )


def _with_counts(
    catalogue: DataFrame, join_key: str, *count_dfs: DataFrame
) -> DataFrame:
    return reduce(
        lambda acc, df: acc.join(df, join_key, "left"), count_dfs, catalogue
    ).fillna(0)


def _id_array(ids: list[int]) -> Column:
    return lit(np.array(ids, dtype=np.int64))

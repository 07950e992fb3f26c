"""Reporting views of the skill graph: requirements, profiles and gaps. Arrays are sorted by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    get,
    isnotnull,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from semestra.operators.division import find_missing_items
from semestra.skills import model
from semestra.skills.graph import SkillGraph
from semestra.skills.model import LinkKind
from semestra.sources.scratch import materialise


def collect_requirements(graph: SkillGraph, link: LinkKind) -> DataFrame:
    """Return each competency or position with the ids and names of its requirements."""
    rules = graph.rules(link).withColumnRenamed("required", f"{link.object.kind}_ids")
    rules_with_names = graph.with_names(rules, link.object)
    return graph.read(link.subject.table).join(rules_with_names, link.subject.id)


def knowledge_map(graph: SkillGraph) -> DataFrame:
    """Return each employee's knowledge count and names, with an empty array if they have none."""
    employees = graph.people().withColumn("knowledge_count", size("knowledge_ids"))
    return graph.with_names(employees, model.KNOWLEDGE).select(
        "employee_id",
        model.EMPLOYEE.label().alias("full_name"),
        "knowledge_count",
        "knowledge_names",
    )


def build_employee_profiles(graph: SkillGraph) -> DataFrame:
    """Return the names of each employee's knowledge items, competencies and eligible positions."""
    return graph.with_names(graph.qualified(), *model.CATALOGUES).select(
        "employee_id",
        model.EMPLOYEE.label().alias("full_name"),
        *(f"{node.kind}_names" for node in model.CATALOGUES),
    )


def competency_gaps(graph: SkillGraph) -> DataFrame:
    """Return the attainment status and missing knowledge for every employee-competency pair."""
    rules = graph.rules(model.REQUIRES_KNOWLEDGE)
    gaps = find_missing_items(graph.knowledge_sets(), "knowledge_ids", rules)
    return gaps.select(
        "employee_id",
        "competency_id",
        (size("missing") == 0).alias("attained"),
        col("missing").alias("missing_knowledge"),
    )


def position_gaps(graph: SkillGraph) -> DataFrame:
    """Return the qualification status and missing competencies for every employee-position pair."""
    employees = graph.competent().select("employee_id", "competency_ids")
    gaps = find_missing_items(
        employees, "competency_ids", graph.rules(model.REQUIRES_COMPETENCY)
    )
    return gaps.select(
        "employee_id",
        "position_id",
        (size("missing") == 0).alias("qualifies"),
        col("missing").alias("missing_competencies"),
    )


def build_gap_report(
    graph: SkillGraph, employees: DataFrame, link: LinkKind
) -> DataFrame:
    """Report the ids and names of each employee's unmet requirements per competency or position."""
    ids_col = f"{link.object.kind}_ids"
    names_col = f"{link.object.kind}_names"
    rules = materialise(
        collect_requirements(graph, link).withColumnRenamed(ids_col, "required")
    )
    gaps = find_missing_items(
        employees.select("employee_id", "full_name", ids_col), ids_col, rules
    )
    missing_names = F.filter(
        names_col, lambda _, i: array_contains("missing", get("required", i))
    )
    return gaps.select(
        "employee_id",
        model.EMPLOYEE.label().alias("full_name"),
        link.subject.id,
        link.subject.label().alias(link.subject.name),
        col("missing").alias("missing_ids"),
        missing_names.alias("missing_names"),
    )


def collect_employee_knowledge(employees: DataFrame) -> DataFrame:
    """Group raw employee records by id and name, collecting knowledge ids as a list and a set.

    Duplicates are shuffled as counts and expanded only in the final projection.
    """
    group_cols = ["employee_id", "full_name"]
    knowledge_counts = (
        employees.dropna(subset=group_cols)
        .groupBy(*group_cols, "knowledge_id")
        .agg(count("*").cast("int").alias("copies"))
    )
    entry = when(isnotnull("knowledge_id"), struct("knowledge_id", "copies"))
    grouped = knowledge_counts.groupBy(*group_cols).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    repeated_ids = transform(
        "entries", lambda x: array_repeat(x.knowledge_id, x.copies)
    )
    return grouped.select(
        *group_cols,
        flatten(repeated_ids).alias("knowledge_list"),
        col("entries.knowledge_id").alias("knowledge_set"),
    )

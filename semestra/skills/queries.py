"""Entry points for the skill jobs and reports. Each takes a SparkSession and an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, isnull, lit

from semestra.skills import (
    closure,
    edits,
    model,
    ontology,
    patterns,
    planning,
    profiles,
    review,
    store,
)
from semestra.skills.graph import SkillGraph
from semestra.sources.namespace import Namespace
from semestra.sources.scratch import new_scratch_path
from semestra.sources.tables import read_table


def load_skill_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six skill tables as CSV, load them as a graph and return its nodes and links."""
    export_dir = new_scratch_path(spark, "export")
    namespace = Namespace.scratch(spark, "skills")
    store.export_files(SkillGraph.open(spark, data_dir), export_dir)
    store.import_files(export_dir, namespace)
    return store.read_graph_rows(namespace)


def skill_graph_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the graph tables affected by edits, merge the edits and return their outcomes."""
    graph = SkillGraph.open(spark, data_dir)
    namespace = Namespace.scratch(spark, "skills")
    namespace.publish(
        replace=store.get_graph_tables(graph, requirements=(model.REQUIRES_COMPETENCY,))
    )
    edits.apply_edits(read_table(spark, data_dir, "skill_edits"), namespace)
    return edits.read_edit_outcomes(namespace)


def skill_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive and store every employee's competencies and positions after applying edits."""
    namespace = Namespace.scratch(spark, "skills")
    closure.store_closure(_load_edited_graph(spark, data_dir), namespace)
    return closure.read_derived_links(namespace)


def stored_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive positions before and after the edits, and flag which stored links are still valid."""
    namespace = Namespace.scratch(spark, "skills")
    link = model.CAN_HOLD_POSITION
    closure.store_closure(SkillGraph.open(spark, data_dir), namespace)
    first_run_links = namespace.read(link.table).withColumn("run", lit(1))
    closure.store_closure(_load_edited_graph(spark, data_dir), namespace)
    links = namespace.read(link.table).join(first_run_links, list(link.ends), "left")
    return links.join(
        namespace.read(closure.WARNINGS_TABLE), list(link.ends), "left"
    ).select(
        *link.ends,
        coalesce("run", lit(2)).alias("stored_by_run"),
        isnull("missing_competencies").alias("founded"),
        coalesce("missing_competencies", array()).alias("missing_competencies"),
    )


def skill_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full skills review from exported files and summarise its reports per employee."""
    export_dir = new_scratch_path(spark, "export")
    namespace = Namespace.scratch(spark, "review")
    store.export_files(SkillGraph.open(spark, data_dir), export_dir)
    review.run_review(export_dir, read_table(spark, data_dir, "skill_edits"), namespace)
    return review.summary(namespace)


def skill_ontology_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph and its derived links as N-Triples, and read the triples back."""
    namespace = Namespace.scratch(spark, "ontology")
    ontology.export(SkillGraph.open(spark, data_dir), namespace)
    return ontology.read_triples(namespace)


def skill_reference_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations in the skill tables."""
    return store.find_reference_violations(SkillGraph.open(spark, data_dir))


def assignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who lack competencies for their assigned positions after applying edits."""
    assignments = read_table(spark, data_dir, "position_assignments")
    return closure.find_unqualified_assignments(
        _load_edited_graph(spark, data_dir), assignments
    )


def edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who gain or lose eligibility for a position through the pending edits."""
    pending_edits = read_table(spark, data_dir, "skill_edits")
    return closure.compute_edit_impact(SkillGraph.open(spark, data_dir), pending_edits)


def employee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each employee's knowledge, competency and position names after applying edits."""
    return profiles.build_employee_profiles(_load_edited_graph(spark, data_dir))


def competency_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each employee's missing knowledge per competency after applying edits."""
    return profiles.competency_gaps(_load_edited_graph(spark, data_dir))


def position_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each employee's missing competencies per position after applying edits."""
    return profiles.position_gaps(_load_edited_graph(spark, data_dir))


def knowledge_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each employee's knowledge items by name."""
    return profiles.knowledge_map(SkillGraph.open(spark, data_dir))


def competency_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the knowledge that each competency requires."""
    return profiles.collect_requirements(
        SkillGraph.open(spark, data_dir), model.REQUIRES_KNOWLEDGE
    )


def position_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the competencies that each position requires after applying edits."""
    return profiles.collect_requirements(
        _load_edited_graph(spark, data_dir), model.REQUIRES_COMPETENCY
    )


def employee_knowledge_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw employee records to one row per id and name."""
    return profiles.collect_employee_knowledge(read_table(spark, data_dir, "employees"))


def nearest_position_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each employee's closest new position and the knowledge they are missing for it."""
    return planning.nearest_position_plan(SkillGraph.open(spark, data_dir))


def assignment_training_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the knowledge employees lack for their assigned positions after applying edits."""
    assignments = read_table(spark, data_dir, "position_assignments")
    return planning.assignment_training_plan(
        _load_edited_graph(spark, data_dir), assignments
    )


def knowledge_for_all_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List what each employee must learn to qualify for every position."""
    return planning.knowledge_for_all_positions(SkillGraph.open(spark, data_dir))


def position_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assigned, qualified and nearly qualified employees for each position."""
    assignments = read_table(spark, data_dir, "position_assignments")
    return planning.position_supply(SkillGraph.open(spark, data_dir), assignments)


def knowledge_unlock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each knowledge item by the competencies and positions it alone would unlock."""
    return planning.knowledge_unlock_value(SkillGraph.open(spark, data_dir))


def training_programme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten knowledge items to teach company-wide."""
    return planning.plan_training_programme(SkillGraph.open(spark, data_dir))


def covering_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small team that covers every competency held by any employee."""
    return planning.select_covering_team(SkillGraph.open(spark, data_dir))


def approx_employee_substitute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a substitute with similar knowledge for each employee, using approximate search."""
    return patterns.find_employee_substitutes(SkillGraph.open(spark, data_dir))


def knowledge_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between knowledge items."""
    return patterns.mine_association_rules(SkillGraph.open(spark, data_dir))


def _load_edited_graph(spark: SparkSession, data_dir: str) -> SkillGraph:
    return SkillGraph.open(spark, data_dir).edited(
        read_table(spark, data_dir, "skill_edits")
    )

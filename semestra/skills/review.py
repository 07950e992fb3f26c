"""Skills review pipeline: import the six files, apply edits, derive links and publish reports."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from semestra.skills import closure, model, profiles, store
from semestra.skills.graph import SkillGraph
from semestra.sources.namespace import Namespace

KNOWLEDGE_MAP = "knowledge_map"
PROFILES = "employee_profiles"
COMPETENCY_GAPS = "competency_gaps"
POSITION_GAPS = "position_gaps"


def run_review(input_dir: str, edits: DataFrame, target: Namespace) -> None:
    """Import the graph, apply the edits, derive and validate links, and overwrite the six reports.

    The competency requirements and the knowledge map reflect the graph before the edits.
    """
    store.import_files(input_dir, target)
    original_graph = SkillGraph.open(target.spark, target.location)
    target.publish(
        replace={
            "competency_requirements": profiles.collect_requirements(
                original_graph, model.REQUIRES_KNOWLEDGE
            ),
            KNOWLEDGE_MAP: profiles.knowledge_map(original_graph),
        }
    )
    target.publish(replace=store.get_graph_tables(original_graph.edited(edits)))
    edited_graph = SkillGraph.open(target.spark, target.location)
    closure.store_closure(edited_graph, target)
    target.publish(
        replace={
            "position_requirements": profiles.collect_requirements(
                edited_graph, model.REQUIRES_COMPETENCY
            ),
            PROFILES: profiles.build_employee_profiles(edited_graph),
            COMPETENCY_GAPS: profiles.build_gap_report(
                edited_graph, edited_graph.people(), model.REQUIRES_KNOWLEDGE
            ),
            POSITION_GAPS: profiles.build_gap_report(
                edited_graph, edited_graph.competent(), model.REQUIRES_COMPETENCY
            ),
        }
    )


def summary(namespace: Namespace) -> DataFrame:
    """Return per-employee knowledge, competency, position and gap counts from stored reports."""

    def count_gaps(table: str, count_col: str) -> DataFrame:
        per_employee = namespace.read(table).groupBy("employee_id")
        return per_employee.agg(F.sum(size("missing_ids")).cast("int").alias(count_col))

    profile_counts = namespace.read(PROFILES).select(
        "employee_id",
        size("knowledge_names").alias("known"),
        size("competency_names").alias("competencies"),
        size("position_names").alias("positions"),
    )
    known_before = col("knowledge_count").alias("known_before")
    original_counts = namespace.read(KNOWLEDGE_MAP).select("employee_id", known_before)
    gap_tables = {"knowledge_gaps": COMPETENCY_GAPS, "competency_gaps": POSITION_GAPS}
    return reduce(
        lambda acc, count_col: acc.join(
            count_gaps(gap_tables[count_col], count_col), "employee_id", "left"
        ),
        gap_tables,
        original_counts.join(profile_counts, "employee_id", "right"),
    ).fillna(0, list(gap_tables))

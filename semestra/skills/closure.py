"""Derive links from employees to their competencies and eligible positions.

Competencies derive from knowledge and positions from competencies, so the closure takes two steps.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    create_map,
    explode,
    isnull,
    lit,
    size,
)

from semestra.operators.constraints import ConstraintError
from semestra.operators.sizing import broadcast_if_small
from semestra.operators.upsert import filter_new_keys
from semestra.skills import model
from semestra.skills.graph import SkillGraph
from semestra.sources.namespace import Namespace, Tables
from semestra.sources.scratch import materialise

DERIVED_LINK_KINDS = (model.HAS_COMPETENCY, model.CAN_HOLD_POSITION)
WARNINGS_TABLE = "unfounded_positions"

log = logging.getLogger(__name__)


def store_closure(graph: SkillGraph, target: Namespace) -> None:
    """Derive all links, append the new ones to the link tables, and validate every position link.

    Links are never deleted. An existing position link whose employee no longer meets the
    requirements is written to ``WARNINGS_TABLE`` with its ``missing_competencies``. A new link
    that fails the same check raises ``ConstraintError``.
    """
    derived = materialise(
        graph.qualified().select("employee_id", "competency_ids", "position_ids")
    )
    existing_links, new_links = {}, {}
    for link in DERIVED_LINK_KINDS:
        target_id = explode(f"{link.object.kind}_ids").alias(link.object.id)
        links = derived.select("employee_id", target_id)
        existing_links[link] = target.read(link.table, if_absent=links.schema)
        new_links[link.table] = filter_new_keys(existing_links[link], links, link.ends)

    existing = existing_links[model.CAN_HOLD_POSITION]
    new = new_links[model.CAN_HOLD_POSITION.table]
    holders = existing.union(new).join(derived, "employee_id", "left")
    competency_ids = coalesce("competency_ids", array())
    unqualified = filter_unqualified_holders(
        graph, holders.withColumn("competency_ids", competency_ids)
    )

    def audit_positions(written: Tables) -> None:
        if written[WARNINGS_TABLE].isEmpty():
            return
        if new_violation := filter_new_keys(
            existing, written[WARNINGS_TABLE], model.CAN_HOLD_POSITION.ends
        ).first():
            raise ConstraintError(
                f"a derived position lacks a competency: {new_violation.asDict()}"
            )
        count = written[WARNINGS_TABLE].count()
        log.warning(
            "%d stored positions lack a competency; see %s", count, WARNINGS_TABLE
        )

    target.publish(
        append=new_links,
        replace={WARNINGS_TABLE: unqualified},
        audits=[audit_positions],
    )


def read_derived_links(namespace: Namespace) -> DataFrame:
    """Return the union of the stored competency and position links."""
    tables = namespace.read_all()
    links = [
        tables[link.table].select("employee_id", lit(link.kind), link.object.id)
        for link in DERIVED_LINK_KINDS
    ]
    return reduce(DataFrame.union, links).toDF("employee_id", "relation", "target_id")


def filter_unqualified_holders(graph: SkillGraph, holders: DataFrame) -> DataFrame:
    """Return the position holders who lack at least one required competency.

    ``holders`` must have ``employee_id``, ``competency_ids`` and ``position_id`` columns.
    """
    rules = broadcast_if_small(graph.rules(model.REQUIRES_COMPETENCY))
    competency_gaps = holders.join(rules, "position_id").select(
        "employee_id",
        "position_id",
        size("required").alias("required"),
        array_except("required", "competency_ids").alias("missing_competencies"),
    )
    return competency_gaps.filter(size("missing_competencies") > 0)


def find_unqualified_assignments(
    graph: SkillGraph, assignments: DataFrame
) -> DataFrame:
    """Find employees assigned to a position without all of its required competencies."""
    valid_assignments = graph.catalogued(assignments, model.POSITION).distinct()
    return filter_unqualified_holders(
        graph, graph.competent().join(valid_assignments, "employee_id")
    )


def compute_edit_impact(graph: SkillGraph, edits: DataFrame) -> DataFrame:
    """Compute the position eligibility each employee would gain or lose if the edits were applied."""
    before = graph.qualified().select(
        "employee_id", col("position_ids").alias("before")
    )
    joined = graph.edited(edits).qualified().join(before, "employee_id", "left")
    previous_ids = coalesce("before", array())
    changes = create_map(
        *(lit("gained"), array_except("position_ids", previous_ids)),
        *(lit("lost"), array_except(previous_ids, "position_ids")),
    )
    return joined.select("*", explode(changes).alias("effect", "positions")).select(
        "employee_id",
        explode("positions").alias("position_id"),
        "effect",
        isnull("before").alias("new_employee"),
    )

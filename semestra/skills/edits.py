"""Insert-only merge of edits into the stored skill graph. Facts are never updated or deleted."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnull, lit, when

from semestra.operators.joins import join_key_aggregates
from semestra.operators.upsert import filter_new_keys
from semestra.skills import model
from semestra.skills.graph import SkillGraph
from semestra.sources.namespace import Namespace, Tables
from semestra.sources.scratch import materialise

EDIT_LOG = "edit_log"
QUARANTINE = "rejected_edits"
APPLIED = "applied"
REPEAT = "repeat"
PRESENT = "present"
REJECTED = "rejected"

# Maps each edit kind to its target table and the key columns that identify the fact it adds.
EDIT_TARGETS = {
    model.ADD_EMPLOYEE: (model.EMPLOYEE.table, (model.EMPLOYEE.id,)),
    model.ADD_KNOWLEDGE: (model.HAS_KNOWLEDGE.table, model.HAS_KNOWLEDGE.ends),
    model.ADD_REQUIREMENT: (
        model.REQUIRES_COMPETENCY.table,
        model.REQUIRES_COMPETENCY.ends,
    ),
}


def apply_edits(edits: DataFrame, namespace: Namespace) -> None:
    """Insert new facts, log accepted edits and quarantine rejected ones in a single publish.

    Edits that are already logged are skipped on replay. Quarantined edits are retried on every
    run, since a knowledge edit can arrive before the employee it references.
    """
    tables = namespace.read_all()
    if EDIT_LOG in tables:
        retry_edits = filter_new_keys(edits, tables[QUARANTINE], ["edit_id"])
        edits = filter_new_keys(tables[EDIT_LOG], edits, ["edit_id"]).unionByName(
            retry_edits
        )

    classified = materialise(with_outcome(edits, tables))
    outcome = col("outcome")
    inserts = {
        table: _filter_by_kind(classified, kind)
        .filter(outcome == APPLIED)
        .select(*tables[table].columns)
        for kind, (table, _) in EDIT_TARGETS.items()
    }
    accepted = classified.filter(outcome != REJECTED).select(
        "edit_id", "edit_kind", "outcome"
    )
    namespace.publish(
        append={**inserts, EDIT_LOG: accepted},
        replace={QUARANTINE: classified.filter(outcome == REJECTED).drop("outcome")},
    )


def read_edit_outcomes(namespace: Namespace) -> DataFrame:
    """Return the outcome of every submitted edit, including quarantined ones."""
    tables = namespace.read_all()
    rejected = tables[QUARANTINE].select(
        "edit_id", "edit_kind", lit(REJECTED).alias("outcome")
    )
    return tables[EDIT_LOG].unionByName(rejected)


def with_outcome(edits: DataFrame, tables: Tables) -> DataFrame:
    """Add an ``outcome`` column that classifies each edit against the stored graph.

    An edit is ``rejected`` if its fact is invalid, ``present`` if the fact is already in the graph,
    ``repeat`` if it duplicates an earlier edit, and ``applied`` otherwise. Each distinct fact is
    looked up once.
    """
    fact_key = coalesce(
        *(when(col("edit_kind") == kind, _fact_key(kind)) for kind in EDIT_TARGETS)
    )
    outcome = (
        when(isnull("first_edit"), REJECTED)
        .when(col("is_present"), PRESENT)
        .when(col("edit_id") > col("first_edit"), REPEAT)
        .otherwise(APPLIED)
    )
    keyed_edits = edits.withColumn("fact", fact_key)
    joined = join_key_aggregates(
        keyed_edits, _get_valid_facts(edits, tables), ["edit_kind", "fact"], "left"
    )
    return joined.select(*edits.columns, outcome.alias("outcome"))


def _get_valid_facts(edits: DataFrame, tables: Tables) -> DataFrame:
    """Return the distinct facts with valid foreign keys, adding ``first_edit`` and ``is_present``."""
    graph = SkillGraph(tables.__getitem__)
    new_employees = (
        _filter_by_kind(edits, model.ADD_EMPLOYEE).select("employee_id").distinct()
    )
    employees = tables[model.EMPLOYEE.table].select("employee_id").union(new_employees)

    def get_facts(kind: str, table: str, key_columns: tuple[str, ...]) -> DataFrame:
        candidates = _filter_by_kind(edits, kind).dropna(subset=key_columns)
        for node in model.CATALOGUES:
            if node.id in key_columns:
                candidates = graph.catalogued(candidates, node)
        facts = candidates.groupBy("edit_kind", *key_columns).agg(
            F.min("edit_id").alias("first_edit")
        )
        if kind == model.ADD_KNOWLEDGE:
            facts = facts.join(employees, "employee_id", "left_semi")
        existing = tables[table].select(*key_columns, lit(True).alias("is_present"))
        return facts.join(existing, list(key_columns), "left").select(
            "edit_kind", _fact_key(kind).alias("fact"), "first_edit", "is_present"
        )

    return reduce(
        DataFrame.union,
        (get_facts(kind, *target) for kind, target in EDIT_TARGETS.items()),
    )


def _fact_key(kind: str) -> Column:
    _, key_columns = EDIT_TARGETS[kind]
    return array(*key_columns)


def _filter_by_kind(edits: DataFrame, kind: str) -> DataFrame:
    return edits.filter(col("edit_kind") == kind)

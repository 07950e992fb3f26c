"""Streaming job that awards competencies once employees acquire all the required knowledge.

For each employee and competency, the state holds the time each required item was learned. Prior
knowledge is loaded into the state once, in the first batch, so later batches only update the
entries affected by their own edits.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_remove,
    col,
    posexplode,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from semestra.functions.weeks import timestamp_ntz_literal
from semestra.operators.sizing import broadcast_if_small
from semestra.skills import model
from semestra.skills.graph import SkillGraph
from semestra.sources.namespace import Namespace, Tables
from semestra.streaming.sinks import UpsertTable, keep_latest_by_key

AWARDS = UpsertTable("competency_awards", keep_latest_by_key(model.HAS_COMPETENCY.ends))
STAFF = "award_staff"
KNOWN_BEFORE = "award_known_before"
REQUIRED_ITEMS = "award_required_items"


def start_awards_stream(
    edits: DataFrame, graph: SkillGraph, target: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Update ``AWARDS`` from a stream of skill edits, using a graph snapshot from the first run.

    An award's timestamp is when the last missing item was learned, using the earliest edit for
    each item. A late-arriving edit can therefore backdate an award, but never duplicates it.
    """
    if not target.has(STAFF):
        target.publish(replace=_build_initial_snapshot(graph))
    (folder,) = target.folders(KNOWN_BEFORE)
    min_timestamp = timestamp_ntz_literal(datetime.min)
    prior_knowledge = target.spark.readStream.schema(
        target.schema(KNOWN_BEFORE)
    ).parquet(folder)
    knowledge_edits = edits.filter(col("edit_kind") == model.ADD_KNOWLEDGE)
    required_items = target.read(REQUIRED_ITEMS)
    slots = range(required_items.agg(F.max("needed")).first()[0] or 1)
    earliest_times = (
        F.min(when(col("slot") == slot, col("edited_at"))) for slot in slots
    )
    progress = (
        knowledge_edits.select(*model.HAS_KNOWLEDGE.ends, "edited_at")
        .unionByName(prior_knowledge.withColumn("edited_at", min_timestamp))
        .join(broadcast_if_small(required_items), "knowledge_id")
        .groupBy(*model.HAS_COMPETENCY.ends, "needed")
        .agg(array_compact(array(*earliest_times)).alias("times"))
    )
    completed = progress.filter(size("times") == col("needed")).select(
        *model.HAS_COMPETENCY.ends,
        size(array_remove("times", min_timestamp)).alias("items_learned"),
        array_max("times").alias("awarded_at"),
    )
    awarded = completed.filter("items_learned > 0").join(
        target.read(STAFF), "employee_id"
    )
    return AWARDS.follow(awarded, target, interval)


def _build_initial_snapshot(graph: SkillGraph) -> Tables:
    employees = graph.knowledge_sets()
    rules = graph.rules(model.REQUIRES_KNOWLEDGE)
    required = posexplode("required").alias("slot", "knowledge_id")
    return {
        STAFF: employees.select("employee_id"),
        KNOWN_BEFORE: employees.selectExpr(
            "employee_id", "explode(knowledge_ids) AS knowledge_id"
        ),
        REQUIRED_ITEMS: rules.select(
            "competency_id", size("required").alias("needed"), required
        ),
    }

"""Recommend knowledge items to employees using item-based collaborative filtering.

An item's score for an employee is its weighted share among all employees, plus its mean uplift
over the items the employee knows. Uplift is the conditional share given a known item minus the
overall share. Only pairs with a lift above ``MIN_LIFT`` contribute, which keeps the model sparse.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_intersect,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from semestra.models.holdout import report
from semestra.operators.joins import cross_join_catalogue
from semestra.operators.ranking import top_n_per_group
from semestra.operators.sizing import broadcast_if_small, repartition_for_fanout
from semestra.skills import model
from semestra.skills.graph import SkillGraph
from semestra.sources.namespace import Namespace
from semestra.sources.scratch import materialise

ITEMS = "knowledge_shares"
ASSOCIATIONS = "knowledge_associations"
MIN_LIFT = 2.0


def recommend(graph: SkillGraph, target: Namespace, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` items that each employee does not know yet, ranked by score."""
    profiles = graph.knowledge_sets().selectExpr(
        "employee_id",
        "CAST(array() AS array<bigint>) AS hidden",
        "knowledge_ids AS visible",
    )
    return _fit_and_recommend(
        graph, _filter_nonempty_profiles(profiles), target, top_n
    ).drop("hit")


def evaluate(graph: SkillGraph, target: Namespace, top_n: int = 5) -> DataFrame:
    """Evaluate ``recommend`` on a holdout set; ``hit`` flags recommended items that were held out.

    An item is held out for an employee if both ids end in the same digit. The model is trained on
    the remaining items only. The hit count is reported alongside that of a popularity baseline.
    """
    employee_last_digit = F.abs(col("employee_id") % 10)
    held_out = F.filter(
        "knowledge_ids", lambda item: F.abs(item % 10) == employee_last_digit
    )
    profiles = _filter_nonempty_profiles(
        graph.knowledge_sets()
        .withColumn("hidden", held_out)
        .select(
            "employee_id",
            "hidden",
            array_except("knowledge_ids", "hidden").alias("visible"),
        )
    )
    recommendations = materialise(_fit_and_recommend(graph, profiles, target, top_n))
    baseline = _with_top_candidates(profiles, target.read(ITEMS), "known_by", top_n)
    baseline_hits = baseline.agg(
        F.sum(size(array_intersect("leaders", "hidden")))
    ).first()[0]
    metrics = {
        "hits": recommendations.filter("hit").count(),
        "hits_of_most_common": baseline_hits,
    }
    report(target, "recommendations", metrics)
    return recommendations


def compute_item_popularity(profiles: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each item's employee count (``known_by``), total ``weight`` and weighted ``share``."""
    weighted = _with_employee_weights(profiles)
    item_stats = (
        weighted.select(explode("visible").alias("knowledge_id"), "weight")
        .groupBy("knowledge_id")
        .agg(count("*").alias("known_by"), F.sum("weight").alias("weight"))
        .withColumn("share", col("weight") / weighted.agg(F.sum("weight")).scalar())
    )
    return (
        catalogue.select("knowledge_id")
        .join(item_stats, "knowledge_id", "left")
        .fillna(0)
    )


def compute_item_associations(profiles: DataFrame, item_stats: DataFrame) -> DataFrame:
    """Compute the uplift in share (``extra``) of ``knowledge_id`` among those who know ``given``.

    The aggregation is keyed by item pair, so partial aggregation bounds each task's shuffle output
    by the number of catalogue pairs, regardless of the number of employees.
    """
    cooccurrences = (
        _with_employee_weights(profiles)
        .withColumn("given", explode("visible"))
        .withColumn("knowledge_id", explode(array_remove("visible", col("given"))))
        .groupBy("given", "knowledge_id")
        .agg(F.sum("weight").alias("joint"))
    )
    antecedents = item_stats.select(col("knowledge_id").alias("given"), "weight")
    conditional_share = col("joint") / col("weight")
    share = col("share")
    return (
        cooccurrences.join(antecedents, "given")
        .join(item_stats.select("knowledge_id", "share"), "knowledge_id")
        .filter(conditional_share > MIN_LIFT * share)
        .select("given", "knowledge_id", (conditional_share - share).alias("extra"))
    )


def _filter_nonempty_profiles(profiles: DataFrame) -> DataFrame:
    return materialise(profiles).filter(size("visible") > 0)


def _fit_and_recommend(
    graph: SkillGraph, profiles: DataFrame, target: Namespace, top_n: int
) -> DataFrame:
    item_stats = materialise(
        compute_item_popularity(profiles, graph.read(model.KNOWLEDGE.table))
    )
    target.publish(
        replace={
            ITEMS: item_stats,
            ASSOCIATIONS: compute_item_associations(profiles, item_stats),
        }
    )
    return _select_top_items(profiles, item_stats, target.read(ASSOCIATIONS), top_n)


def _select_top_items(
    profiles: DataFrame, item_stats: DataFrame, associations: DataFrame, top_n: int
) -> DataFrame:
    """Return the exact top N by score. Items with no uplift qualify only if top-ranked by share."""
    joined = (
        _with_top_candidates(
            repartition_for_fanout(profiles, "employee_id"), item_stats, "share", top_n
        )
        .withColumn("given", explode(array_append("visible", None)))
        .join(broadcast_if_small(associations), "given", "left")
    )
    candidates = when(isnull("given"), col("leaders")).otherwise(array("knowledge_id"))
    item = col("knowledge_id")
    scored = (
        joined.withColumn("knowledge_id", explode(candidates))
        .filter(~array_contains("visible", item))
        .groupBy(
            "employee_id", "knowledge_id", array_contains("hidden", item).alias("hit")
        )
        .agg(F.sum(coalesce("extra", lit(0.0)) / size("visible")).alias("extra"))
        .join(
            broadcast_if_small(item_stats.select("knowledge_id", "share")),
            "knowledge_id",
        )
    )
    order_by = [desc(col("share") + col("extra")), "knowledge_id"]
    top_items = top_n_per_group(scored, ["employee_id"], order_by, top_n)
    return top_items.select("employee_id", "place", "knowledge_id", "hit")


def _with_employee_weights(profiles: DataFrame) -> DataFrame:
    """Weight employees by inverse item count, as broad profiles are weak evidence for any pair."""
    return profiles.withColumn("weight", 1 / size("visible"))


def _with_top_candidates(
    profiles: DataFrame, item_stats: DataFrame, metric_col: str, top_n: int
) -> DataFrame:
    """Add ``leaders``: the ``top_n`` items by ``metric_col``, excluding those in ``visible``."""
    sorted_items = sort_array(collect_list(struct(-col(metric_col), "knowledge_id")))
    ranking = item_stats.agg(sorted_items["knowledge_id"].alias("ranking"))
    candidates = F.slice("ranking", 1, size("visible") + top_n)
    top_items = F.slice(array_except(candidates, "visible"), 1, top_n)
    return (
        cross_join_catalogue(profiles, ranking)
        .withColumn("leaders", top_items)
        .drop("ranking")
    )

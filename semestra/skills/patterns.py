"""Similarity search and association rule mining over employee knowledge sets."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    col,
    concat,
    count,
    explode,
    lit,
    size,
)

from semestra.functions.arithmetic import meets_min_ratio
from semestra.operators.division import find_near_matches
from semestra.operators.similarity import HASHES_PER_BAND, find_similar_sets
from semestra.operators.sizing import repartition_for_fanout
from semestra.skills.graph import SkillGraph
from semestra.sources.scratch import materialise


def find_employee_substitutes(
    graph: SkillGraph,
    min_similarity: Fraction = Fraction(3, 5),
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Find one substitute per employee whose knowledge similarity is at least ``min_similarity``.

    Every match is verified exactly, but about 1% of matches near the threshold may be missed.
    Increase ``hashes_per_band`` by one for every tenfold growth beyond a million employees.
    """
    knowledge_sets = (
        graph.knowledge_sets().toDF("id", "items").filter(size("items") > 0)
    )
    matches = find_similar_sets(knowledge_sets, min_similarity, hashes_per_band)
    return matches.toDF("employee_id", "substitute_id", "similarity")


def mine_association_rules(
    graph: SkillGraph,
    min_support: Fraction = Fraction(1, 50),
    min_confidence: Fraction = Fraction(3, 5),
    max_premise_size: int = 2,
) -> DataFrame:
    """Mine ``premise`` -> ``conclusion`` rules with their support count, confidence and lift."""
    baskets = materialise(
        graph.knowledge_sets()
        .filter(size("knowledge_ids") > 0)
        .groupBy("knowledge_ids")
        .agg(count("*").alias("people"))
    )
    employee_count = baskets.agg(F.sum("people")).first()[0]
    itemsets = _mine_frequent_itemsets(
        baskets, employee_count, min_support, max_premise_size + 1
    )

    rules = (
        itemsets.withColumn("conclusion", explode("items"))
        .withColumn("premise", array_except("items", array("conclusion")))
        .withColumn("concluded", array("conclusion"))
        .join(itemsets.toDF("premise", "with_premise"), "premise")
        .join(itemsets.toDF("concluded", "with_conclusion"), "concluded")
        .filter(meets_min_ratio(col("employees"), col("with_premise"), min_confidence))
    )
    confidence = col("employees") / col("with_premise")
    lift = confidence / (col("with_conclusion") / lit(employee_count))
    return rules.select(
        "premise",
        "conclusion",
        "employees",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, employee_count: int | None, min_support: Fraction, max_size: int
) -> DataFrame:
    """Mine frequent itemsets of up to ``max_size`` items with an Apriori-style level-wise search.

    Only frequent itemsets are extended, and only within the baskets that contain them. FP-growth
    has no size limit and would enumerate every subset of a profile that many employees share.
    """
    baskets = repartition_for_fanout(baskets, "knowledge_ids")
    matched_baskets = baskets.withColumn("required", array().cast("array<bigint>"))
    levels = []
    for _ in range(max_size):
        candidates = matched_baskets.withColumn(
            "item", explode("knowledge_ids")
        ).filter((size("required") == 0) | (col("item") > array_max("required")))
        support_counts = candidates.groupBy("required", "item").agg(
            F.sum("people").alias("employees")
        )
        frequent = support_counts.filter(
            meets_min_ratio(col("employees"), lit(employee_count), min_support)
        )
        items = concat("required", array("item")).alias("items")
        levels.append(materialise(frequent.select(items, "employees")))
        prefixes = levels[-1].select(col("items").alias("required"))
        matched_baskets = find_near_matches(
            baskets, "knowledge_ids", prefixes, max_missing=0
        )
    return reduce(DataFrame.union, levels)

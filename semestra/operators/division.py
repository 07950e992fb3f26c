"""Relational division: find the entities that satisfy a rule and the items that others are missing.

An *entity* is a row with an array of distinct item ids. A *rule* is a row with the sorted array
``required``. The first column of each is its id. A rule with no requirements matches every entity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_intersect,
    col,
    collect_list,
    explode,
    explode_outer,
    first,
    get,
    size,
    sort_array,
    when,
)

from semestra.operators.joins import cross_join_catalogue
from semestra.operators.sizing import broadcast_if_small, repartition_for_fanout


def find_near_matches(
    entities: DataFrame, items_col: str, rules: DataFrame, max_missing: int
) -> DataFrame:
    """Return entity-rule pairs that lack at most ``max_missing`` items, listed in ``missing``.

    A matching entity has at least one of any ``max_missing + 1`` required items. Rules are indexed
    by that many items, so an equi-join on items finds the candidates without a cross join.
    """
    candidates = _candidates(
        entities, items_col, rules, _index_items(max_missing), "inner"
    )
    return candidates.filter(size("missing") <= max_missing)


def find_partial_matches(
    entities: DataFrame, items_col: str, rules: DataFrame
) -> DataFrame:
    """Return entity-rule pairs that share at least one item, with the ``missing`` items."""
    nonempty_rules = rules.filter(size("required") > 0)
    return _candidates(entities, items_col, nonempty_rules, col("required"), "inner")


def with_matched_rules(
    entities: DataFrame, items_col: str, rules: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, an ascending array of the ids of the rules that each entity satisfies.

    If the entities are partitioned by id, that partitioning is preserved and no shuffle is added.
    """
    id_col, *other_cols = entities.columns
    matched_ids = collect_list(when(size("missing") == 0, col(rules.columns[0])))
    return (
        _candidates(entities, items_col, rules, _index_items(max_missing=0), "left")
        .groupBy(id_col)
        .agg(
            *(first(name).alias(name) for name in other_cols),
            sort_array(matched_ids).alias(output_col)
        )
    )


def find_missing_items(
    entities: DataFrame, items_col: str, rules: DataFrame
) -> DataFrame:
    """Return every entity-rule pair, satisfied or not, with the ``missing`` items."""
    pairs = cross_join_catalogue(
        repartition_for_fanout(entities, entities.columns[0]), rules
    )
    return pairs.withColumn("missing", array_except("required", items_col))


def _index_items(max_missing: int) -> Column:
    """Return the items to index a rule by, or null if it is short enough to match every entity."""
    count = max_missing + 1
    return when(size("required") >= count, F.slice("required", -count, count))


def _candidates(
    entities: DataFrame, items_col: str, rules: DataFrame, index_items: Column, how: str
) -> DataFrame:
    """Join entities to the rules indexed by any of their items, once per entity-rule pair.

    Every entity also probes with a null key, which matches the rules that have no index items. In a
    left join, that probe also retains entities that match no rule.
    """
    rule_index = rules.withColumn("anchors", index_items).withColumn(
        "anchor", explode_outer("anchors")
    )
    probes = entities.withColumn("probe", explode(array_append(items_col, None)))
    probe = col("probe")
    is_first_match = probe.isNull() | (
        probe == get(array_intersect("anchors", items_col), 0)
    )
    return (
        probes.join(
            broadcast_if_small(rule_index), probe.eqNullSafe(col("anchor")), how
        )
        .filter(is_first_match)
        .select(
            *entities.columns,
            *rules.columns,
            array_except("required", items_col).alias("missing")
        )
    )

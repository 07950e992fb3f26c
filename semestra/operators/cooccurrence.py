"""Co-occurrence of items within groups, such as courses taken by the same students.

``memberships`` must be a materialised table of distinct, non-null (group, item) rows. The two items
of each output pair are in the columns ``low`` and ``high``.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from semestra.functions.arithmetic import meets_min_ratio
from semestra.operators.joins import SkewSafeJoin, join_key_aggregates
from semestra.operators.sizing import repartition_for_fanout
from semestra.sources.scratch import materialise

# Groups with more items than this are "wide" and are never collected into a single row.
TILE_ITEMS = 64


def count_cooccurrences(memberships: DataFrame, group: str, item: str) -> DataFrame:
    """Count groups with both (``together``) or either (``in_either``) item of each co-occurring pair.

    A single group of k items produces k * (k - 1) / 2 output rows, so the quadratic work can be
    distributed but not avoided. Use ``find_similar_items`` if only similar pairs are needed.
    """
    item_stats = memberships.groupBy(item).agg(count("*").alias("groups"))
    pairs = _join_item_stats(
        _count_pairs(memberships, group, item), memberships, item_stats
    )
    return pairs.selectExpr(
        "low", "high", "together", "low_groups + high_groups - together AS in_either"
    )


def find_similar_items(
    memberships: DataFrame, group: str, item: str, threshold: Fraction
) -> DataFrame:
    """Return exactly the item pairs whose groups have a Jaccard similarity >= ``threshold``.

    Uses prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007) with wide
    groups ordered last. Two items can be similar through wide groups alone only if those make up at
    least ``threshold`` of each item's groups, so wide groups generate no other candidates. Their
    overlap is looked up only for the few candidates whose outcome it can change. Other groups
    generate only candidates whose group counts are close enough to meet the threshold.
    """
    group_flags = memberships.groupBy(group).agg(
        (count("*") > TILE_ITEMS).alias("is_wide")
    )
    flagged = join_key_aggregates(
        memberships, group_flags.filter("is_wide"), [group], "left"
    )
    item_stats = flagged.groupBy(item).agg(
        count("*").alias("groups"), count("is_wide").alias("wide")
    )
    # Entries sort by group count, so each item is directly followed by its larger candidates.
    entry = struct("groups", col(item).alias("id"), "wide").alias("entry")
    entries = materialise(
        join_key_aggregates(flagged, item_stats, [item]).select(group, "is_wide", entry)
    )
    narrow = entries.filter(isnull("is_wide"))
    wide = entries.filter("is_wide")

    wide_prefix = wide.filter(
        meets_min_ratio(col("entry.wide"), col("entry.groups"), threshold)
    )
    wide_pairs = _count_pairs(wide_prefix, group, "entry")
    group_items = narrow.groupBy(group).agg(
        sort_array(collect_list("entry")).alias("items")
    )
    low_count = col("low.groups")
    candidates = (
        _generate_intra_tile_pairs(
            group_items, lambda high: meets_min_ratio(low_count, high.groups, threshold)
        )
        .unionByName(wide_pairs.select("low", "high", lit(0).alias("weight")))
        .groupBy("low", "high")
        .agg(F.sum("weight").alias("narrow"))
    )

    def is_similar(wide_overlap: Column | int) -> Column:
        intersection_size = col("narrow") + wide_overlap
        union_size = col("low.groups") + col("high.groups") - intersection_size
        return meets_min_ratio(intersection_size, union_size, threshold)

    feasible_pairs = materialise(
        candidates.filter(is_similar(least("low.wide", "high.wide")))
    )
    id_cols = {"low_id": col("low.id"), "high_id": col("high.id")}
    unverified = feasible_pairs.filter(~is_similar(0)).withColumns(id_cols)
    verified = (
        join_key_aggregates(
            wide.select(group, col("entry.id").alias("low_id")), unverified, ["low_id"]
        )
        .join(wide.select(group, col("entry.id").alias("high_id")), [group, "high_id"])
        .groupBy(*feasible_pairs.columns)
        .count()
        .filter(is_similar(col("count")))
    )
    similar = feasible_pairs.filter(is_similar(0)).union(verified.drop("count"))
    return similar.select(least(*id_cols.values()), greatest(*id_cols.values())).toDF(
        "low", "high"
    )


def _join_item_stats(
    pairs: DataFrame, memberships: DataFrame, item_stats: DataFrame
) -> DataFrame:
    """Join ``item_stats``, keyed by its first column, to pairs as ``low_...`` and ``high_...``."""
    item, *stat_cols = item_stats.columns
    item_join = SkewSafeJoin(memberships, [item])
    for side in ("low", "high"):
        renamed = item_stats.withColumnsRenamed(
            {name: f"{side}_{name}" for name in stat_cols}
        )
        pairs = item_join.attach(pairs.withColumn(item, col(side)), renamed).drop(item)
    return pairs


def _count_pairs(memberships: DataFrame, group: str, item: str) -> DataFrame:
    """Count item pairs, splitting groups into tiles so that no unit of work exceeds two tiles."""
    tile_counts = memberships.groupBy(group).agg(
        ceil(count("*") / TILE_ITEMS).alias("tiles")
    )
    tiles = (
        join_key_aggregates(
            memberships, tile_counts.filter("tiles > 1"), [group], "left"
        )
        .fillna({"tiles": 1})
        .groupBy(group, "tiles", pmod(xxhash64(item), "tiles").alias("tile"))
        .agg(sort_array(collect_list(item)).alias("items"))
    )
    pairs = _generate_intra_tile_pairs(tiles).unionByName(
        _generate_cross_tile_pairs(tiles, group)
    )
    return pairs.groupBy("low", "high").agg(F.sum("weight").alias("together"))


def _generate_intra_tile_pairs(
    tiles: DataFrame, candidate_filter: Callable | None = None
) -> DataFrame:
    """Generate pairs within each tile. Duplicate tiles are exploded once, counted in ``weight``."""
    distinct_tiles = tiles.groupBy("items").agg(count("*").alias("weight"))
    later_items = F.slice("items", col("index") + 2, size("items"))
    if candidate_filter:
        later_items = F.filter(later_items, candidate_filter)
    with_low = distinct_tiles.select("*", posexplode("items").alias("index", "low"))
    return with_low.select("low", explode(later_items).alias("high"), "weight")


def _generate_cross_tile_pairs(tiles: DataFrame, group: str) -> DataFrame:
    """Generate pairs across the tiles of a group, using a separate join key for each tile pair."""
    replicated = tiles.withColumn(
        "partner", explode(sequence(lit(0), col("tiles") - 1))
    )
    left = replicated.filter("tile < partner").select(group, "tile", "partner", "items")
    right = replicated.filter("tile > partner").select(
        group,
        col("partner").alias("tile"),
        col("tile").alias("partner"),
        col("items").alias("partner_items"),
    )
    join_keys = [group, "tile", "partner"]
    return (
        repartition_for_fanout(left, *join_keys)
        .join(right, join_keys)
        .select(explode("items").alias("a"), "partner_items")
        .select("a", explode("partner_items").alias("b"))
        .select(
            least("a", "b").alias("low"),
            greatest("a", "b").alias("high"),
            lit(1).alias("weight"),
        )
    )

"""Find one near-duplicate for each set using MinHash LSH with early termination.

Items come from a catalogue, so each set is encoded as a bitmask of a few 64-bit words, with one bit
per item.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    ceil,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from semestra.functions.arithmetic import meets_min_ratio
from semestra.operators.joins import join_key_aggregates
from semestra.operators.sizing import broadcast_if_small, repartition_for_fanout
from semestra.sources.scratch import materialise, materialise_with_metrics

# Probability that two sets exactly at the threshold share no bucket. It falls as similarity rises.
MISS_RATE = 0.01

HASHES_PER_BAND = 4
FIRST_BANDS = 6
TILE_SETS = 128
WAVE_GROWTH = 16


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, hashes_per_band: int = HASHES_PER_BAND
) -> DataFrame:
    """Find at most one ``partner`` for each row of ``sets`` (``id``, non-empty sorted ``items``).

    ``similarity`` is the pair's exact Jaccard similarity and is at least ``threshold``. Identical
    sets are matched to each other and deduplicated before the search. Increasing
    ``hashes_per_band`` gives smaller buckets but more bands; the miss rate stays the same.
    """
    sets = materialise(sets)
    distinct_sets = sets.groupBy("items").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    distinct_sets, words = _with_bitmasks(distinct_sets, sets)
    duplicate_id = when(col("id") == col("first"), col("last")).otherwise(col("first"))
    duplicates = distinct_sets.filter("first < last").select("items", "first", "last")
    match_dfs = [
        join_key_aggregates(sets, duplicates, ["items"]).select(
            "id", duplicate_id.alias("partner"), lit(1.0).alias("similarity")
        )
    ]
    candidates = distinct_sets.selectExpr(
        "first AS id", "items", *words, "first = last AS is_seeking"
    )
    bands = range(
        math.ceil(math.log(MISS_RATE, 1 - float(threshold) ** hashes_per_band))
    )
    # Most sets find a match in the first few bands and need not probe the remaining ones.
    for band_batch in filter(None, (bands[:FIRST_BANDS], bands[FIRST_BANDS:])):
        for matches in _search_buckets(
            _assign_lsh_buckets(candidates, band_batch, hashes_per_band),
            words,
            threshold,
        ):
            match_dfs.append(matches)
            is_unmatched = col("is_seeking") & isnull("partner")
            joined = candidates.join(matches.select("id", "partner"), "id", "left")
            candidates = joined.withColumn("is_seeking", is_unmatched).drop("partner")
    return reduce(DataFrame.unionByName, match_dfs)


def _with_bitmasks(
    distinct_sets: DataFrame, sets: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the materialised sets with bitmask columns added, and the names of those columns."""
    bit = col("bit")
    catalogue = sets.select(explode("items").alias("item")).distinct()
    bit_positions, metrics = materialise_with_metrics(
        catalogue.withColumn("bit", row_number().over(Window.orderBy("item"))),
        last=F.max(bit),
    )
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit % 64)
    words = {
        f"word_{index}": bit_or(when(shiftright(bit, 6) == index, mask).otherwise(0))
        for index in range((metrics["last"] or 0) // 64 + 1)
    }
    packed = (
        distinct_sets.withColumn("item", explode("items"))
        .join(broadcast_if_small(bit_positions), "item")
        .groupBy(*distinct_sets.columns)
        .agg(*(word.alias(name) for name, word in words.items()))
    )
    return materialise(packed), list(words)


def _assign_lsh_buckets(
    sets: DataFrame, bands: range, hashes_per_band: int
) -> DataFrame:
    """Materialise one row per set and band with its LSH ``bucket``, dropping ``items``."""

    def min_hash(index: int) -> Column:
        hashes = transform("items", lambda item: xxhash64("band", lit(index), item))
        return array_min(hashes)

    return materialise(
        repartition_for_fanout(sets, "id")
        .withColumn("band", explode(sequence(lit(bands[0]), lit(bands[-1]))))
        .withColumn("bucket", xxhash64(*map(min_hash, range(hashes_per_band))))
        .drop("band", "items")
    )


def _search_buckets(
    candidates: DataFrame, words: list[str], threshold: Fraction
) -> Iterator[DataFrame]:
    """Yield the matches found in each search round.

    Buckets are split into tiles. An unmatched set probes its own tile first, then more tiles each
    round, and stops once it has a match. Large buckets are thus searched cheaply and in parallel,
    while a set that never matches is still compared with every candidate in all of its buckets.
    """
    buckets, metrics = materialise_with_metrics(
        candidates.groupBy("bucket")
        .agg(count("*").alias("size"), bool_or("is_seeking").alias("has_seeker"))
        .filter("size > 1 AND has_seeker")
        .select("bucket", ceil(col("size") / TILE_SETS).alias("tiles")),
        most_tiles=F.max("tiles"),
    )
    with_tile_counts = join_key_aggregates(candidates, buckets, ["bucket"])
    candidates = with_tile_counts.withColumn(
        "tile", pmod(xxhash64("bucket", "id"), "tiles")
    )
    unmatched = candidates.filter("is_seeking")
    start = 0
    stop = 1
    while start < (metrics["most_tiles"] or 0):
        tile_offsets = explode(sequence(lit(start), least(lit(stop), "tiles") - 1))
        probes = (
            unmatched.filter(col("tiles") > start)
            .withColumn("step", tile_offsets)
            .withColumn("tile", (col("tile") + col("step")) % col("tiles"))
        )
        matches = materialise(
            _find_best_tile_matches(probes, candidates, words, threshold)
        )
        yield matches
        unmatched = unmatched.join(matches, "id", "left_anti")
        start = stop
        stop = stop * WAVE_GROWTH


def _find_best_tile_matches(
    probes: DataFrame, candidates: DataFrame, words: list[str], threshold: Fraction
) -> DataFrame:
    intersection_size, union_size = (
        sum(bit_count(expr(f"a.{word} {operator} b.{word}")) for word in words)
        for operator in "&|"
    )
    matches = (
        repartition_for_fanout(probes, "bucket", "tile")
        .alias("a")
        .join(candidates.alias("b").hint("merge"), ["bucket", "tile"])
        .filter(
            (col("a.id") != col("b.id"))
            & meets_min_ratio(intersection_size, union_size, threshold)
        )
    )
    match = struct(
        (intersection_size / union_size).alias("similarity"),
        col("b.id").alias("partner"),
    )
    best_matches = matches.groupBy("a.id").agg(F.max(match).alias("best"))
    return best_matches.select("id", "best.partner", "best.similarity")

"""Test the generic operators against brute-force results on small random inputs with hot keys."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    percent_rank,
    rank,
    spark_partition_id,
    when,
)

from semestra.operators import (
    cooccurrence,
    division,
    ranking,
    similarity,
    sizing,
    upsert,
)
from semestra.operators.components import find_connected_components
from semestra.operators.joins import join_key_aggregates, cross_join_catalogue
from semestra.operators.linear import solve_conjugate_gradient
from semestra.session import settings
from semestra.sources.scratch import materialise
from semestra.sources.tables import create_small_df
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def values(dice):
    """Return groups of skewed sizes, with many ties and the bigint boundary values."""
    pool = [0, 0, 0, 1, -1, 1023, 1024, -(2**63), 2**63 - 1, 2**63 - 2]
    large_group = [
        dice.choice([*pool, dice.randrange(-(10**7), 10**7)]) for _ in range(3000)
    ]
    return {1: large_group, 2: [5], 3: [7, 7], 4: dice.sample(range(10**5), 102)}


def make_grouped_values_df(spark, values):
    rows = [(group, value) for group, members in values.items() for value in members]
    return materialise(create_small_df(spark, rows, "g bigint, v bigint"))


def jaccard(a, b):
    return Fraction(len(a & b), len(a | b))


@pytest.mark.parametrize("by", [[], ["g"]])
def test_ranks_match_window_functions(spark, values, by):
    df = make_grouped_values_df(spark, values)
    window = Window.partitionBy(*by)
    expected_df = df.select(
        "*",
        percent_rank().over(window.orderBy("v")),
        rank().over(window.orderBy(desc("v"))),
    )
    actual_df = ranking.with_ranks(df, "v", by).select(
        "g", "v", "percent_rank", "top_rank"
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_quantiles_match_numpy(spark, values, method):
    probabilities = (0.25, 0.5, 0.75)
    actual_df = ranking.exact_quantiles(
        make_grouped_values_df(spark, values),
        "v",
        probabilities,
        ["g"],
        interpolate=method == "linear",
    )
    assert dict(actual_df.collect()) == {
        group: list(np.quantile(members, probabilities, method=method))
        for group, members in values.items()
    }


def test_join_spreads_hot_key_across_tasks(spark, nothing_is_small):
    key = when(col("id") % 2 == 0, 0).when(col("id") > 9, col("id"))
    df = materialise(spark.range(40_000).withColumn("key", key))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_key_aggregates(df, df.groupBy("key").count(), ["key"], "left")
        rows_per_task = (
            joined_df.groupBy(spark_partition_id()).agg(count("count")).collect()
        )
    assert max(size for _, size in rows_per_task) < 40_000 / 6
    assert dict(joined_df.groupBy("count").count().collect()) == {
        20_000: 20_000,
        1: 19_995,
        None: 5,
    }


@pytest.mark.parametrize(
    ("keys", "key", "is_broadcast"),
    [
        (1000, "id", True),
        (2_000_000, "id", False),
        (2000, "array_repeat(id, 1000)", False),
    ],
)
def test_aggregates_are_broadcast_based_on_their_uncompressed_size(
    spark, capsys, keys, key, is_broadcast
):
    df = materialise(spark.range(keys).select(expr(key).alias("key")), "zstd")
    assert sizing.is_small(df)
    join_key_aggregates(df, df.withColumn("figure", lit(1)), ["key"]).explain()
    join_node = next(
        line for line in capsys.readouterr().out.splitlines() if "Inner" in line
    )
    assert ("Broadcast" in join_node) == is_broadcast


def test_cross_join_with_large_catalogue_emits_each_pair_once(spark, nothing_is_small):
    joined_df = cross_join_catalogue(
        spark.range(30), spark.range(20).toDF("entry"), tiles=4
    )
    assert_same_rows(joined_df.collect(), itertools.product(range(30), range(20)))


def test_repartitions_only_inputs_that_leave_cores_idle(spark):
    tiny_df, medium_df, large_df = (
        spark.range(0, num_rows, 1, 1) for num_rows in (10, 300_000, 10**12)
    )
    assert sizing.repartition_if_small(tiny_df) is tiny_df
    assert sizing.repartition_if_small(large_df) is large_df
    assert sizing.repartition_if_small(medium_df).count() == 300_000


@pytest.mark.parametrize("max_missing", [0, 1, 2])
def test_relational_division_matches_set_difference(spark, dice, max_missing):
    held, required = (
        {n: sorted(dice.sample(range(8), n % size_limit)) for n in range(30)}
        for size_limit in (9, 5)
    )
    holders_df = create_small_df(
        spark, list(held.items()), "holder int, items array<int>"
    )
    rules_df = create_small_df(
        spark, list(required.items()), "rule int, required array<int>"
    )
    missing = {
        (h, r): sorted({*required[r]} - {*held[h]}) for h in held for r in required
    }

    actual_df = division.find_near_matches(holders_df, "items", rules_df, max_missing)
    assert_same_rows(
        actual_df.select("holder", "rule", "missing").collect(),
        [
            (*pair, items)
            for pair, items in missing.items()
            if len(items) <= max_missing
        ],
    )
    matched_df = division.with_matched_rules(
        holders_df, "items", rules_df, "met"
    ).select("holder", "met")
    assert dict(matched_df.collect()) == {
        h: [r for r in required if not missing[h, r]] for h in held
    }


@pytest.fixture
def rosters(dice):
    """Return items per group for narrow, wide and duplicate groups, plus one with every item."""
    narrow = [dice.sample(range(n % 10 * 3, n % 10 * 3 + 5), 3) for n in range(50)]
    wide = [dice.sample(range(15, 45), 9) for _ in range(8)]
    return dict(enumerate([*narrow, *narrow[:5], *wide, range(48)]))


def groups_by_item(items_by_group):
    items = sorted(set().union(*items_by_group.values()))
    return {
        item: {group for group in items_by_group if item in items_by_group[group]}
        for item in items
    }


def test_counts_cooccurrences_for_groups_of_any_size(spark, rosters, monkeypatch):
    monkeypatch.setattr(cooccurrence, "TILE_ITEMS", 4)
    pairs = itertools.combinations(groups_by_item(rosters).items(), 2)
    assert_same_rows(
        cooccurrence.count_cooccurrences(
            make_grouped_values_df(spark, rosters), "g", "v"
        ).collect(),
        [(low, high, len(a & b), len(a | b)) for (low, a), (high, b) in pairs],
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(1, 2)])
def test_similar_items_filter_has_no_false_negatives(
    spark, rosters, threshold, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "TILE_ITEMS", 4)
    pairs = itertools.combinations(groups_by_item(rosters).items(), 2)
    assert_same_rows(
        cooccurrence.find_similar_items(
            make_grouped_values_df(spark, rosters), "g", "v", threshold
        ).collect(),
        [(low, high) for (low, a), (high, b) in pairs if jaccard(a, b) >= threshold],
    )


def test_group_with_every_item_is_not_exploded_into_pairs(spark):
    num_items = 100_000
    memberships_df = spark.range(num_items).selectExpr(
        "id AS v",
        "explode(array_append(sequence(id DIV 2 * 3, id DIV 2 * 3 + 2), -1)) AS g",
    )
    actual_df = cooccurrence.find_similar_items(
        materialise(memberships_df), "g", "v", Fraction(3, 10)
    )
    assert collect_sorted_rows(actual_df.groupBy(col("high") - col("low")).count()) == [
        (1, num_items // 2)
    ]


def test_connected_components_handle_long_chains_and_large_stars(spark, dice):
    chain = dice.sample(range(100), 100)
    edges = [sorted(edge) for edge in itertools.pairwise(chain)]
    edges += [(leaf, 999) for leaf in range(500, 600)] + [(-2, -1), (-2, -1)]
    roots_df = find_connected_components(
        create_small_df(spark, edges, "low bigint, high bigint")
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
    assert_same_rows(roots_df.collect(), [*expected.items(), (-1, -2)])


@pytest.mark.parametrize(
    "hashes_per_band", [similarity.HASHES_PER_BAND, 1], ids=["usual", "crowded"]
)
def test_similar_sets_are_found_across_bucket_tiles(
    spark, dice, monkeypatch, hashes_per_band
):
    monkeypatch.setattr(similarity, "TILE_SETS", 1)
    threshold = Fraction(3, 5)
    sets = {
        n: set(dice.sample(range(-300, 400, 50), dice.randint(1, 7)))
        for n in range(150)
    }
    sets |= dict.fromkeys(range(200, 300), {1, 2, 3})
    df = create_small_df(
        spark, [(n, sorted(sets[n])) for n in sets], "id int, items array<bigint>"
    )

    actual = similarity.find_similar_sets(df, threshold, hashes_per_band).collect()
    for set_id, match_id, score in actual:
        assert set_id != match_id
        assert score == float(jaccard(sets[set_id], sets[match_id])) >= float(threshold)
    expected_ids = {
        a
        for a, b in itertools.permutations(sets, 2)
        if jaccard(sets[a], sets[b]) >= 0.6
    }
    assert len({row.id for row in actual}) == len(actual) >= 0.97 * len(expected_ids)


@pytest.mark.parametrize("right_side", [[1.0, -2.0, 0.5, 3.0], [0.0] * 4])
def test_conjugate_gradient_matches_direct_solution(spark, right_side):
    matrix = np.ones((4, 4)) + np.diag([1.0, 2.0, 5.0, 9.0])
    matrix_df = create_small_df(
        spark,
        [(*index, a) for index, a in np.ndenumerate(matrix)],
        "row int, k int, a double",
    )

    def multiply(vector_df):
        terms = matrix_df.join(vector_df, "k").groupBy(col("row").alias("k"))
        return terms.agg(F.sum(col("a") * col("value")).alias("value"))

    unknowns_df = create_small_df(
        spark,
        list(zip(range(4), right_side, matrix.diagonal())),
        "k int, right_side double, scale double",
    )
    actual = solve_conjugate_gradient(unknowns_df, "k", multiply).orderBy("k").collect()
    assert [row.solution for row in actual] == pytest.approx(
        np.linalg.solve(matrix, right_side)
    )


def test_upsert_reports_change_type_for_each_row(spark):
    schema = "k int, v int, stamp string"
    stored_df = create_small_df(
        spark, [(1, 1, "old"), (2, 2, "old"), (3, None, "old")], schema
    )
    incoming_df = create_small_df(
        spark, [(2, None, "new"), (3, None, "new"), (4, None, None)], schema
    )
    assert collect_sorted_rows(
        upsert.upsert(stored_df, incoming_df, ["k"], compared=["v"])
    ) == [
        (1, 1, "old", upsert.KEPT),
        (2, None, "new", upsert.CHANGED),
        (3, None, "new", upsert.REWRITTEN),
        (4, None, None, upsert.INSERTED),
    ]
    assert collect_sorted_rows(
        upsert.filter_new_keys(stored_df, incoming_df, ["k"])
    ) == [(4, None, None)]


@pytest.mark.parametrize("kind", ["int", "bigint"])
def test_null_safe_anti_join_distinguishes_null_positions(
    spark, nothing_is_small, kind
):
    left_df = create_small_df(
        spark, [(1, None), (None, 1), (None, None)] * 2, "a int, b int"
    )
    right_df = create_small_df(
        spark, [(1, None), (None, None)] * 2, f"a {kind}, b {kind}"
    )
    assert collect_sorted_rows(upsert.anti_join_null_safe(left_df, right_df)) == [
        (None, 1),
        (None, 1),
    ]
    assert collect_sorted_rows(
        upsert.anti_join_null_safe(left_df, right_df.limit(0))
    ) == collect_sorted_rows(left_df)

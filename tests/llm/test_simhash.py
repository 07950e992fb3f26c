"""Compare SimHash groups with reference fingerprints and brute-force pairwise matching."""

from itertools import combinations

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from semestra.llm import popcount_grid, queries, simhash
from semestra.sources.scratch import materialise
from semestra.sources.tables import create_small_df
from tests.llm.samples import (
    make_document,
    extended,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, fetch_sql_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def group_by_hamming_distance(values, radius=4):
    pairs = combinations(set(values), 2)
    return find_connected_components(
        values, [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]
    )


def expected_groups(rows):
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    groups = group_by_hamming_distance([value for _, value in fingerprints])
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value] and other_id is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


@pytest.fixture
def rows(dice):
    chain = [generate_text(dice, 1500)]
    for _ in range(12):
        chain.append(f"{chain[-1]} {generate_text(dice, 12)}")
    texts = [
        *chain,
        chain[0].replace("ka", "KA").replace(" ", "\n\t"),
        "É a",
        "é A",
        "é a",
    ]
    return [
        make_document(*id_and_text) for id_and_text in enumerate(texts)
    ] + make_edge_case_rows()


def test_groups_match_brute_force_on_transitive_duplicates_and_edge_cases(spark, rows):
    actual_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in expected_groups(rows)
    ]
    assert_same_rows(actual_df.collect(), expected)
    assert sum(group_id == 0 for *_, group_id in expected) > 3


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in expected_groups(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir).collect(), expected)


def test_deduplication_keeps_one_row_per_group_and_all_columns(
    spark, rows, nothing_is_small
):
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    representatives = {
        row
        for row, (*_, group_id) in zip(rows, expected_groups(rows))
        if row[0] == group_id
    }
    assert_same_rows(deduplicated_df.collect(), extended(representatives))


def test_deduplication_handles_empty_table(no_documents):
    assert simhash.drop_near_duplicates(no_documents).collect() == []


@pytest.mark.parametrize("segment_bits", [2, 4, 8])
def test_embedding_encodes_popcount_of_each_segment(spark, dice, segment_bits):
    values = [0, 2**64 - 1, *(dice.getrandbits(64) for _ in range(200))]
    values_df = create_small_df(
        spark, [[to_signed_int64(value)] for value in values], "value bigint"
    )
    points = values_df.select(popcount_grid.embed(col("value"), segment_bits)).collect()
    for value, (point,) in zip(values, points, strict=True):
        for shift in range(0, 64, segment_bits):
            popcount = ((value >> shift) % 2**segment_bits).bit_count()
            assert (point >> shift) % 2**segment_bits == 2**popcount - 1


@pytest.mark.parametrize("layout", [(1, 2), (3, 2), (2, 8)])
def test_grid_join_preserves_connectivity_in_skewed_cells(
    spark, dice, monkeypatch, layout
):
    monkeypatch.setattr(popcount_grid, "STRIPE_POINTS", 16)
    centres = [dice.getrandbits(64) for _ in range(100)] + [dice.getrandbits(64)] * 100
    flip_masks = (
        sum(1 << bit for bit in dice.sample(range(64), 2 + n % 7 % 2))
        for n in range(600)
    )
    values = {
        to_signed_int64(centre ^ mask) for centre, mask in zip(centres * 3, flip_masks)
    }
    fingerprints_df = materialise(
        create_small_df(spark, [[value] for value in values], "fingerprint bigint")
    )
    edges = popcount_grid.find_spanning_edges(
        fingerprints_df, 4, popcount_grid.GridConfig(*layout)
    ).collect()
    assert find_connected_components(values, edges) == group_by_hamming_distance(values)

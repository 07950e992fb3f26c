"""Test benchmark decontamination on synthetic leaks and against a brute-force window scan."""

from collections import Counter

import numpy as np
import pytest

from semestra.llm import decontamination, queries
from semestra.llm.hamming_index import HammingIndex
from semestra.llm.words import hash_ngrams
from semestra.sources.tables import create_small_df
from tests.llm.samples import (
    make_document,
    documents_from_texts,
    extended,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, fetch_sql_rows


def make_benchmark_df(spark, items):
    return create_small_df(spark, list(items), "item_id bigint, text string")


def count_shingles(words):
    return Counter(zip(*(words[offset:] for offset in range(min(5, len(words))))))


def best_similarity(text, item):
    words, item_shingles = split_words(text), count_shingles(item := split_words(item))
    if len(item) >= 5 and not item_shingles & count_shingles(words):
        return 0
    windows = (
        count_shingles(words[start : start + len(item)]) for start in range(len(words))
    )
    return max(
        (
            (item_shingles & window).total() / (item_shingles | window).total()
            for window in windows
        ),
        default=0,
    )


@pytest.fixture
def items(dice):
    return [generate_text(dice, num_words) for num_words in (14, 31, 59, 300, 3)] + [
        "unheardof"
    ]


@pytest.fixture
def rows(dice, items):
    edited = items[2].split()
    edited[30] = "changed"
    passages = [
        *items,
        items[1].upper().replace(" ", "!!\n"),
        " ".join(edited),
        " ".join(items[2].split()[:-2]),
        " ".join(items[2].split()[:25]),
        " ".join(reversed(items[1].split())),
        f"{items[0]} and {items[1]}",
    ]
    texts = [
        f"{generate_text(dice, 40)} {passage} {generate_text(dice, 40)}"
        for passage in passages
    ]
    halves = [" ".join(items[1].split()[:15]), " ".join(items[1].split()[15:])]
    texts += [*halves, items[0], f"{generate_text(dice, 8185)} {items[0]}"]
    return [
        make_document(*id_and_text) for id_and_text in enumerate(texts)
    ] + make_edge_case_rows()


@pytest.mark.parametrize("pass_bytes", [2**20, 1500])
def test_contamination_flags_match_brute_force(
    spark, rows, items, monkeypatch, pass_bytes
):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    benchmark_df = make_benchmark_df(
        spark, [*enumerate(items), (0, items[0]), (7, None), (None, "?!")]
    )
    actual_df = decontamination.flag_contamination(
        with_conflicting_columns(make_documents_df(spark, rows)), benchmark_df
    )
    expected = []
    for doc_id, text, *_ in rows:
        scores = {
            item_id: best_similarity(text, item) for item_id, item in enumerate(items)
        }
        matches = {item_id: score for item_id, score in scores.items() if score >= 0.8}
        expected.append(
            (doc_id, bool(matches), list(matches), max(matches.values(), default=0.0))
        )
    assert_same_rows(actual_df.collect(), expected)
    assert [row[0] for row in expected if row[1]] == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        11,
        14,
        15,
    ]


def test_drop_contaminated_keeps_clean_rows_and_all_columns(
    spark, items, nothing_is_small
):
    contaminated = [
        make_document(None, f"So: {items[0]}"),
        *[make_document(1, items[1])] * 2,
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows() + contaminated)
    )
    benchmark_df = make_benchmark_df(spark, [(None, items[0]), (1, items[1])])
    clean_df = decontamination.drop_contaminated(documents_df, benchmark_df)
    assert_same_rows(clean_df.collect(), extended(make_edge_case_rows()))


@pytest.mark.parametrize("pass_bytes", [2**20, 1500])
def test_template_shared_by_many_items_is_not_flagged(
    spark, dice, monkeypatch, pass_bytes
):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    template = generate_text(dice, 60)
    items = [f"{template} {generate_text(dice, 5)}" for _ in range(30)]
    texts = [
        f"{template} {generate_text(dice, 20)}",
        f"{items[4]} {generate_text(dice, 20)}",
    ]
    assert best_similarity(texts[0], items[0]) >= 0.8
    matches_df = decontamination.find_benchmark_matches(
        documents_from_texts(spark, texts), make_benchmark_df(spark, enumerate(items))
    )
    assert [(row.identity.doc_id, row.item_id) for row in matches_df.collect()] == [
        (1, 4)
    ]


def test_shingle_weights_are_consistent_across_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_BYTES", 100)
    words = [f"w{i}" for i in range(40)]
    passage = [*words[:-1], "other"]
    items = [
        " ".join(words),
        *(" ".join([*passage[-5:], suffix]) for suffix in "abcdef"),
    ]
    documents_df = documents_from_texts(spark, [" ".join(passage)])
    matches = decontamination.find_benchmark_matches(
        documents_df, make_benchmark_df(spark, enumerate(items))
    ).collect()
    expected = 35 / (36 + 1 / (1 + np.log(6)))
    assert [(row.item_id, row.similarity) for row in matches] == [
        (0, pytest.approx(expected))
    ]


def test_handles_empty_documents_or_benchmark(spark, no_documents, items):
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    empty_benchmark_df = make_benchmark_df(spark, [])
    assert decontamination.drop_contaminated(no_documents, benchmark_df).collect() == []
    actual_df = decontamination.flag_contamination(
        documents_from_texts(spark, ["a text"]), empty_benchmark_df
    )
    assert_same_rows(actual_df.collect(), [(0, False, [], 0.0)])


def test_query_finds_all_verbatim_matches_in_sample_data(spark, sample_dir):
    verbatim_sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    actual = queries.benchmark_contamination(spark, sample_dir).collect()
    flagged = {(row.doc_id, item_id) for row in actual for item_id in row.item_ids}
    verbatim = set(fetch_sql_rows(sample_dir, verbatim_sql))
    assert verbatim and verbatim <= flagged
    texts = dict(fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents"))
    items = dict(fetch_sql_rows(sample_dir, "SELECT item_id, text FROM benchmark"))
    assert all(
        best_similarity(texts[doc_id], items[item_id]) >= 0.8
        for doc_id, item_id in flagged - verbatim
    )


def test_rolling_window_fingerprints_match_direct_computation():
    hashes = np.random.default_rng(1).integers(2**64, size=9000, dtype=np.uint64)
    for size in (1, 14, 320):
        batches = decontamination.iter_window_fingerprints(hashes, [size], 2)
        actual = np.concatenate([batch for _, _, batch in batches])
        assert len(actual) == len(hashes) - size + 1
        for start in (0, 1, 8191, 8192, len(actual) - 1):
            features = hash_ngrams(hashes[start : start + size], min(size, 2)).tolist()
            bit_counts = (
                sum(feature >> bit & 1 for feature in features) for bit in range(64)
            )
            assert actual[start] == sum(
                (2 * n > len(features)) << bit for bit, n in enumerate(bit_counts)
            )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_returns_all_matches_within_radius(dice, radius):
    indexed_hashes = [dice.getrandbits(64) for _ in range(300)]
    bit_flips = (
        dice.sample(range(64), radius + dice.randint(0, 1)) for _ in indexed_hashes
    )
    query_hashes = [
        value ^ sum(1 << bit for bit in bits)
        for value, bits in zip(indexed_hashes, bit_flips)
    ]
    actual = HammingIndex(np.array(indexed_hashes, np.uint64), radius).search(
        np.array(query_hashes, np.uint64)
    )
    assert set(map(tuple, actual.tolist())) == {
        (query_id, entry_id, distance)
        for query_id, query_hash in enumerate(query_hashes)
        for entry_id, entry_hash in enumerate(indexed_hashes)
        if (distance := (query_hash ^ entry_hash).bit_count()) <= radius
    }

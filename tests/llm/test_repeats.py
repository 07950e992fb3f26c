"""Compare repeated-passage detection with brute-force window and substring counts."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from semestra.llm import queries, repeat_search, repeats
from semestra.llm.repeat_groups import find_repeat_groups
from semestra.llm.segments import segment_texts
from semestra.llm.suffix_array import EnhancedSuffixArray
from tests.llm.samples import (
    make_document,
    documents_from_texts,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, fetch_sql_rows

BYTE_STRING_LISTS = st.lists(
    st.text("ab\n", min_size=3, max_size=40).map(str.encode), min_size=1, max_size=5
)


def sliding_windows(data, size):
    return [data[start : start + size] for start in range(len(data) - size + 1)]


def expected_removals(rows, size):
    texts = [(text or "").encode() for _, text, *_ in rows]
    window_counts = Counter(
        hash(window) for data in texts for window in sliding_windows(data, size)
    )
    for (doc_id, *_), data in zip(rows, texts):
        mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, size)):
            if window_counts[hash(window)] > 1:
                mask[start : start + size] = b"x" * size
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )


@settings(deadline=None)
@given(BYTE_STRING_LISTS)
def test_suffix_array_maximal_repeats_match_brute_force(strings):
    string_counts = Counter(strings)
    occurrences_by_substring = defaultdict(set)
    for string in string_counts:
        for size in range(3, len(string) + 1):
            for start, window in enumerate(sliding_windows(string, size)):
                occurrences_by_substring[window].add((string, start))

    def is_diverse(adjacent_bytes):
        return b"" in adjacent_bytes or len(adjacent_bytes) > 1

    expected = {
        repeat: occurrences
        for repeat, occurrences in occurrences_by_substring.items()
        if sum(string_counts[string] for string, _ in occurrences) > 1
        and is_diverse({string[:start][-1:] for string, start in occurrences})
        and is_diverse(
            {string[start + len(repeat) :][:1] for string, start in occurrences}
        )
    }
    distinct_strings = list(string_counts)
    suffix_array = EnhancedSuffixArray(
        pa.array(distinct_strings), np.array([*string_counts.values()]) > 1, 3
    )
    suffixes = [
        (distinct_strings[i], offset)
        for i, offset in zip(suffix_array.strings, suffix_array.offsets)
    ]
    actual = suffix_array.maximal_repeats()
    assert len(actual) == len(expected)
    assert {
        suffix_array.prefix(lo, length): set(suffixes[lo:hi])
        for length, lo, hi in actual
    } == expected


@settings(deadline=None)
@given(BYTE_STRING_LISTS, st.integers(1, 20), st.integers(1, 20))
def test_each_window_maps_to_one_segment_with_a_consistent_anchor(
    strings, size, anchor_span
):
    columns = segment_texts(pa.array([*strings, None]), size, min(anchor_span, size))
    anchors, positions = {}, []
    for row, start, length, anchor, _, may_repeat in zip(*columns.values()):
        windows = sliding_windows(strings[row][start : start + length], size)
        assert may_repeat or len(set(windows)) == len(windows)
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        positions += [(row, start + offset) for offset in range(len(windows))]
    expected_starts = (
        (row, range(len(string) - size + 1)) for row, string in enumerate(strings)
    )
    assert positions == [
        (row, start) for row, starts in expected_starts for start in starts
    ]


@pytest.mark.parametrize(("size", "anchor_bytes"), [(400, 2**20), (50, 150)])
def test_removal_matches_brute_force_including_skewed_anchors(
    spark, dice, monkeypatch, size, anchor_bytes
):
    monkeypatch.setattr(repeat_search, "ANCHOR_BYTES", anchor_bytes)
    passage = generate_text(dice, 150)
    boundary_text = "".join(dice.choices("abcdef", k=2 * size))
    near_duplicates = [
        passage.replace(dice.choice(passage.split()), f"{n}", 1) for n in range(20)
    ]
    texts = [
        *near_duplicates,
        *(
            f"{sep}{boundary_text[:size]}{sep}{boundary_text[size + 1 :]}{sep}"
            for sep in "<>"
        ),
        f"{(repeated_text := generate_text(dice, 100))} | {repeated_text}",
        "y" * size,
        "z" * (size + 1),
        "é, " * 900,
    ]
    rows = [
        make_document(*id_and_text) for id_and_text in enumerate(texts)
    ] + make_edge_case_rows()
    result_rows = repeats.remove_repeats(
        with_conflicting_columns(make_documents_df(spark, rows)), size
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, [*map(tuple, row.spans)], bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(actual, expected_removals(rows, size))


def test_groups_cover_full_repeats_and_list_all_occurrences(spark, dice):
    shared, suffix = ("".join(dice.choices("abcdef", k=size)) for size in (1500, 700))
    texts = [
        f"1{shared}{suffix}1",
        f"22{shared}{suffix}2",
        f"333{shared}3 4{shared}",
        "alone",
    ]
    groups = defaultdict(set)
    for group_id, *occurrence in find_repeat_groups(
        documents_from_texts(spark, texts)
    ).collect():
        groups[group_id].add(tuple(occurrence))
    assert sorted(groups.values(), key=len) == [
        {(2200, 0, 1), (2200, 1, 2)},
        {(1500, 0, 1), (1500, 1, 2), (1500, 2, 3), (1500, 2, 1506)},
    ]


def maximal_repeats(rows, min_length):
    matches_by_substring = defaultdict(list)
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        for length in range(min_length, len(data) + 1):
            for start, window in enumerate(sliding_windows(data, length)):
                adjacent_bytes = data[:start][-1:], data[start + length :][:1]
                matches_by_substring[window].append(
                    ((length, doc_id, start), *adjacent_bytes)
                )
    for matches in matches_by_substring.values():
        occurrences, *adjacent_bytes = zip(*matches)
        if len(matches) > 1 and all(
            b"" in side or len(set(side)) > 1 for side in adjacent_bytes
        ):
            yield occurrences


@pytest.mark.parametrize("anchor_bytes", [2**20, 150])
def test_groups_match_brute_force(spark, dice, monkeypatch, anchor_bytes):
    monkeypatch.setattr(repeat_search, "ANCHOR_BYTES", anchor_bytes)
    min_length = 20
    passage = "".join(dice.choices("abcdeé", k=300))
    texts = [
        f"1{passage}1",
        f"2{passage}2",
        # Every short substring of the passage also occurs in one of these two slices.
        passage[:200],
        passage[100:],
        *(f"{i}{passage[: 60 + i]}{i}" for i in range(30)),
        *("".join(dice.choices(["xyxyxyx", "yyxxyyy"], k=12)) for _ in range(8)),
        "z" * 100,
        "",
        None,
    ]
    rows = [make_document(*id_and_text) for id_and_text in enumerate(texts)]
    rows += [
        *[make_document(99, generate_text(dice, 20))] * 2,
        make_document(None, passage[50:250]),
    ]
    groups = defaultdict(list)
    for group_id, *occurrence in find_repeat_groups(
        make_documents_df(spark, rows), min_length
    ).collect():
        groups[group_id].append(tuple(occurrence))
    actual, expected = (
        Counter(tuple(sorted(group, key=str)) for group in result)
        for result in (groups.values(), maximal_repeats(rows, min_length))
    )
    missing = (expected - actual).total()
    unexpected = (actual - expected).total()
    assert (
        not missing and not unexpected
    ), f"{missing} of {expected.total()} missing, {unexpected} wrong"


def test_find_repeat_groups_handles_empty_table(no_documents):
    assert find_repeat_groups(no_documents).collect() == []


def test_remove_repeats_handles_empty_table(no_documents):
    assert repeats.remove_repeats(no_documents).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected_removals(rows, 400)
    ]
    assert_same_rows(queries.repeat_removal(spark, sample_dir).collect(), expected)

"""Test PII detection against reference regexes and disclosure against a hand-computed example.

All addresses, numbers and names here are made up for the tests.
"""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from semestra.llm import pii, queries
from semestra.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from tests.llm.samples import (
    make_document,
    extended,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, fetch_sql_rows

TEXT_FRAGMENTS = [
    *"a_.@+- (é01",
    "256",
    "1.2.3",
    "b@c.d",
    "4111 1111 1111 1111",
    "+1 (555) 010-",
    "0007",
]


def passes_luhn(match):
    digits = re.sub(r"\D", "", match)[::-1]
    weighted_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and sum(map(int, weighted_digits)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(re.findall(r"\d", match)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert [span[:3] for span in find_identifiers(text)] == reference_pii_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1 ", "a."])
def test_identifier_search_is_linear_on_repetitive_input(unit):
    assert find_identifiers(f"{unit * 100_000} @ 1.2.3.{'0' * 5000}4")[-1].kind == "ip"


@pytest.fixture
def rows(dice):
    """Kowalczyk and Quxville co-occur with only one address; other words share the "kow" prefix."""
    background_rows = [
        make_document(doc_id, f"kowtow write to in {generate_text(dice, 400)}")
        for doc_id in range(60)
    ]
    target_rows = [
        make_document(100, "é Write to Kowalczyk in Quxville: JK@example.org"),
        make_document(101, "Quxville, kowalczyk, jk@example.org"),
        make_document(None, f"jk@example.org Kowalczyk Quxville{' to' * 30} Quxville"),
        *[make_document(103, "Chance 10.0.0.1 +4111 1111 1111 116")] * 3,
        make_document(104, "Quxville is not protected here"),
    ]
    return background_rows + target_rows + make_edge_case_rows()


def test_quasi_identifiers_are_generalised_or_redacted(spark, rows, nothing_is_small):
    redacted_texts = {
        100: "[REMOVED] Write to Kow… in [REMOVED]: [EMAIL]",
        101: "[REMOVED], kow…, [EMAIL]",
        None: f"[EMAIL] Kow… [REMOVED]{' to' * 30} [REMOVED]",
        103: "[REMOVED] [IP] [PHONE]",
    }
    expected = [
        (
            make_document(row[0], redacted_texts[row[0]])
            if reference_pii_spans(row[1])
            else row
        )
        for row in rows
    ]
    actual_df = pii.sanitise(with_conflicting_columns(make_documents_df(spark, rows)))
    assert (
        actual_df.dtypes
        == with_conflicting_columns(make_documents_df(spark, rows)).dtypes
    )
    assert_same_rows(actual_df.collect(), extended(expected))


def test_spans_use_code_point_offsets_and_respect_threshold(spark, rows):
    lenient_policy = pii.DisclosurePolicy(max_disclosure=0.99)
    spans = dict(
        pii.personal_spans(make_documents_df(spark, rows), lenient_policy).collect()
    )
    assert [tuple(span) for span in spans[100]] == [
        ("term", 0, 1, "[REMOVED]"),
        ("term", 11, 20, "Kow…"),
        ("email", 34, 48, "[EMAIL]"),
    ]
    assert [span.kind for span in spans[103]] == ["term", "ip", "phone", "card"]
    assert spans[104] == spans[make_edge_case_rows()[0][0]] == []


def sanitise_with_other_documents(spark, pii_texts, background_texts):
    rows = [
        make_document(*id_and_text)
        for id_and_text in enumerate(pii_texts + background_texts)
    ]
    texts = [
        row.text
        for row in sorted(pii.sanitise(make_documents_df(spark, rows)).collect())
    ]
    assert texts[len(pii_texts) :] == background_texts
    return texts[: len(pii_texts)]


@pytest.mark.parametrize(
    "openings",
    [["ask"], ["ask", "write to"], ["ask"] * 50],
    ids=["one", "two", "copies"],
)
def test_surname_is_redacted_regardless_of_email_frequency(spark, openings):
    pii_texts = [f"{opening} Zybrandt z@example.org" for opening in openings]
    actual = sanitise_with_other_documents(
        spark, pii_texts, ["ask or write to us"] * 60
    )
    assert actual == [f"{opening} [REMOVED] [EMAIL]" for opening in openings]


@pytest.mark.parametrize(
    ("times", "expected"), [(1, "Plover [EMAIL]"), (10, "[REMOVED] [EMAIL]")]
)
def test_smoothing_lowers_disclosure_for_small_samples(spark, times, expected):
    """Without smoothing, a term in 2 of 36 documents has 81% disclosure for an entity in one of them."""
    background_texts = ["Plover", *["nothing"] * 34] * times
    assert (
        sanitise_with_other_documents(
            spark, ["Plover p@example.org"] * times, background_texts
        )
        == [expected] * times
    )


def test_name_is_redacted_regardless_of_distance_from_identifiers(spark):
    body = "ask or write to us " * 10
    pii_texts = [f"Zybrandt {body}z@example.org 10.0.0.2"] * 3 + [
        f"Quill {body}10.0.0.3 10.0.0.4"
    ]
    assert sanitise_with_other_documents(spark, pii_texts, [body] * 60) == [
        *[f"[REMOVED] {body}[EMAIL] [IP]"] * 3,
        f"[REMOVED] {body}[IP] [IP]",
    ]


def test_term_disclosure_is_evaluated_per_entity(spark):
    pii_texts = ["Plover p@example.org"] * 10 + ["Plover 10.0.0.5"] + ["10.0.0.5"] * 20
    expected = ["[REMOVED] [EMAIL]"] * 10 + ["Plover [IP]"] + ["[IP]"] * 20
    assert (
        sanitise_with_other_documents(spark, pii_texts, ["nothing"] * 100) == expected
    )


@pytest.mark.parametrize("operator", [pii.personal_spans, pii.sanitise])
def test_uses_at_most_one_python_worker_per_task(spark, rows, operator, capsys):
    operator(make_documents_df(spark, rows)).explain()
    plan_branches = re.split(r"Scan\b", capsys.readouterr().out)
    assert max(branch.count("ArrowEvalPython") for branch in plan_branches) == 1


def test_sanitise_handles_empty_table(no_documents):
    assert pii.sanitise(no_documents).collect() == []


def test_query_reports_all_identifiers_in_sample_data(spark, sample_dir):
    texts = dict(fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents"))
    actual = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    for doc_id, *counts, digest, spans in actual:
        expected = reference_pii_spans(texts[doc_id])
        serialised = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in IDENTIFIER_KINDS
        ]
        assert digest == sha256(serialised.encode()).hexdigest()
        assert (
            ",".join(span for span in spans.split(",") if "term" not in span)
            == serialised
        )
        assert expected or not spans

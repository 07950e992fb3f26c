"""Test Stupid Backoff scores against a recursive reference implementation and reference SQL."""

from collections import Counter
from math import log10

import pytest

from semestra.llm import backoff, queries, sql
from semestra.session import settings
from tests.llm.samples import (
    make_document,
    documents_from_texts,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows


def reference_ngram_counts(text, order):
    words = split_words(text)
    spans = (
        (end - n, end) for end in range(1, len(words) + 1) for n in range(order + 1)
    )
    return Counter(tuple(words[start:end]) for start, end in spans if start >= 0)


def expected_row(doc_id, text, counts, order):
    def score(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = split_words(text)
    ngrams = [
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    ]
    log_score = sum((log10(score(ngram)) for ngram in ngrams), 0.0)
    perplexity = 10 ** (-log_score / len(words)) if words else None
    return (
        doc_id,
        len(words),
        log_score,
        sum(not counts[ngram] for ngram in ngrams),
        perplexity,
    )


def test_score_matches_hand_computed_example(spark):
    model = backoff.count_ngrams(documents_from_texts(spark, ["a b c a b d"]))
    (actual,) = backoff.score_with_counts(
        documents_from_texts(spark, ["A b, c! b z"]), model
    ).collect()
    word_scores = [2 / 6, 2 / 2, 1 / 2, 0.4**2 * 2 / 6, 0.4**3 / 6]
    assert actual.log10_score == pytest.approx(sum(map(log10, word_scores)))
    assert (actual.n_words, actual.n_backed_off) == (5, 2)


def test_leave_one_out_scores_edge_cases_with_small_blocks(spark, dice, monkeypatch):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 4000)
    rows = [
        make_document(i, generate_text(dice, i)) for i in range(40)
    ] + make_edge_case_rows()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        documents = with_conflicting_columns(make_documents_df(spark, rows))
        actual = backoff.score_leave_one_out(documents, order=4).collect()
    corpus_counts = Counter()
    for _, text, *_ in rows:
        corpus_counts.update(reference_ngram_counts(text, 4))
    expected = []
    for doc_id, text, *_ in rows:
        corpus_counts.subtract(doc_counts := reference_ngram_counts(text, 4))
        expected.append(expected_row(doc_id, text, corpus_counts, 4))
        corpus_counts.update(doc_counts)
    assert_same_rows(actual, expected)


def test_handles_empty_corpus_and_model(spark, no_documents):
    assert backoff.score_leave_one_out(no_documents, order=1).collect() == []
    empty_model = backoff.count_ngrams(no_documents, order=1)
    actual = backoff.score_with_counts(
        documents_from_texts(spark, ["word", None]), empty_model, order=1
    )
    assert_same_rows(
        actual.collect(), [(0, 1, log10(0.4), 1, 2.5), (1, 0, 0.0, 0, None)]
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.backoff_scores(spark, sample_dir), sql.BACKOFF_SCORES, sample_dir
    )

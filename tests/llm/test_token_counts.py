"""Compare length histogram statistics with direct aggregations over the documents."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from semestra.llm import queries, token_counts
from semestra.sources.scratch import materialise
from semestra.sources.tables import create_small_df
from tests.llm.samples import (
    make_edge_case_rows,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def expected_histogram(lengths):
    for length in set(lengths):
        tail_lengths = [other for other in lengths if other >= length]
        cumulative_fraction = sum(other <= length for other in lengths) / len(lengths)
        retained_tokens = sum(min(other, length) for other in lengths)
        totals = len(tail_lengths), sum(tail_lengths), len(lengths), sum(lengths)
        yield length, lengths.count(
            length
        ), *totals, cumulative_fraction, retained_tokens


@pytest.fixture
def lengths(dice):
    return [
        0,
        0,
        1023,
        1024,
        10**7,
        *[512] * 45,
        *(dice.randrange(5000) for _ in range(50)),
    ]


def test_histogram_totals_quantiles_and_truncation_stats_match_reference(
    spark, lengths
):
    lengths_df = create_small_df(
        spark, [[length] for length in lengths], "n_tokens bigint"
    )
    histogram_df = materialise(token_counts.build_histogram(lengths_df))
    assert_same_rows(histogram_df.collect(), expected_histogram(lengths))
    assert_same_rows(
        token_counts.compute_totals(histogram_df).collect(), [(100, sum(lengths))]
    )

    quantiles_df = token_counts.quantiles(
        histogram_df, [percent / 100 for percent in range(101)]
    )
    sorted_lengths = [0, *sorted(lengths)]
    assert dict(quantiles_df.collect()) == {
        percent / 100: sorted_lengths[percent] for percent in range(101)
    }

    limits = [0, 1, 511, 512, 513, 2048, 10**7, 10**10]
    retained_by_limit = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    expected = [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(lengths) - tokens,
            tokens,
        )
        for limit, tokens in retained_by_limit.items()
    ]
    assert_same_rows(
        token_counts.compute_truncation_stats(histogram_df, limits).collect(), expected
    )


def test_token_counts_match_library_on_edge_cases(spark):
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    lengths = [
        len(reference.encode(text or "").ids) for _, text, *_ in make_edge_case_rows()
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    )
    histogram_df = token_counts.compute_length_histogram(
        documents_df, queries.corpus_tokenizer()
    )
    assert_same_rows(histogram_df.collect(), expected_histogram(lengths))


def test_empty_corpus_has_empty_histogram_and_zero_totals(no_documents):
    histogram_df = token_counts.compute_length_histogram(
        no_documents, queries.corpus_tokenizer()
    )
    assert histogram_df.collect() == []
    assert_same_rows(token_counts.compute_totals(histogram_df).collect(), [(0, 0)])

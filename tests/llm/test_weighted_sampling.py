"""Test that signature collision rates match the generalised Jaccard similarity."""

import re
from collections import Counter
from math import log, sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from semestra.llm import weighted_sampling
from semestra.sources.tables import create_small_df
from tests.llm.samples import (
    make_document,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)


def compute_term_weights(text):
    counts = Counter(re.findall(r"\S+", (text or "").lower(), re.ASCII))
    return {term: 1 + log(count) for term, count in counts.items()}


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    cases = [
        ([1.0], [4.0]),
        ([0.05], [0.1]),
        ([1.0, 1.0, 0], [0, 1.0, 1.0]),
        ([1.0, 2.5, 0.3, 70.0], [1.7, 1.0, 0, 50.0]),
        ([1.0, 1.7, 2.1, 1.0], [2.4, 1.0, 2.1, 0.5]),
    ]
    num_trials = 300
    rows = [
        (case, trial, side, f"{trial} {term}", weight)
        for case, vectors in enumerate(cases)
        for trial in range(num_trials)
        for side, weights in enumerate(vectors)
        for term, weight in enumerate(weights)
        if weight
    ]
    terms_df = create_small_df(
        spark, rows, "case int, trial int, side int, term string, weight double"
    )
    signatures_df = weighted_sampling.compute_weighted_signatures(
        terms_df, ["case", "trial", "side"]
    )
    similarity = weighted_sampling.estimate_similarity(
        F.min("signature"), F.max("signature")
    )
    rates_df = (
        signatures_df.groupBy("case", "trial")
        .agg(similarity.alias("rate"))
        .groupBy("case")
        .avg("rate")
    )
    tolerance = 4 * 0.5 / sqrt(num_trials * weighted_sampling.NUM_SAMPLES)
    assert dict(rates_df.collect()) == {
        case: pytest.approx(
            sum(map(min, *vectors)) / sum(map(max, *vectors)), abs=tolerance
        )
        for case, vectors in enumerate(cases)
    }


def test_text_signatures_match_weighted_term_signatures(spark, dice, capsys):
    text = generate_text(dice, 300)
    rows = [
        make_document(1, text),
        make_document(2, f" {text.upper()}\n"),
        *make_edge_case_rows(),
    ]
    partitioned_df = with_conflicting_columns(
        make_documents_df(spark, rows)
    ).repartition("doc_id")
    signatures_df = weighted_sampling.compute_signatures(partitioned_df)
    signatures_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)

    distinct_rows = list(dict.fromkeys(rows))
    term_rows = [
        (i, *term)
        for i, row in enumerate(distinct_rows)
        for term in compute_term_weights(row[1]).items()
    ]
    terms_df = create_small_df(spark, term_rows, "row int, term string, weight double")
    hashed_df = terms_df.withColumn("term", xxhash64("term"))
    expected = dict(
        weighted_sampling.compute_weighted_signatures(hashed_df, ["row"]).collect()
    )
    actual = signatures_df.withColumn(
        "hex", weighted_sampling.signature_to_hex("signature")
    ).collect()
    empty_signature = next(
        row.signature for row in actual if row.doc_id == make_edge_case_rows()[0][0]
    )
    assert Counter((row.doc_id, *row.signature) for row in actual) == Counter(
        (row[0], *expected.get(i, empty_signature))
        for i, row in enumerate(distinct_rows)
    )
    assert expected[0] == expected[1] and empty_signature not in expected.values()
    assert all(
        row.hex == "".join(f"{n % 2**32:08x}" for n in row.signature) for row in actual
    )


def test_compute_signatures_handles_empty_table(no_documents):
    assert weighted_sampling.compute_signatures(no_documents).collect() == []

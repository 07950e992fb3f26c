"""Test the toxicity and quality classifiers on held-out documents and edge cases.

The "offensive" words are made up for the tests.
"""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from semestra.llm import quality, queries, toxicity
from semestra.llm.logistic import fit_calibrated
from semestra.llm.text_cnn import CnnConfig, TextCnn
from semestra.llm.words import find_words
from semestra.sources.tables import create_small_df
from tests.llm.samples import (
    make_document,
    documents_from_texts,
    extended,
    make_edge_case_rows,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, fetch_sql_rows

EDGE_CASE_LABELS = [
    (None, 1),
    (10_000, None),
    (10_001, 7),
    (10_003, 0),
    (10_003, 1),
    (77_777, 1),
]


def make_labels_df(spark, rows):
    return create_small_df(spark, list(rows), "doc_id bigint, label int")


def held_out_f1(rows, labels, get_prediction):
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion = Counter((labels[row.doc_id], get_prediction(row)) for row in eval_rows)
    return (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
    )


@pytest.fixture
def insults(dice):
    """Return texts and their toxicity labels; every fourth text contains an offensive word."""
    toxic_words = [
        dice.choice(["grobnik", "snarfle"]) * (i % 4 == 0) for i in range(200)
    ]
    texts = [
        f"{generate_text(dice, 20)} {word} {generate_text(dice, 20)}"
        for word in toxic_words
    ]
    return texts, np.array([int(bool(word)) for word in toxic_words])


def test_gradients_match_finite_differences(insults):
    texts, labels = pa.array(insults[0]), insults[1]
    model = TextCnn.trained(texts, labels, CnnConfig(steps=3))
    rows, offsets = model._padded_rows(find_words(texts))
    dense_grads, embedding_indices, vector_grads = model._gradients(
        rows, offsets, labels
    )
    embedding_grads = np.zeros_like(model._embeddings)
    for indices in embedding_indices:
        np.add.at(embedding_grads, indices, vector_grads)

    def compute_loss():
        logits = model._log_odds(model._pool(rows, offsets)[0]).astype(float)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    params = model._filters, model._thresholds, model._weights, model._bias
    for param, gradient in zip(
        [*params, model._embeddings], [*dense_grads, embedding_grads]
    ):
        max_index, losses = np.abs(gradient).argmax(), []
        for delta in (1e-4, -2e-4, 1e-4):
            param.flat[max_index] += delta
            losses.append(compute_loss())
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(
            gradient.flat[max_index], rel=0.02
        )


def test_detects_single_toxic_word_in_long_text_regardless_of_batching(dice, insults):
    model = TextCnn.trained(pa.array(insults[0]), insults[1])
    long_text = generate_text(dice, 30_000)
    texts = [f"{long_text} grobnik", "", f"SNARFLES {long_text}", long_text, None]
    batch_scores = model.scores(pa.array(texts)).to_pylist()
    assert [score >= 0.7 for score in batch_scores] == [True, False, True, False, False]
    individual_scores = [
        model.scores(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]
    assert batch_scores == pytest.approx(individual_scores, abs=1e-6)


def test_toxicity_scores_every_edge_case_row(spark, insults):
    rows = [
        make_document(*id_and_text) for id_and_text in enumerate(insults[0])
    ] + make_edge_case_rows()
    labels_df = make_labels_df(
        spark, [*enumerate(insults[1][:150].tolist()), (0, 1), *EDGE_CASE_LABELS]
    )
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    actual = toxicity.score_toxicity(
        documents_df, labels_df, toxicity.SamplingConfig(100)
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    assert {row.doc_id for row in actual if row.flagged} == set(range(0, 200, 4))


def test_tuned_thresholds_maximise_f1_per_language(spark):
    scores_by_lang = {
        "low": [(0.1, 0), (0.305, 1)],
        None: [(0.855, 0), (0.99, 1)],
        "wide": [(0.1, 0), (1.0, 1)],
        "mixed": [(0.2, 0), (0.405, 1), (0.5, 0), (0.9, 1), (0.9, 1)],
    }
    rows = [
        (lang, *pair) for lang, pairs in scores_by_lang.items() for pair in pairs * 5
    ]
    scored_df = create_small_df(
        spark, [*rows, ("rare", 0.1, 1)], "lang string, score double, label int"
    )
    actual = dict(toxicity.tune_language_thresholds(scored_df).collect())
    assert actual == {"low": 0.3, None: 0.86, "wide": 0.7, "mixed": 0.4}


def test_toxicity_on_held_out_documents(spark, large_dir):
    predictions = queries.toxicity_predictions(spark, large_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    labels = dict(fetch_sql_rows(large_dir, "SELECT doc_id, toxic FROM labels"))
    assert held_out_f1(predictions, labels, lambda row: row.predicted) > 0.88
    assert held_out_f1(predictions, labels, lambda row: row.predicted_for_lang) > 0.88


def test_quality_on_held_out_documents(spark, sample_dir):
    predictions = queries.quality_predictions(spark, sample_dir).collect()
    low_quality_labels = dict(
        fetch_sql_rows(sample_dir, "SELECT doc_id, 1 - quality FROM labels")
    )
    assert held_out_f1(predictions, low_quality_labels, lambda row: not row.keep) > 0.95


def test_co_training_on_metadata_lowers_content_score_of_unlabelled_spam(spark, dice):
    high_quality = [
        make_document(doc_id, generate_text(dice, 80), source="press")
        for doc_id in range(300)
    ]
    spam = [
        make_document(doc_id, "BUY NOW!!! " * 40, source="farm")
        for doc_id in range(300, 400)
    ]
    keyword_lists = [generate_text(dice, 80).replace(" ", "; ") for _ in range(100)]
    unlabelled = [
        make_document(400 + i, text, source="farm")
        for i, text in enumerate(keyword_lists)
    ]
    documents_df = make_documents_df(spark, high_quality + spam + unlabelled)
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 300)) for doc_id in range(200, 400)]
    )

    def mean_content_score(num_rounds):
        config = quality.CoTrainingConfig(turns=num_rounds)
        scores_df = quality.score_quality(
            documents_df, labels_df, config, [col("source")]
        )
        return (
            scores_df.filter("identity.doc_id >= 400")
            .agg(avg("content_score"))
            .first()[0]
        )

    assert mean_content_score(num_rounds=0) > 0.5 > mean_content_score(num_rounds=1)


def test_calibrated_probabilities_match_observed_frequency():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(20_400, 60))
    labels = (rng.random(len(features)) < 1 / (1 + np.exp(-features[:, 0]))).astype(int)
    model, _ = fit_calibrated(features[:400], labels[:400], 400, penalty=0.01)
    predicted = 1 / (1 + np.exp(-model.log_odds(features[400:])))
    assert labels[400:][predicted > 0.6].mean() == pytest.approx(
        predicted[predicted > 0.6].mean(), abs=0.06
    )


def test_quality_filter_keeps_high_quality_rows_and_all_columns(
    spark, dice, nothing_is_small
):
    high_quality = [
        make_document(doc_id, generate_text(dice, 1 + doc_id % 90))
        for doc_id in range(150)
    ]
    high_quality += [
        high_quality[0],
        make_document(None, generate_text(dice, 50), None, None),
        make_document(1, generate_text(dice, 9000)),
    ]
    low_quality = [
        make_document(doc_id, f"{generate_text(dice, 1)}### " * 30)
        for doc_id in range(150, 200)
    ]
    blank = [
        make_document(None, None, None, None),
        make_document(201, " \n"),
        make_document(2, ""),
    ]
    labels_df = make_labels_df(
        spark, [(n, int(n < 150)) for n in range(0, 200, 2)] + EDGE_CASE_LABELS
    )
    documents_df = with_conflicting_columns(
        make_documents_df(spark, high_quality + low_quality + blank)
    )
    filtered_df = quality.drop_low_quality(
        documents_df, labels_df, quality.CoTrainingConfig(turns=1)
    )
    assert_same_rows(filtered_df.collect(), extended(high_quality))


def test_classifiers_handle_empty_labels_or_documents(spark, no_documents):
    documents_df = documents_from_texts(spark, ["some text", None])
    empty_labels_df = make_labels_df(spark, [])
    assert {
        row.score
        for row in toxicity.score_toxicity(documents_df, empty_labels_df).collect()
    } == {0.5}
    assert [
        row.doc_id
        for row in quality.drop_low_quality(documents_df, empty_labels_df).collect()
    ] == [0]
    labels_df = make_labels_df(spark, [(0, 0), (1, 1)])
    assert toxicity.score_toxicity(no_documents, labels_df).collect() == []
    assert quality.score_quality(no_documents, labels_df).collect() == []

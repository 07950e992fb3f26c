"""A quality classifier trained on a small labelled set by co-training (Blum and Mitchell, 1998).

One classifier uses only document content and the other only page metadata. In each iteration, both
score all unlabelled documents, and each one's most confident predictions become pseudo-labels for
the other. The final score combines their calibrated log-odds.

Features are computed once and materialised. Models are fitted on a bounded number of rows.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    regexp_count,
    xxhash64,
)

from semestra.llm.arrays import (
    to_struct_array,
    sizes_to_row_indices,
    find_run_offsets,
    sigmoid,
)
from semestra.llm.corpus import (
    get_consistent_labels,
    identity,
    make_text_udf,
    exclude_documents,
)
from semestra.llm.logistic import LinearModel, calibrate, fit_calibrated
from semestra.llm.words import hash_ngrams, split_on_whitespace
from semestra.sources.scratch import materialise

VIEWS = ("content", "metadata")
MIN_SCORE = 0.5

_PENALTIES = {"content": 0.03, "metadata": 3.0}
_NUM_BYTE_CLASSES = 97
_NUM_WORD_BUCKETS = 32
_FEATURE_DIMS = {"content": _NUM_BYTE_CLASSES + _NUM_WORD_BUCKETS + 4, "metadata": 128}


class CoTrainingConfig(NamedTuple):
    """Co-training hyperparameters.

    Training uses at most ``max_labelled`` labelled rows, sampled by hash, and runs for ``turns``
    iterations. In each iteration, a view contributes up to ``exchanged`` additional pseudo-labels
    with a predicted probability of at least ``confidence``.
    """

    max_labelled: int = 5000
    turns: int = 3
    exchanged: int = 300
    confidence: float = 0.95


def default_metadata_features() -> list[Column]:
    """Return the default categorical metadata features: source, language, size and line length."""
    num_chars = greatest(col("n_chars"), lit(1))
    num_lines = regexp_count("text", lit("\n")) + 1
    size_buckets = [floor(log2(num_chars)), floor(2 * log2(num_chars / num_lines))]
    return [col("source"), col("lang"), *size_buckets]


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    metadata_features: Sequence[Column] | None = None,
) -> DataFrame:
    """Return ``identity``, ``content_score``, ``metadata_score``, ``score`` and ``keep`` per row.

    ``labels`` has ``doc_id`` and ``label``, where 1 marks a good document. Null or blank text scores
    0, and null metadata is treated as its own category. Training requires both classes; if either
    is missing, every non-blank text scores 0.5 and is kept. Duplicate rows are preserved.
    """
    categorical_cols = (
        default_metadata_features() if metadata_features is None else metadata_features
    )
    hash_buckets = [
        pmod(F.hash(lit(index), column), _FEATURE_DIMS["metadata"])
        for index, column in enumerate(categorical_cols)
    ]
    doc_features = documents.select(
        "doc_id",
        identity().alias("identity"),
        make_text_udf(_extract_content_features, "binary")("text").alias("content"),
        array(*hash_buckets).alias("metadata"),
    )
    features = materialise(
        doc_features.join(get_consistent_labels(labels), "doc_id", "left")
    )
    model = co_train(features.filter("content IS NOT NULL"), config)
    scores = features.select("identity", model.scores().alias("of")).select(
        "identity", "of.*"
    )
    return scores.withColumn("keep", col("score") >= MIN_SCORE)


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``keep``, preserving all columns."""
    return exclude_documents(
        documents, score_quality(documents, labels, config).filter("NOT keep")
    )


class QualityModel(NamedTuple):
    """Calibrated per-view classifiers, their ensemble, and each view's received pseudo-label count."""

    views: dict[str, LinearModel]
    combined: LinearModel
    received: dict[str, int]

    def scores(self) -> Column:
        """Return a struct of per-view and combined probabilities computed from the feature columns."""

        def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for columns in batches:
                matrices = _to_feature_matrices(*columns)
                view_models = self.views.items()
                log_odds = {
                    f"{view}_score": model.log_odds(matrices[view])
                    for view, model in view_models
                }
                log_odds["score"] = self.combined.log_odds(
                    np.column_stack([*log_odds.values()])
                )
                has_words = columns[0].is_valid().to_numpy(zero_copy_only=False)
                yield to_struct_array(
                    **{name: sigmoid(log_odds[name]) * has_words for name in log_odds}
                )

        schema = "content_score double, metadata_score double, score double"
        return arrow_udf(predict, schema)(*VIEWS)


def co_train(features: DataFrame, config: CoTrainingConfig) -> QualityModel:
    """Train on a materialised table of ``identity``, nullable ``label`` and both views' features."""
    labelled = features.filter("label IS NOT NULL")
    hash_ordered_ids = (
        labelled.select("identity").distinct().orderBy(xxhash64("identity"))
    )
    sampled_ids = hash_ordered_ids.limit(config.max_labelled)
    seed_set = _collect_features(labelled, sampled_ids)
    if len(seed_set["label"].unique()) < 2:
        neutral_models = {
            view: LinearModel(np.zeros(_FEATURE_DIMS[view]), 0.0) for view in VIEWS
        }
        return QualityModel(
            neutral_models,
            LinearModel(np.zeros(len(VIEWS)), 0.0),
            dict.fromkeys(VIEWS, 0),
        )
    model = _fit_quality_model(seed_set, dict.fromkeys(VIEWS, seed_set[:0]))
    unlabelled = features.filter("label IS NULL")
    positive_rate = pc.mean(seed_set["label"]).as_py()
    for iteration in range(1, config.turns + 1):
        positive_quota = round(iteration * config.exchanged * positive_rate)
        quotas = {1: positive_quota, 0: iteration * config.exchanged - positive_quota}
        pseudo_labels = _select_pseudo_labels(
            unlabelled, model, quotas, config.confidence
        )
        pseudo_labelled = _collect_features(unlabelled.drop("label"), pseudo_labels)
        model = _fit_quality_model(
            seed_set,
            {
                view: pseudo_labelled.filter(pc.field("teacher") != view)
                for view in VIEWS
            },
        )
    return model


def _select_pseudo_labels(
    unlabelled: DataFrame,
    model: QualityModel,
    quotas: dict[int, int],
    min_confidence: float,
) -> DataFrame:
    """Select the highest-confidence documents for each view (``teacher``) and ``label``."""
    scores = materialise(unlabelled.select("identity", model.scores().alias("of")))

    def select_most_confident(view: str, label: int) -> DataFrame:
        uncertainty = F.abs(col(f"of.{view}_score") - label)
        candidates = scores.filter(uncertainty <= 1 - min_confidence)
        top_k = candidates.orderBy(F.round(uncertainty, 9), xxhash64("identity")).limit(
            quotas[label]
        )
        return top_k.select(
            "identity", lit(view).alias("teacher"), lit(label).alias("label")
        )

    return reduce(
        DataFrame.union,
        (select_most_confident(view, label) for view in VIEWS for label in quotas),
    )


def _collect_features(features: DataFrame, sample: DataFrame) -> pa.Table:
    """Collect the features for each distinct row of a bounded sample, in deterministic order."""
    rows = features.join(broadcast(sample.distinct()), "identity").dropDuplicates(
        sample.columns
    )
    return (
        rows.withColumn("order", xxhash64(*sample.columns)).toArrow().sort_by("order")
    )


def _fit_quality_model(
    seed_set: pa.Table, pseudo_labelled: dict[str, pa.Table]
) -> QualityModel:
    view_models, oof_log_odds = {}, {}
    for view in VIEWS:
        training_set = pa.concat_tables(
            (
                table.select([*VIEWS, "label"])
                for table in (seed_set, pseudo_labelled[view])
            ),
            promote_options="default",
        )
        matrix = _to_feature_matrices(
            *(training_set[name].combine_chunks() for name in VIEWS)
        )[view]
        labels = training_set["label"].to_numpy()
        view_models[view], oof_log_odds[view] = fit_calibrated(
            matrix, labels, len(seed_set), _PENALTIES[view]
        )
    combined = calibrate(
        np.column_stack([*oof_log_odds.values()]), seed_set["label"].to_numpy()
    )
    return QualityModel(
        view_models, combined, {view: len(pseudo_labelled[view]) for view in VIEWS}
    )


def _to_feature_matrices(
    content: pa.Array, metadata: pa.Array
) -> dict[str, np.ndarray]:
    """Decode the stored features of both views into dense matrices."""
    zero_vector = np.zeros(_FEATURE_DIMS["content"], np.float16).tobytes()
    content_values = np.frombuffer(
        b"".join(pc.fill_null(content, zero_vector).to_pylist()), np.float16
    )
    one_hot = np.zeros((len(metadata), _FEATURE_DIMS["metadata"]))
    one_hot[
        sizes_to_row_indices(metadata.value_lengths().to_numpy()),
        metadata.flatten().to_numpy(),
    ] = 1
    return {
        "content": content_values.reshape(-1, _FEATURE_DIMS["content"]).astype(float),
        "metadata": one_hot,
    }


def _extract_content_features(texts: pa.Array) -> pa.Array:
    """Return byte frequencies, hashed word frequencies and repetition ratios as packed float16."""
    words = split_on_whitespace(texts)
    num_rows = len(texts)
    hashes = words.hashes()
    row_indices = sizes_to_row_indices(words.counts)

    def compute_sqrt_frequencies(
        sizes: np.ndarray, buckets: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        counts = np.bincount(
            sizes_to_row_indices(sizes) * num_buckets + buckets,
            minlength=num_rows * num_buckets,
        )
        return np.sqrt(
            counts.reshape(num_rows, num_buckets) / np.maximum(sizes, 1)[:, None]
        )

    def compute_word_fraction(match_row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(match_row_indices, minlength=num_rows) / np.maximum(
            words.counts, 1
        )

    def compute_duplicate_ngram_fraction(order: int) -> np.ndarray:
        ngrams = (hash_ngrams(hashes, order) >> 24).astype(np.int64)
        is_within_row = row_indices[: len(ngrams)] == row_indices[order - 1 :]
        keys = np.sort((row_indices[: len(ngrams)] << 40 | ngrams)[is_within_row])
        return compute_word_fraction(np.delete(keys, find_run_offsets(keys)[:-1]) >> 40)

    byte_counts = pc.fill_null(pc.binary_length(texts), 0).to_numpy() + 1
    is_consecutive_duplicate = (hashes[1:] == hashes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    features = np.column_stack(
        [
            compute_sqrt_frequencies(
                byte_counts, np.clip(words.data, 31, 127) - 31, _NUM_BYTE_CLASSES
            ),
            compute_sqrt_frequencies(
                words.counts,
                (hashes % _NUM_WORD_BUCKETS).astype(np.int64),
                _NUM_WORD_BUCKETS,
            ),
            *map(compute_duplicate_ngram_fraction, (1, 2, 4)),
            compute_word_fraction(row_indices[1:][is_consecutive_duplicate]),
        ]
    ).astype(np.float16)
    return pa.array(
        [row.tobytes() for row in features], pa.binary(), mask=words.counts == 0
    )

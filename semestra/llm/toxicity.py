"""Toxicity scores from a convolutional classifier, with a decision threshold for each language.

The model is trained on a bounded sample of the labelled documents, with text as its only input.
The remaining labelled documents are used to calibrate the thresholds from a score histogram.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from semestra.llm.corpus import get_consistent_labels, identity, make_text_udf
from semestra.llm.text_cnn import CnnConfig, TextCnn
from semestra.operators.joins import join_key_aggregates
from semestra.operators.ranking import first_per_group
from semestra.sources.scratch import materialise

DEFAULT_THRESHOLD = 0.7

# Minimum number of calibration documents per class for a language to get its own threshold.
MIN_CALIBRATION_DOCUMENTS = 5

_THRESHOLD_STEPS = 100
_CALIBRATION_MODULUS = 8


class SamplingConfig(NamedTuple):
    """Size limits for the training sample, which consists of whole texts sampled by hash.

    Texts larger than 1/16 of ``max_bytes`` are excluded, and 1/8 of the labelled texts are always
    held out for calibration.
    """

    max_documents: int = 8000
    max_bytes: int = 2**24


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sampling_config: SamplingConfig = SamplingConfig(),
    cnn_config: CnnConfig = CnnConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``score``, language ``threshold`` and ``flagged``.

    ``labels`` has ``doc_id`` and ``label``, which is 1 for a toxic document. Null text is scored as
    an empty string, and a null language is treated as a separate language. Duplicate rows are
    preserved. If there are no labels, every score is 0.5.
    """
    labels = get_consistent_labels(labels)
    training_sample = _sample_training_documents(documents, labels, sampling_config)
    texts = documents.select(identity().alias("identity"), "text")
    training_df = texts.join(broadcast(training_sample), "identity").dropDuplicates(
        ["lot"]
    )
    table = training_df.toArrow().sort_by("lot")
    model = TextCnn.trained(
        table["text"].combine_chunks(), table["label"].to_numpy(), cnn_config
    )

    score = make_text_udf(model.scores, "double")("text").alias("score")
    scored = materialise(
        documents.select("doc_id", "lang", identity().alias("identity"), score)
    )
    is_training_text = col("identity.text_hash") == col("text_hash")
    holdout = scored.join(
        broadcast(training_sample.select("identity.text_hash")),
        is_training_text,
        "anti",
    )
    thresholds = tune_language_thresholds(holdout.join(labels, "doc_id"))

    language_key = struct("lang").alias("language")
    joined = join_key_aggregates(
        scored.select("*", language_key),
        thresholds.select(language_key, "threshold"),
        ["language"],
        "left",
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    flagged = (col("score") >= threshold).alias("flagged")
    return joined.select(
        "doc_id", "lang", "score", threshold.alias("threshold"), flagged
    )


def tune_language_thresholds(scored: DataFrame) -> DataFrame:
    """Find the ``threshold`` that maximises F1 per ``lang``, given ``score`` and ``label``.

    Thresholds are multiples of 0.01. Ties go to the threshold closest to the default.
    """
    score_bin = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).alias("level")
    counts = count("*").alias("all"), F.sum("label").alias("toxic")
    histogram = scored.groupBy("lang", score_bin).agg(*counts)
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("level"))
    toxic_count = F.sum("toxic").over(lang_window)
    total_count = F.sum("all").over(lang_window)
    # Every threshold down to just above the next non-empty bin flags the same documents.
    min_equivalent_bin = lead("level", default=-1).over(desc_window) + 1
    default_bin = lit(round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS))
    nearest_bin = least("level", greatest(min_equivalent_bin, default_bin))
    candidates = histogram.select(
        "lang",
        (nearest_bin / _THRESHOLD_STEPS).alias("threshold"),
        (
            2
            * F.sum("toxic").over(desc_window)
            / (F.sum("all").over(desc_window) + toxic_count)
        ).alias("f1"),
        least(toxic_count, total_count - toxic_count).alias("rarer_label"),
    ).filter(col("rarer_label") >= MIN_CALIBRATION_DOCUMENTS)
    order_by = [desc("f1"), F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold"]
    return first_per_group(candidates, ["lang"], order_by).select("lang", "threshold")


def _sample_training_documents(
    documents: DataFrame, labels: DataFrame, config: SamplingConfig
) -> DataFrame:
    """Return the ``identity``, ``label`` and sampling hash (``lot``) per distinct training text."""
    size = coalesce(octet_length("text"), lit(0)).alias("size")
    eligible = (
        documents.select("doc_id", identity().alias("identity"), size)
        .filter(pmod("identity.text_hash", _CALIBRATION_MODULUS) > 0)
        .filter(col("size") <= config.max_bytes // 16)
        .join(labels, "doc_id")
        .withColumn("lot", xxhash64("identity.text_hash", "label"))
    )
    deduplicated = first_per_group(eligible, ["lot"], ["doc_id"]).orderBy("lot")
    cumulative_bytes = F.sum("size").over(Window.orderBy("lot"))
    candidates = deduplicated.limit(config.max_documents).withColumn(
        "filled", cumulative_bytes
    )
    sampled = candidates.filter(col("filled") <= config.max_bytes)
    return materialise(sampled.select("identity", "label", "lot"))

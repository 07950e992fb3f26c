"""Queries that run each operator on a directory of corpus tables with production parameters."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from semestra.llm import (
    backoff,
    bpe,
    decontamination,
    pii,
    quality,
    repeats,
    simhash,
    token_counts,
    toxicity,
)
from semestra.llm.corpus import is_held_out, read_benchmark, read_documents, read_labels
from semestra.llm.identifiers import IDENTIFIER_KINDS

TOKENIZER_FILE = "word_bpe_49k.json"


def corpus_tokenizer(tokenizer_dir: str | None = None) -> bpe.BpeTokenizer:
    """Load the corpus tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.load_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out trigram score and perplexity of each document."""
    return backoff.score_leave_one_out(read_documents(spark, data_dir))


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity using both the default and per-language thresholds.

    Labels of ``held_out`` documents are excluded from training and reserved for evaluation.
    """
    train_labels = read_labels(spark, data_dir, "toxic").filter(~is_held_out())
    return toxicity.score_toxicity(
        read_documents(spark, data_dir), train_labels
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        col("threshold").alias("lang_threshold"),
        col("flagged").cast("int").alias("predicted_for_lang"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication statistics and a digest of the remaining text."""
    return repeats.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = corpus_tokenizer()
    return bpe.encode_documents(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains."""
    documents = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    return decontamination.flag_contamination(documents, benchmark)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts and digest, and all PII spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", entries)

    return pii.personal_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``keep`` flag with its combined and per-view quality scores.

    Labels of ``held_out`` documents are excluded from training and reserved for evaluation.
    """
    train_labels = read_labels(spark, data_dir, "quality").filter(~is_held_out())
    scores = quality.score_quality(read_documents(spark, data_dir), train_labels)
    predictions = scores.select(
        "identity.doc_id", "keep", "score", "content_score", "metadata_score"
    )
    return predictions.withColumn("held_out", is_held_out())


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and totals under each length limit."""
    return token_counts.compute_length_histogram(
        read_documents(spark, data_dir), corpus_tokenizer()
    )

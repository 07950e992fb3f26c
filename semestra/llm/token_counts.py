"""Corpus token statistics computed from an exact histogram of tokenized document lengths.

The corpus is tokenized once. A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths, so
downstream queries run against a small table regardless of corpus size.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    when,
)

from semestra.llm.bpe import BpeTokenizer
from semestra.sources.scratch import materialise

# Suffix sums are computed in parallel within length buckets of this size, then across buckets.
_LENGTH_BUCKET_SIZE = 1024


def compute_length_histogram(
    documents: DataFrame, tokenizer: BpeTokenizer
) -> DataFrame:
    """Run ``build_histogram`` on token counts. Null texts have 0 tokens; duplicates are counted."""
    return build_histogram(documents.select(tokenizer.count("text").alias("n_tokens")))


def build_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, with ``n_documents`` and these aggregates:

    - ``documents_at_least``, ``tokens_at_least``: totals for documents of that length or more;
    - ``total_documents``, ``total_tokens``: totals for the corpus;
    - ``quantile``: the fraction of documents of that length or less;
    - ``truncated_tokens``: the corpus token count if that length were the context limit.
    """
    length = col("n_tokens")
    doc_count = col("n_documents")
    counts = materialise(
        lengths.groupBy("n_tokens").agg(count("*").alias("n_documents"))
    )
    bucketed = counts.withColumn("band", floor(length / _LENGTH_BUCKET_SIZE))
    bucket_totals = bucketed.groupBy("band").agg(
        F.sum(doc_count).alias("documents"), F.sum(length * doc_count).alias("tokens")
    )
    desc_window = Window.orderBy(desc("band"))
    global_window = Window.partitionBy()
    for name in ("documents", "tokens"):
        sum_above = F.sum(name).over(desc_window) - col(name)
        total = F.sum(name).over(global_window)
        bucket_totals = bucket_totals.withColumns(
            {f"{name}_above": sum_above, f"total_{name}": total}
        )

    bucket_window = Window.partitionBy("band").orderBy(length.desc())
    suffix_sums = bucketed.join(bucket_totals, "band").select(
        length,
        doc_count,
        (F.sum(doc_count).over(bucket_window) + col("documents_above")).alias(
            "documents_at_least"
        ),
        (F.sum(length * doc_count).over(bucket_window) + col("tokens_above")).alias(
            "tokens_at_least"
        ),
        "total_documents",
        "total_tokens",
    )
    cumulative_docs = col("total_documents") - col("documents_at_least") + doc_count
    return suffix_sums.withColumns(
        {
            "quantile": cumulative_docs / col("total_documents"),
            "truncated_tokens": col("total_tokens") - _tokens_over_limit(length),
        }
    )


def compute_totals(histogram: DataFrame) -> DataFrame:
    """Return one row with ``total_documents`` and ``total_tokens``, both 0 for an empty corpus."""
    names = ("total_documents", "total_tokens")
    return histogram.agg(*(coalesce(F.max(name), lit(0)).alias(name) for name in names))


def quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering that fraction of documents."""
    exact_probabilities = array(*(lit(Decimal(str(p))) for p in probabilities))
    cumulative_docs = (
        col("total_documents") - col("documents_at_least") + col("n_documents")
    )
    return (
        histogram.withColumn("share", explode(exact_probabilities))
        .filter(cumulative_docs >= col("share") * col("total_documents"))
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def compute_truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``tokens_cut`` and ``truncated_tokens`` per ``context_limit``.

    Uses the suffix sums of the first length above the limit, which are the maximum over all
    lengths above it. An empty corpus returns no rows.
    """
    limit = col("context_limit")

    def max_above_limit(value: Column) -> Column:
        return F.max(when(col("n_tokens") > limit, value).otherwise(0))

    exploded_limits = explode(lit(list(limits)).cast("array<bigint>"))
    tokens_cut = max_above_limit(_tokens_over_limit(limit))
    return (
        histogram.withColumn("context_limit", exploded_limits)
        .groupBy(limit)
        .agg(
            max_above_limit(col("documents_at_least")).alias("documents_cut"),
            tokens_cut.alias("tokens_cut"),
            (F.max("total_tokens") - tokens_cut).alias("truncated_tokens"),
        )
    )


def _tokens_over_limit(limit: Column) -> Column:
    return col("tokens_at_least") - limit * col("documents_at_least")

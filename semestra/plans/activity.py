"""Sums and counts of the view counters. Unlike means, they can be re-aggregated to a coarser grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

VIEW_COUNTERS = ("s_all", "s_course_viewed", "s_q_attempt_viewed")


def aggregate_counters(logs: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``log_rows``, ``<counter>_sum`` and ``<counter>_count`` (non-null) per group."""
    sums = [F.sum(counter).alias(f"{counter}_sum") for counter in VIEW_COUNTERS]
    counts = [count(counter).alias(f"{counter}_count") for counter in VIEW_COUNTERS]
    return logs.groupBy(*group_cols).agg(count("*").alias("log_rows"), *sums, *counts)


def merge_totals(totals: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Re-aggregate counter totals to a coarser grain."""
    metric_cols = [
        f"{counter}_{suffix}"
        for suffix in ("sum", "count")
        for counter in VIEW_COUNTERS
    ]
    return totals.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ["log_rows", *metric_cols])
    )


def counter_mean(counter: str) -> Column:
    """Compute a counter's mean from its sum and count, or null if the count is zero."""
    return try_divide(f"{counter}_sum", f"{counter}_count")


def view_means() -> list[Column]:
    """Return an ``avg_<counter>`` column for each view counter, computed from its totals."""
    return [counter_mean(counter).alias(f"avg_{counter}") for counter in VIEW_COUNTERS]

"""Exact ranks and quantiles that never sort a whole table, or a whole group, in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    signum,
    when,
)

from semestra.operators.joins import join_key_aggregates

# Each bucket is 1/64 wider than the previous one, so about 4,000 cover the bigint range.
_BUCKET_GROWTH_FACTOR = 64


def cumulative_counts(
    df: DataFrame, value_col: str, by: Sequence[str] = (), band_width: float = 1024
) -> DataFrame:
    """Return ``rows_below``, ``rows_equal`` and ``group_rows`` per group and distinct value.

    Rows are first counted per value, so ties add no work. The running sum is then computed in two
    stages: in parallel within buckets of adjacent values, and across the few bucket totals.
    ``band_width`` is the width of the bucket that starts at zero. Keys and values must be non-null.
    """
    scaled = col(value_col) / (band_width * _BUCKET_GROWTH_FACTOR)
    bucket = floor(signum(scaled) * log1p(F.abs(scaled)) * _BUCKET_GROWTH_FACTOR)
    counts = (
        df.groupBy(*by, value_col)
        .agg(count("*").alias("rows_equal"))
        .withColumn("band", bucket)
    )

    group_window = Window.partitionBy(*by)
    bucket_offsets = (
        counts.groupBy(*by, "band")
        .agg(F.sum("rows_equal").alias("size"))
        .select(
            *by,
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - col("size")).alias(
                "below_band"
            ),
            F.sum("size").over(group_window).alias("group_rows"),
        )
    )
    running_count = F.sum("rows_equal").over(
        Window.partitionBy(*by, "band").orderBy(value_col)
    )
    rows_below = col("below_band") + running_count - col("rows_equal")
    return counts.join(bucket_offsets, [*by, "band"]).select(
        *by, value_col, rows_below.alias("rows_below"), "rows_equal", "group_rows"
    )


def with_ranks(
    df: DataFrame, value_col: str, by: Sequence[str] = (), band_width: float = 1024
) -> DataFrame:
    """Add ``percent_rank`` (ascending) and ``top_rank`` (1 for the greatest) within each group.

    Both match Spark's window functions, and are null for null values. ``df`` is read several times,
    so it should be materialised.
    """
    rows_below = col("rows_below")
    group_size = col("group_rows")
    ranks = cumulative_counts(
        df.dropna(subset=[value_col]), value_col, by, band_width
    ).select(
        *by,
        value_col,
        (rows_below / greatest(group_size - 1, lit(1))).alias("percent_rank"),
        (group_size - rows_below - col("rows_equal") + 1).alias("top_rank"),
    )
    return join_key_aggregates(df, ranks, [*by, value_col], "left")


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    interpolate: bool = True,
) -> DataFrame:
    """Return a ``quantiles`` array per group: the sorted values at 0-based positions p * (n - 1).

    Fractional positions are interpolated linearly, or rounded down if ``interpolate`` is false.
    """
    rows_below = col("rows_below")
    rows_equal = col("rows_equal")

    def get_value_at(index: Column) -> Column:
        return F.max(
            when(
                (rows_below <= index) & (index < rows_below + rows_equal),
                col(value_col),
            )
        )

    def compute_quantile(probability: float) -> Column:
        position = (col("group_rows") - 1) * probability
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        if not interpolate:
            return lower
        return lower + F.max(position % 1) * (upper.cast("double") - lower)

    quantiles = array(*map(compute_quantile, probabilities)).alias("quantiles")
    return cumulative_counts(df, value_col, by).groupBy(*by).agg(quantiles)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``), so each task
    shuffles at most ``n`` rows even for the largest group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all of its columns."""
    return top_n_per_group(df, by, order_by, 1).drop("place")


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows overall, with a 1-based row number in ``place``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))

"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from semestra.sources.scratch import materialise, materialise_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges must satisfy ``low`` < ``high``. Root nodes have no output row. Each iteration runs both
    steps in a single write, which also collects the metric used to check for convergence.
    """
    edges = materialise(edges.select("low", "high").distinct())
    has_changed = True
    while has_changed:
        edges, metrics = materialise_with_metrics(
            _small_star(_large_star(edges)), moved=F.max("moved")
        )
        has_changed = metrics["moved"]
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_find_min_neighbours(edges), col("low") == col("node"), "left")
    endpoints = [coalesce("lowest", "low").alias("low"), "high"]
    return joined.groupBy(*endpoints).agg(
        F.max(col("lowest").isNotNull()).alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges), col("high") == col("node"))
    is_unchanged = col("low") == col("lowest")
    new_high = when(is_unchanged, col("high")).otherwise(col("low"))
    moved = (col("moved") | ~is_unchanged).alias("moved")
    relinked = joined.select(col("lowest").alias("low"), new_high.alias("high"), moved)
    return relinked.groupBy("low", "high").agg(F.max("moved").alias("moved"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour (``lowest``) of each ``node`` that has a smaller neighbour.

    ``node`` is an aggregate rather than the grouping key, so joining on it forces a new shuffle.
    Adaptive query execution needs that shuffle to split a high-degree node's edges across tasks.
    """
    by_node = edges.groupBy("high").agg(
        F.max("high").alias("node"), F.min("low").alias("lowest")
    )
    return by_node.drop("high")

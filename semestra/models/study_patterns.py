"""Study patterns: enrolments clustered by how their activity is distributed over the term."""

import logging
import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    sqrt,
    var_pop,
    when,
    zip_with,
)

from semestra.functions.weeks import SPRING_2025, Term
from semestra.models.holdout import report
from semestra.operators.sizing import broadcast_if_small
from semestra.plans.enrolments import ENROLMENT_KEY, enrolled
from semestra.sources.namespace import Namespace
from semestra.sources.scratch import materialise

MEAN_PROFILES = "study_patterns"
MAX_STARTS = 5

log = logging.getLogger(__name__)


def build_activity_profiles(logs: DataFrame, term: Term = SPRING_2025) -> DataFrame:
    """Build a ``profile`` of weekly event shares for each enrolment active in the term."""
    week, events = col("num_week"), col("s_all")
    shares = [
        F.sum(when(week == w, events).otherwise(0)) / F.sum(events) for w in term.weeks
    ]
    return (
        enrolled(logs)
        .filter(week.between(term.first_week, term.last_week) & (events > 0))
        .groupBy(*ENROLMENT_KEY)
        .agg(F.sum(events).alias("total_events"), array(*shares).alias("profile"))
    )


def study_patterns(
    logs: DataFrame, target: Namespace, num_clusters: int = 5, term: Term = SPRING_2025
) -> DataFrame:
    """Return each enrolment's k-means ``cluster`` and its ``distance`` from the cluster centroid.

    The centroids (mean profiles) are written to ``target``, along with the training cost (sum of
    squared distances) and the cost of a baseline that groups enrolments by the part of the term in
    which they peak. A warning is logged if no k-means run matches or beats the baseline.
    """
    profiles = materialise(build_activity_profiles(logs, term))
    if _all_profiles_equal(profiles):
        # Spark's k-means fails to initialise with fewer than two distinct points.
        clustered = profiles.withColumns({"cluster": lit(0), "distance": lit(0.0)})
        _save_mean_profiles(clustered, target, term)
    else:
        vectors = profiles.withColumn("features", array_to_vector(col("profile")))
        baseline_cost = _cost_by_peak_week(profiles, num_clusters, term)
        model = _fit_kmeans(vectors, num_clusters, cost_to_beat=baseline_cost)
        report(
            target,
            MEAN_PROFILES,
            {"cost": _get_training_cost(model), "cost_by_peak_week": baseline_cost},
        )
        clustered = model.transform(vectors)
        centroids = broadcast_if_small(_save_mean_profiles(clustered, target, term))
        clustered = clustered.join(centroids, "cluster").withColumn(
            "distance", _distance_to_mean()
        )
    return clustered.select(*ENROLMENT_KEY, "total_events", "cluster", "distance")


def _fit_kmeans(
    vectors: DataFrame, num_clusters: int, cost_to_beat: float
) -> KMeansModel:
    """Return the best of up to ``MAX_STARTS`` k-means runs, stopping at ``cost_to_beat`` or less."""
    models = []
    for seed in range(1, MAX_STARTS + 1):
        kmeans = KMeans(
            k=num_clusters, predictionCol="cluster", maxIter=60, tol=5e-4, seed=seed
        )
        # The block solver fails if there are fewer distinct profiles than clusters.
        models.append(kmeans.setSolver("row").fit(vectors))
        if _get_training_cost(models[-1]) <= cost_to_beat:
            return models[-1]
    best_model = min(models, key=_get_training_cost)
    log.warning(
        "k-means costs %g, more than grouping by peak week: %g",
        _get_training_cost(best_model),
        cost_to_beat,
    )
    return best_model


def _get_training_cost(model: KMeansModel) -> float:
    return model.summary.trainingCost


def _cost_by_peak_week(profiles: DataFrame, num_periods: int, term: Term) -> float:
    num_weeks = len(term.weeks)
    peak_index = array_position("profile", array_max("profile")) - 1
    variance = sum(var_pop(col("profile")[index]) for index in range(num_weeks))
    by_period = profiles.groupBy(floor(peak_index / math.ceil(num_weeks / num_periods)))
    return (
        by_period.agg((variance * count("*")).alias("cost"))
        .agg(F.sum("cost"))
        .first()[0]
    )


def _all_profiles_equal(profiles: DataFrame) -> bool:
    first = profiles.first()
    return (
        first is None or profiles.filter(col("profile") != lit(first.profile)).isEmpty()
    )


def _save_mean_profiles(
    clustered: DataFrame, target: Namespace, term: Term
) -> DataFrame:
    mean_profile = array(
        *(avg(col("profile")[index]) for index in range(len(term.weeks)))
    )
    centroids = clustered.groupBy("cluster").agg(
        count("*").alias("enrolments"), mean_profile.alias("mean_profile")
    )
    target.publish(replace={MEAN_PROFILES: centroids})
    return target.read(MEAN_PROFILES)


def _distance_to_mean() -> Column:
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) * (x - mean)
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

"""Course-level reports: peak activity, student overlap and clustering."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, when

from semestra.functions.labels import BUDGET_CODE, PAID_CODE
from semestra.operators.components import find_connected_components
from semestra.operators.cooccurrence import count_cooccurrences, find_similar_items
from semestra.operators.joins import join_key_aggregates
from semestra.operators.ranking import first_per_group
from semestra.plans.enrolments import ENROLMENT_KEY, enrolled
from semestra.sources.scratch import materialise


def course_peak_week(logs: DataFrame) -> DataFrame:
    """Return each course's peak week, with mean events for state-funded and fee-paying students."""

    def mean_events(funding_code: str) -> Column:
        return avg(when(col("name_osno") == funding_code, col("s_all")))

    weekly = (
        logs.dropna(subset=["courseid", "num_week", "s_all"])
        .groupBy("courseid", col("num_week").alias("peak_week"))
        .agg(
            F.sum("s_all").alias("peak_events"),
            mean_events(BUDGET_CODE).alias("budget_avg_events"),
            mean_events(PAID_CODE).alias("contract_avg_events"),
        )
    )
    return first_per_group(weekly, ["courseid"], [desc("peak_events"), "peak_week"])


def course_overlap(logs: DataFrame) -> DataFrame:
    """Compute the shared student count and Jaccard similarity of each overlapping course pair."""
    return count_cooccurrences(
        _get_distinct_enrolments(logs), group="userid", item="courseid"
    ).select(
        col("low").alias("course_a"),
        col("high").alias("course_b"),
        col("together").alias("shared_students"),
        (col("together") / col("in_either")).alias("jaccard"),
    )


def course_clusters(
    logs: DataFrame, min_jaccard: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Infer study programmes as connected components of courses with high student overlap.

    The cluster id is its minimum course id. A course with no edges forms a singleton cluster.
    """
    enrolments = _get_distinct_enrolments(logs)
    edges = find_similar_items(
        enrolments, group="userid", item="courseid", threshold=min_jaccard
    )
    components = find_connected_components(edges).withColumnRenamed("node", "courseid")
    courses = (
        enrolments.select("courseid").distinct().join(components, "courseid", "left")
    )
    assignments = materialise(
        courses.select("courseid", coalesce("root", "courseid").alias("cluster_id"))
    )
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    assignments_with_size = join_key_aggregates(
        assignments, cluster_sizes, ["cluster_id"]
    )
    return assignments_with_size.select("courseid", "cluster_id", "cluster_size")


def _get_distinct_enrolments(logs: DataFrame) -> DataFrame:
    return materialise(enrolled(logs).select(*ENROLMENT_KEY).distinct())

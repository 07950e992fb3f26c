"""Reports that may use approximation, trading a small, documented error for lower compute cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
)

from semestra.functions.labels import CATEGORY_PERCENTILES, activity_category
from semestra.functions.ordering import total_key
from semestra.operators.ranking import top_n_rows
from semestra.plans.enrolments import aggregate_graded_enrolments
from semestra.sources.namespace import Namespace
from semestra.sources.scratch import materialise

SKETCH_TABLE = "active_student_sketches"

# HyperLogLog with 2**13 registers: at most 8 kB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def store_student_sketches(logs: DataFrame, namespace: Namespace) -> None:
    """Append one HyperLogLog sketch of active students per department and week to the sketch table.

    Sketches are merged on read and ignore duplicates, so batches can be appended in any order and
    safely replayed.
    """
    active_logs = logs.dropna(subset=["userid", "depart", "num_week"]).filter(
        col("s_all") > 0
    )
    sketches = active_logs.groupBy("depart", "num_week").agg(
        hll_sketch_agg("userid", SKETCH_BITS).alias("sketch")
    )
    namespace.publish(append={SKETCH_TABLE: sketches})


def estimate_distinct_students(namespace: Namespace) -> DataFrame:
    """Estimate distinct active students by department, week and overall, using only the sketches."""
    has_department = col("depart").isNotNull()
    has_week = col("num_week").isNotNull()
    level = (
        when(has_department & has_week, "department_week")
        .when(has_department, "department")
        .when(has_week, "week")
        .otherwise("portal")
    )
    return (
        namespace.read(SKETCH_TABLE)
        .cube("depart", "num_week")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("students"))
        .select(level.alias("level"), "depart", "num_week", "students")
    )


def estimate_activity_category(logs: DataFrame) -> DataFrame:
    """Label graded enrolments low, medium or high using approximate quartiles of total events."""
    totals = materialise(aggregate_graded_enrolments(logs))
    total = total_key("total_events")
    thresholds = totals.agg(*_approx_quantiles(total, *CATEGORY_PERCENTILES)).first()
    return totals.withColumn("activity_category", activity_category(total, *thresholds))


def estimate_weekly_quantiles(logs: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of event counts for each week."""
    p50, p90, p99 = _approx_quantiles(col("s_all"), 0.5, 0.9, 0.99)
    return (
        logs.dropna(subset=["num_week", "s_all"])
        .groupBy("num_week")
        .agg(
            count("*").alias("n"), p50.alias("p50"), p90.alias("p90"), p99.alias("p99")
        )
    )


def top_courses_by_events(logs: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top N courses by total events.

    The result is exact. Partial aggregation shuffles one sum per task and course, and each task
    then keeps only its local top N, so a frequent-items sketch would not reduce the cost.
    """
    active_logs = logs.filter(col("courseid").isNotNull() & (col("s_all") > 0))
    totals = active_logs.groupBy("courseid").agg(F.sum("s_all").alias("events"))
    top_courses = top_n_rows(totals, [desc("events"), "courseid"], top_n)
    return top_courses.select("place", "courseid", "events")


def _approx_quantiles(column: Column, *probabilities: float) -> list[Column]:
    """Compute approximate quantiles from a single sketch; each is a value present in the input."""
    estimates = percentile_approx(column, probabilities, QUANTILE_ACCURACY)
    return [estimates[index] for index in range(len(probabilities))]

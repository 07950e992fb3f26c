"""Reports on the relationship between activity and grades, per enrolment, student and course."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from semestra.functions.arithmetic import positive, sum_or_zero
from semestra.functions.labels import (
    CATEGORY_PERCENTILES,
    FAIL,
    GRADES,
    activity_category,
)
from semestra.functions.ordering import total_key
from semestra.operators.ranking import with_ranks
from semestra.plans.enrolments import (
    MART_KEY,
    aggregate_enrolments,
    aggregate_graded_enrolments,
    with_activity_category,
)
from semestra.sources.schemas import COUNTER_COLUMNS
from semestra.sources.scratch import materialise

# Correlations smaller than this in magnitude are treated as floating-point error and set to zero.
EPSILON = 1e-9


def activity_rank_within_course(logs: DataFrame) -> DataFrame:
    """Compute each graded enrolment's activity percent rank and category within its course."""
    totals = materialise(aggregate_graded_enrolments(logs)).withColumn(
        "total", total_key("total_events")
    )
    rank = col("percent_rank")
    return with_ranks(totals, "total", by=["course_id"]).select(
        *MART_KEY,
        "total_events",
        rank.alias("activity_rank"),
        activity_category(rank, *CATEGORY_PERCENTILES).alias("activity_category"),
    )


def grade_by_activity_category(logs: DataFrame) -> DataFrame:
    """Cross-tabulate final grades by activity category (low, medium, high)."""
    graded = aggregate_enrolments(logs).dropna(subset=["final_grade"])
    grade_counts = [
        count_if(col("final_grade") == g).alias(f"grade_{g}") for g in GRADES
    ]
    return (
        with_activity_category(graded.select("total_events", "final_grade"))
        .groupBy("activity_category")
        .agg(
            count("*").alias("pairs"),
            *grade_counts,
            avg("final_grade").alias("mean_grade"),
        )
    )


def student_summary(logs: DataFrame) -> DataFrame:
    """Summarise each student's term across courses and rank by mean final grade; ties share a rank."""
    students = (
        aggregate_enrolments(logs)
        .groupBy("userid")
        .agg(
            count("*").cast("int").alias("courses"),
            count("final_grade").cast("int").alias("graded_courses"),
            count_if(col("final_grade") == FAIL).cast("int").alias("failed_courses"),
            avg("final_grade").alias("mean_grade"),
            sum_or_zero("total_events").alias("total_events"),
        )
    )
    ranked = with_ranks(materialise(students), "mean_grade", band_width=0.01)
    return ranked.select(*students.columns, col("top_rank").alias("grade_rank"))


def activity_grade_correlation(logs: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of term total and final grade, per course and counter."""
    graded = aggregate_enrolments(
        logs, *(F.sum(name).alias(name) for name in COUNTER_COLUMNS)
    ).dropna(subset=["final_grade"])
    observations = graded.unpivot(
        ["courseid", "final_grade"], COUNTER_COLUMNS, "counter", "total"
    )
    xy = ("final_grade", "total")
    pearson = try_divide(regr_sxy(*xy), sqrt(regr_sxx(*xy) * regr_syy(*xy)))
    return observations.groupBy("courseid", "counter").agg(
        count("total").alias("pairs"),
        when(F.abs(pearson) < EPSILON, 0.0).otherwise(pearson).alias("correlation"),
    )


def activity_histogram(logs: DataFrame) -> DataFrame:
    """Count enrolments by final grade and term activity, using power-of-two bins."""
    enrolments = aggregate_enrolments(logs, F.sum(positive("s_all")).alias("events"))
    bin_from = expr("shiftleft(CAST(events > 0 AS BIGINT), length(bin(events)) - 1)")
    bins = enrolments.groupBy("final_grade", bin_from.alias("bin_from")).agg(
        count("*").alias("pairs")
    )
    total_per_grade = F.sum("pairs").over(Window.partitionBy("final_grade"))
    return bins.withColumn("share", col("pairs") / total_per_grade)


def outcomes_by_assessment(logs: DataFrame) -> DataFrame:
    """Aggregate grades and activity by the portal's raw assessment type and study form labels.

    An enrolment whose type or form changes is counted in each group, using only its rows in
    that group.
    """
    column_mapping = {"name_vatt": "assessment", "name_formopril": "study_form"}
    return (
        aggregate_enrolments(logs, split_by=list(column_mapping))
        .withColumnsRenamed(column_mapping)
        .groupBy(*column_mapping.values())
        .agg(
            count("*").alias("pairs"),
            count("final_grade").alias("graded_pairs"),
            count_if(col("final_grade") == FAIL).alias("failed_pairs"),
            avg("final_grade").alias("mean_grade"),
            avg("total_events").alias("mean_events"),
        )
    )

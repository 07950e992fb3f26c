"""Reports on weekly activity and grade changes over a term.

Logs are aggregated by week before any window function is applied, so a window partition holds
about one row per week regardless of how many log rows the enrolment has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    count,
    date_diff,
    explode,
    floor,
    inline,
    lag,
    lead,
    lit,
    row_number,
    when,
    year,
)

from semestra.functions.labels import FUNDING, decode
from semestra.functions.text import to_date
from semestra.functions.weeks import SPRING_2025, Term
from semestra.operators.joins import join_key_aggregates
from semestra.operators.ranking import exact_quantiles
from semestra.plans.activity import aggregate_counters, merge_totals, view_means
from semestra.plans.enrolments import ENROLMENT_KEY, enrolled, enrolment_weeks
from semestra.sources.scratch import materialise


def grade_history(logs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 grade history per enrolment; the current row has a null ``until_week``.

    Each week uses its most recently loaded grade. Weeks without a grade do not close a version.
    """
    grade_records = (
        enrolled(logs)
        .dropna(subset=["grade", "num_week"])
        .groupBy(*ENROLMENT_KEY, "num_week", "grade")
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    enrolment_window = Window.partitionBy(*ENROLMENT_KEY).orderBy(
        "num_week", "loaded_at", "grade"
    )
    weekly = grade_records.withColumn(
        "next_week", lead("num_week").over(enrolment_window)
    ).filter("next_week IS DISTINCT FROM num_week")
    changes = weekly.withColumn(
        "earlier_grade", lag("grade").over(enrolment_window)
    ).filter("earlier_grade IS DISTINCT FROM grade")
    return changes.select(
        *ENROLMENT_KEY,
        row_number().over(enrolment_window).alias("version"),
        "grade",
        col("num_week").alias("from_week"),
        lead("num_week").over(enrolment_window).alias("until_week"),
    )


def find_inactivity_periods(logs: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Find periods of consecutive logged weeks with no activity, flagging if the student returned."""
    idle_weeks_col = col("idle_weeks")

    def find_period_boundaries(offset: int) -> Column:
        return F.filter(
            idle_weeks_col, lambda week: ~array_contains(idle_weeks_col, week + offset)
        )

    idle_weeks = array_except("logged_weeks", "active_weeks").cast("array<bigint>")
    boundaries = arrays_zip(
        find_period_boundaries(-1).alias("first_week"),
        find_period_boundaries(+1).alias("last_week"),
    )
    periods = (
        enrolment_weeks(logs)
        .withColumn("idle_weeks", idle_weeks)
        .select(
            *ENROLMENT_KEY,
            array_max("active_weeks").alias("last_active"),
            inline(boundaries),
        )
        .withColumn("weeks", col("last_week") - col("first_week") + 1)
    )
    return periods.filter(col("weeks") >= min_weeks).select(
        *ENROLMENT_KEY,
        *(col(name).cast("int") for name in ("first_week", "last_week", "weeks")),
        coalesce(col("last_active") > col("last_week"), lit(False)).alias("returned"),
    )


def weekly_retention(logs: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of enrolments grouped by their first active week."""
    active_weeks = enrolment_weeks(logs).select(
        array_min("active_weeks").alias("cohort_week"),
        explode("active_weeks").alias("num_week"),
    )
    counts = active_weeks.groupBy("cohort_week", "num_week").agg(
        count("*").alias("active_pairs")
    )
    # The whole cohort is active in its first week, so its size equals its maximum weekly count.
    cohort_size = F.max("active_pairs").over(Window.partitionBy("cohort_week"))
    return counts.select(
        "cohort_week",
        "num_week",
        cohort_size.alias("cohort_pairs"),
        "active_pairs",
        (col("active_pairs") / cohort_size).alias("retention"),
    )


def pre_exam_activity(logs: DataFrame, term: Term = SPRING_2025) -> DataFrame:
    """Compute mean activity by funding type and weeks until the exam (negative after the exam)."""
    year_logs = logs.filter(col("num_week").between(1, term.weeks_in_year))
    # Group by the raw date string first so that each distinct value is parsed only a few times. The
    # row count condition is always true; it stops Spark from pushing the parsing down to the scan.
    exam_date = when(col("log_rows") > 0, to_date(col("date_vatt")))
    totals_by_exam_date = (
        aggregate_counters(year_logs, "date_vatt", "name_osno", "num_week")
        .withColumn("exam_date", exam_date)
        .filter(year("exam_date") == term.year)
    )
    exam_week = floor(date_diff("exam_date", lit(term.first_monday)) / 7) + 1
    totals = merge_totals(
        totals_by_exam_date,
        decode(col("name_osno"), FUNDING).alias("funding"),
        (exam_week - col("num_week")).cast("int").alias("weeks_before"),
    )
    return totals.select("funding", "weeks_before", "log_rows", *view_means())


def find_activity_outliers(logs: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find students whose event count exceeds ``Q3 + iqr_multiplier * IQR`` for their peer group.

    The peer group is all students who were active in the same course and week.
    """
    group_cols = ["courseid", "num_week"]
    events = materialise(
        enrolled(logs)
        .filter(col("num_week").isNotNull() & (col("s_all") > 0))
        .groupBy(*group_cols, "userid")
        .agg(F.max("s_all").alias("events"))
    )
    quartiles = exact_quantiles(events, "events", (0.25, 0.75), by=group_cols).select(
        *group_cols, col("quantiles")[0].alias("q1"), col("quantiles")[1].alias("q3")
    )
    q1, q3 = col("q1"), col("q3")
    events_with_quartiles = join_key_aggregates(events, quartiles, group_cols)
    return events_with_quartiles.filter(col("events") > q3 + iqr_multiplier * (q3 - q1))

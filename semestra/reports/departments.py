"""Reports per teaching department. Logs are aggregated by id before joining department names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    desc,
    explode,
    grouping,
    lag,
    lit,
    when,
)

from semestra.functions.arithmetic import sum_or_zero
from semestra.functions.labels import EDUCATION_LEVELS, EXCELLENT, FAIL, FUNDING, decode
from semestra.functions.weeks import SPRING_2025, Term
from semestra.operators.ranking import top_n_per_group
from semestra.plans.logs import grade, with_department_name

SCORECARD_DIMENSIONS = ("department_name", "education_level", "education_base")


def department_scorecard(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Roll up student, course, grade and event counts by department, level and funding.

    ``depth`` is the number of grouping dimensions. Four distinct counts in a rollup would expand
    each log row into twenty. Instead, the logs are pre-aggregated to enrolments, grouping sets
    produce one row per student and one per course in each group, and those rows are counted.
    """
    enrolments = logs.groupBy(
        "depart", "leveled", "name_osno", "userid", "courseid"
    ).agg(
        F.sum("s_all").alias("events"),
        bool_or(grade() == EXCELLENT).alias("excellent"),
        bool_or(grade() == FAIL).alias("failing"),
    )
    enriched = with_department_name(enrolments, departments, how="left").withColumns(
        {
            "education_level": decode(col("leveled"), EDUCATION_LEVELS),
            "education_base": decode(col("name_osno"), FUNDING),
        }
    )
    grouping_sets = [
        [*SCORECARD_DIMENSIONS[:depth], id_col]
        for depth in range(len(SCORECARD_DIMENSIONS) + 1)
        for id_col in ("userid", "courseid")
    ]
    group_members = enriched.groupingSets(
        grouping_sets, *SCORECARD_DIMENSIONS, "userid", "courseid"
    ).agg(
        sum(1 - grouping(dim) for dim in SCORECARD_DIMENSIONS)
        .cast("int")
        .alias("depth"),
        when(grouping("userid") == 0, F.sum("events")).alias("events"),
        bool_or("excellent").alias("excellent"),
        bool_or("failing").alias("failing"),
    )
    return group_members.groupBy("depth", *SCORECARD_DIMENSIONS).agg(
        count("userid").alias("students"),
        count("courseid").alias("courses"),
        count(when(col("excellent"), col("userid"))).alias("excellent_students"),
        count(when(col("failing"), col("userid"))).alias("failing_students"),
        sum_or_zero("events").alias("events"),
    )


def department_weekly_trend(
    logs: DataFrame,
    departments: DataFrame,
    term: Term = SPRING_2025,
    smoothing_weeks: int = 4,
) -> DataFrame:
    """Return events per department and term week, with running total, change and moving average."""
    weekly = (
        logs.filter(col("num_week").between(term.first_week, term.last_week))
        .groupBy(col("depart").alias("department_id"), "num_week")
        .agg(F.sum("s_all").alias("events"))
    )
    week_spine = departments.select(
        col("id").alias("department_id"),
        explode(lit(list(term.weeks))).alias("num_week"),
        col("name").alias("department_name"),
    )
    time_series = week_spine.join(weekly, ["department_id", "num_week"], "left").fillna(
        {"events": 0}
    )
    department_window = Window.partitionBy("department_id").orderBy("num_week")
    return time_series.withColumns(
        {
            "cumulative_events": F.sum("events").over(department_window),
            "weekly_change": col("events") - lag("events").over(department_window),
            "moving_avg": avg("events").over(
                department_window.rowsBetween(1 - smoothing_weeks, 0)
            ),
        }
    )


def top_students_per_department(
    logs: DataFrame, departments: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top N students by total events in each department, breaking ties by lowest id."""
    totals = (
        logs.dropna(subset=["depart", "userid", "s_all"])
        .groupBy(col("depart").alias("department_id"), "userid")
        .agg(F.sum("s_all").alias("total_events"))
    )
    top_students = top_n_per_group(
        totals, ["department_id"], [desc("total_events"), "userid"], top_n
    )
    return with_department_name(top_students, departments, "department_id").select(
        "department_id", "place", "department_name", "userid", "total_events"
    )

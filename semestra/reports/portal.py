"""Standard portal reports. Each accepts either the raw or the cleaned log table.

Top-k reports sort null measures first, matching PostgreSQL, and break ties deterministically.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    row_number,
    size,
    sort_array,
)

from semestra.functions.arithmetic import format_ratio
from semestra.functions.labels import EXCELLENT, FAIL, FUNDING, GRADES, decode
from semestra.operators.ranking import first_per_group
from semestra.plans.activity import (
    aggregate_counters,
    counter_mean,
    merge_totals,
    view_means,
)
from semestra.plans.logs import grade, parse_running_mean, with_department_name


def portal_counts(logs: DataFrame) -> DataFrame:
    """Count log rows, distinct departments and distinct students."""
    return logs.agg(
        count("*").alias("log_rows"),
        count_distinct("depart").alias("departments"),
        count_distinct("userid").alias("students"),
    )


def average_activity(logs: DataFrame) -> DataFrame:
    """Average the weekly activity reported by the portal, ignoring unparseable values."""
    parsed = logs.select(parse_running_mean(logs, "s_all_avg", "float").alias("stated"))
    return parsed.agg(
        avg("stated").alias("average_activity"), count("stated").alias("values_used")
    )


def logs_with_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Return student, course, week and department name for log rows with a matching department."""
    joined = with_department_name(logs, departments)
    return joined.select("userid", "courseid", "num_week", "department_name")


def courses_per_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Rank department names by distinct course count; ``place`` 1 has the most courses."""
    department_courses = with_department_name(
        logs.select("depart", "courseid").distinct(), departments
    )
    counts = department_courses.groupBy("department_name").agg(
        count_distinct("courseid").alias("course_count")
    )
    # An unpartitioned window is safe here: there is only one row per department.
    rank_window = Window.orderBy(desc("course_count"), "department_name")
    return counts.withColumn("place", row_number().over(rank_window))


def shared_courses(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """List courses taught by multiple departments, with the names of the known departments."""
    department_courses = logs.select("courseid", "depart").dropna().distinct()
    names = sort_array(collect_set("department_name"))
    shared = (
        with_department_name(department_courses, departments, how="left")
        .groupBy("courseid")
        .agg(count("*").alias("teaching"), names.alias("names"))
        .filter((col("teaching") > 1) & (size("names") > 0))
    )
    return shared.select(
        "courseid",
        array_join("names", ", ").alias("departments"),
        shared.agg(count("*")).scalar().alias("shared_course_count"),
    )


def grade_distribution(logs: DataFrame) -> DataFrame:
    """Count the distinct students who received each valid grade at least once."""
    graded = logs.select(grade(), "userid").filter(col("grade").isin(*GRADES))
    counts = graded.groupBy("grade").agg(count_distinct("userid").alias("students"))
    return counts.orderBy("grade")


def most_active_student(logs: DataFrame) -> DataFrame:
    """Return the student with the highest event count in a single log row."""
    max_events = logs.groupBy("userid").agg(F.max("s_all").alias("max_events"))
    return max_events.orderBy(*_descending_order("max_events", "userid")).limit(1)


def top_department_by_grade(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the top department name by student count for the excellent and failing grades."""
    graded = logs.select(grade(), "depart", "userid").filter(
        col("grade").isin(EXCELLENT, FAIL)
    )
    counts = (
        with_department_name(graded, departments)
        .groupBy("grade", "department_name")
        .agg(count_distinct("userid").alias("student_count"))
    )
    return first_per_group(
        counts, ["grade"], _descending_order("student_count", "department_name")
    )


def weekly_average_events(logs: DataFrame) -> DataFrame:
    """Compute mean events per week, as a number and as a string with three decimal places."""
    return weekly_means(aggregate_counters(logs, "num_week"))


def peak_activity_by_funding(logs: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the (funding, week) pairs with the highest mean activity, ordered by week."""
    return peak_funding_weeks(aggregate_counters(logs, "name_osno", "num_week"), top_k)


def weekly_means(week_totals: DataFrame) -> DataFrame:
    """Compute ``weekly_average_events`` from counter totals per week."""
    formatted_mean = format_ratio(col("s_all_sum"), col("s_all_count"), decimals=3)
    means = week_totals.select(
        "num_week",
        counter_mean("s_all").alias("avg_events"),
        formatted_mean.alias("avg_text"),
    )
    return means.orderBy(asc_nulls_last("num_week"))


def peak_funding_weeks(funding_week_totals: DataFrame, top_k: int = 10) -> DataFrame:
    """Compute ``peak_activity_by_funding`` from counter totals per funding code and week."""
    means = funding_week_totals.select("name_osno", "num_week", *view_means())
    rank_order = _descending_order("avg_s_all", "num_week", "name_osno")
    top_rows = means.orderBy(*rank_order).limit(top_k)
    display_window = Window.orderBy(asc_nulls_last("num_week"), *rank_order)
    funding = col("name_osno")
    return top_rows.select(
        row_number().over(display_window).alias("row_no"),
        decode(funding, FUNDING, otherwise=funding).alias("name_osno"),
        col("num_week").alias("week_number"),
        *means.columns[2:],
    )


def busiest_week(totals: DataFrame) -> DataFrame:
    """Return the week with the most events. The grouping keys of ``totals`` must include the week."""
    weekly = merge_totals(totals, "num_week").select(
        "num_week", col("s_all_sum").alias("events")
    )
    return weekly.orderBy(*_descending_order("events", "num_week")).limit(1)


def _descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    return [desc_nulls_first(measure), *map(asc_nulls_last, tie_breakers)]

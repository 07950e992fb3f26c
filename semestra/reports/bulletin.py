"""A single job that computes all standard portal reports and publishes their tables together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from semestra.functions.arithmetic import sum_or_zero
from semestra.functions.labels import EXCELLENT, FAIL, GRADES
from semestra.ingest.cleaning import cleaned
from semestra.plans.activity import aggregate_counters, merge_totals
from semestra.reports import portal
from semestra.sources.namespace import Namespace
from semestra.sources.scratch import materialise


def publish_report(
    logs: DataFrame, departments: DataFrame, namespace: Namespace
) -> None:
    """Compute all reports from the same snapshot of the logs and overwrite the result tables.

    The logs are cleaned and pre-aggregated into two much smaller tables that the reports share.
    Distinct counts and maxima are the same on ``enrolment_grades`` as on the logs.
    """
    logs = cleaned(logs)
    enrolment_grades = materialise(
        logs.groupBy("userid", "courseid", "depart", "namer_level").agg(
            F.max("s_all").alias("s_all")
        )
    )
    totals = materialise(aggregate_counters(logs, "name_osno", "num_week"))
    namespace.publish(
        replace={
            "population": portal.portal_counts(enrolment_grades).drop("log_rows"),
            "average_activity": portal.average_activity(logs),
            "courses_per_department": portal.courses_per_department(
                enrolment_grades, departments
            ),
            "shared_courses": portal.shared_courses(enrolment_grades, departments),
            "grade_distribution": portal.grade_distribution(enrolment_grades),
            "most_active_student": portal.most_active_student(enrolment_grades),
            "top_department_by_grade": portal.top_department_by_grade(
                enrolment_grades, departments
            ),
            "weekly_average_events": portal.weekly_means(
                merge_totals(totals, "num_week")
            ),
            "peak_activity_by_funding": portal.peak_funding_weeks(totals),
            "busiest_week": portal.busiest_week(totals),
        }
    )


def read_report_summary(namespace: Namespace) -> DataFrame:
    """Summarise the result tables as one string value per metric, or null if it has no value."""
    tables = namespace.read_all()

    def filter_by_grade(table_name: str, grade: int) -> DataFrame:
        return tables[table_name].filter(col("grade") == grade)

    top_department = tables["courses_per_department"].filter("place = 1")
    metrics = {
        "departments": tables["population"].select("departments"),
        "students": tables["population"].select("students"),
        "shared_courses": tables["shared_courses"].agg(count("*")),
        **{
            f"grade_{grade}": filter_by_grade("grade_distribution", grade).agg(
                sum_or_zero("students")
            )
            for grade in GRADES
        },
        "most_courses": top_department.select("department_name"),
        **{
            name: filter_by_grade("top_department_by_grade", grade).select(
                "department_name"
            )
            for name, grade in [("most_excellent", EXCELLENT), ("most_failing", FAIL)]
        },
        "most_active_student": tables["most_active_student"].select("userid"),
        "peak_week": tables["busiest_week"].select("num_week"),
    }
    metric_cols = [
        df.scalar().cast("string").alias(name) for name, df in metrics.items()
    ]
    return (
        namespace.spark.range(1)
        .select(*metric_cols)
        .unpivot([], list(metrics), "question", "answer")
    )

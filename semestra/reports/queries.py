"""Report entry points that take a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from semestra.reports import (
    bulletin,
    courses,
    departments,
    engagement,
    estimates,
    grades,
    portal,
)
from semestra.sources.namespace import Namespace
from semestra.sources.tables import read_table, read_tables

_PORTAL = ("user_logs", "departments")


def portal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all standard portal reports and return their summary metrics."""
    results = Namespace.scratch(spark, "report")
    bulletin.publish_report(*read_tables(spark, data_dir, *_PORTAL), results)
    return bulletin.read_report_summary(results)


def portal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows, departments and students."""
    return portal.portal_counts(read_table(spark, data_dir, "user_logs"))


def average_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the weekly activity reported by the portal."""
    return portal.average_activity(read_table(spark, data_dir, "user_logs"))


def logs_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join log rows to their department names, dropping unmatched rows."""
    return portal.logs_with_department(*read_tables(spark, data_dir, *_PORTAL))


def courses_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by their number of courses."""
    return portal.courses_per_department(*read_tables(spark, data_dir, *_PORTAL))


def shared_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List courses taught by multiple departments."""
    return portal.shared_courses(*read_tables(spark, data_dir, *_PORTAL))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students who received each grade."""
    return portal.grade_distribution(read_table(spark, data_dir, "user_logs"))


def most_active_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the student with the highest event count in a single log row."""
    return portal.most_active_student(read_table(spark, data_dir, "user_logs"))


def weekly_average_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean event count for each week."""
    return portal.weekly_average_events(read_table(spark, data_dir, "user_logs"))


def top_department_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top department by student count for the excellent and failing grades."""
    return portal.top_department_by_grade(*read_tables(spark, data_dir, *_PORTAL))


def peak_activity_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most active combinations of funding and week."""
    return portal.peak_activity_by_funding(read_table(spark, data_dir, "user_logs"))


def activity_rank_within_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students by activity within each course."""
    return grades.activity_rank_within_course(read_table(spark, data_dir, "user_logs"))


def grade_by_activity_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate final grades by activity category."""
    return grades.grade_by_activity_category(read_table(spark, data_dir, "user_logs"))


def student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each student's term and rank students by mean final grade."""
    return grades.student_summary(read_table(spark, data_dir, "user_logs"))


def activity_grade_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each activity counter with the final grade, per course."""
    return grades.activity_grade_correlation(read_table(spark, data_dir, "user_logs"))


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin term activity for each final grade."""
    return grades.activity_histogram(read_table(spark, data_dir, "user_logs"))


def outcomes_by_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate grades and activity by assessment type and study form."""
    return grades.outcomes_by_assessment(read_table(spark, data_dir, "user_logs"))


def grade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert weekly grades into validity intervals (SCD Type 2)."""
    return engagement.grade_history(read_table(spark, data_dir, "user_logs"))


def inactivity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive inactive weeks."""
    return engagement.find_inactivity_periods(read_table(spark, data_dir, "user_logs"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for enrolment cohorts defined by first active week."""
    return engagement.weekly_retention(read_table(spark, data_dir, "user_logs"))


def pre_exam_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean activity by funding type and number of weeks before the assessment."""
    return engagement.pre_exam_activity(read_table(spark, data_dir, "user_logs"))


def activity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-activity outliers within each course and week."""
    return engagement.find_activity_outliers(read_table(spark, data_dir, "user_logs"))


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise departments by education level and funding, with subtotals."""
    return departments.department_scorecard(*read_tables(spark, data_dir, *_PORTAL))


def department_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled weekly time series for each department."""
    return departments.department_weekly_trend(*read_tables(spark, data_dir, *_PORTAL))


def top_students_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each department's ten most active students."""
    return departments.top_students_per_department(
        *read_tables(spark, data_dir, *_PORTAL)
    )


def course_peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each course's busiest week."""
    return courses.course_peak_week(read_table(spark, data_dir, "user_logs"))


def course_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students shared by each pair of courses."""
    return courses.course_overlap(read_table(spark, data_dir, "user_logs"))


def course_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster courses into study programmes by student overlap."""
    return courses.course_clusters(read_table(spark, data_dir, "user_logs"))


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches of active students and estimate distinct counts at each aggregation level."""
    sketches = Namespace.scratch(spark, "sketches")
    estimates.store_student_sketches(read_table(spark, data_dir, "user_logs"), sketches)
    return estimates.estimate_distinct_students(sketches)


def approx_activity_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise activity using approximate quartiles."""
    return estimates.estimate_activity_category(
        read_table(spark, data_dir, "user_logs")
    )


def approx_weekly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each week's activity."""
    return estimates.estimate_weekly_quantiles(read_table(spark, data_dir, "user_logs"))


def approx_busiest_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top twenty courses by event count."""
    return estimates.top_courses_by_events(read_table(spark, data_dir, "user_logs"))

"""Entry points for the data quality checks. Each takes a SparkSession and an input directory."""

from pyspark.sql import DataFrame, SparkSession

from semestra.quality import audits, deliveries, profiling
from semestra.sources.namespace import Namespace
from semestra.sources.tables import read_table, shallow_copy


def cast_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count castable and malformed values in each numeric text column."""
    return profiling.profile_numeric_casts(read_table(spark, data_dir, "user_logs"))


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the portal tables in a catalog namespace and profile their columns."""
    namespace = Namespace.scratch(spark, "portal", in_catalog=True)
    for name in ("user_logs", "departments"):
        shallow_copy(data_dir, name, namespace)
    return profiling.describe_tables(
        spark, profiling.read_catalog_tables(spark, namespace.catalog_name)
    )


def mart_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log records that would violate the student mart's constraints."""
    return audits.find_mart_constraint_violations(
        read_table(spark, data_dir, "user_logs")
    )


def mart_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrolments that differ between the two marts."""
    return audits.find_mart_mismatches(read_table(spark, data_dir, "user_logs"))


def enrolment_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrolments with conflicting department, funding, level, semester or year values."""
    return audits.find_enrolment_status_conflicts(
        read_table(spark, data_dir, "user_logs")
    )


def employee_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee ids with multiple name spellings."""
    return audits.find_name_conflicts(read_table(spark, data_dir, "employees"))


def running_average_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported running means that do not reconcile with the weekly counts."""
    return deliveries.running_average_audit(read_table(spark, data_dir, "user_logs"))


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each week's rows that missed their nightly run."""
    return deliveries.build_late_arrival_report(
        read_table(spark, data_dir, "user_logs")
    )


def missing_log_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weeks missing between each enrolment's first and last logged week."""
    return deliveries.missing_weeks(read_table(spark, data_dir, "user_logs"))


def log_repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and corrected rows inflate weekly event totals."""
    return deliveries.measure_duplicate_inflation(
        read_table(spark, data_dir, "user_logs")
    )

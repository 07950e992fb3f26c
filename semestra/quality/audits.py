"""Audits that validate the input tables against the assumptions of the marts and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    equal_null,
    lit,
    replace,
    struct,
    when,
)

from semestra.functions.labels import GRADES
from semestra.marts import student
from semestra.plans.enrolments import ENROLMENT_KEY, MART_KEY, enrolled, with_mart_key
from semestra.plans.logs import grade
from semestra.plans.summary import enrolment_summary

# Columns, other than the grade, that the marts reduce to one value per enrolment.
STATUS_COLUMNS = ("depart", "name_osno", "leveled", "num_sem", "kurs")


def find_mart_constraint_violations(logs: DataFrame) -> DataFrame:
    """Find the student mart constraints that graded log rows would violate if loaded unmerged."""
    candidates = (
        logs.select(
            *ENROLMENT_KEY, "depart", "num_sem", "kurs", grade().alias("final_grade")
        )
        .dropna(subset=["final_grade"])
        .distinct()
    )
    violations = student.RULES.violations(with_mart_key(candidates))
    return violations.toDF("rule", *ENROLMENT_KEY, "candidates")


def find_mart_mismatches(logs: DataFrame) -> DataFrame:
    """Find enrolments where the two marts differ: one uses the latest row, the other max values."""
    comparison = with_mart_key(
        enrolment_summary(logs.filter(grade().isNotNull()))
    ).select(
        *MART_KEY,
        col("latest.grade").alias("latest_grade"),
        col("best_grade").alias("max_grade"),
        col("latest.depart").alias("latest_department"),
        "max_department",
    )
    reason = (
        when(~col("max_grade").isin(*GRADES), "not_in_student_mart")
        .when(col("latest_grade") != col("max_grade"), "grade")
        .when(~equal_null("latest_department", "max_department"), "department")
    )
    return comparison.withColumn("reason", reason).dropna(subset=["reason"])


def find_enrolment_status_conflicts(logs: DataFrame) -> DataFrame:
    """Find enrolments with conflicting values in a status column, which a mart has to resolve.

    Null counts as a distinct value, since one mart may select it while the other does not.
    """
    statuses = enrolled(logs).select(*ENROLMENT_KEY, *STATUS_COLUMNS).distinct()
    string_cols = [col(name).cast("string") for name in STATUS_COLUMNS]
    return (
        statuses.select(*ENROLMENT_KEY, *string_cols)
        .unpivot(ENROLMENT_KEY, STATUS_COLUMNS, "column_name", "value")
        .groupBy(*ENROLMENT_KEY, "column_name")
        .agg(count_distinct(struct("value")).alias("distinct_values"))
        .filter("distinct_values > 1")
    )


def find_name_conflicts(employees: DataFrame) -> DataFrame:
    """Find employee ids with multiple name spellings, along with the spelling used in reports.

    ``only_spacing`` flags names that differ only in spaces and are safe to merge without review.
    """
    spellings = employees.select("employee_id", "full_name").dropna().distinct()
    name_without_spaces = replace("full_name", lit(" "))
    conflicts = spellings.groupBy("employee_id").agg(
        count("*").alias("spellings"),
        F.max("full_name").alias("shown_name"),
        (F.min(name_without_spaces) == F.max(name_without_spaces)).alias(
            "only_spacing"
        ),
    )
    return conflicts.filter("spellings > 1")

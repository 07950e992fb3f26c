"""Estimate how strictly courses are graded, controlling for student ability.

A final grade is modelled as the global mean plus a student effect plus a course effect, with a
ridge penalty on the effects. Given the course effects, each student effect has a closed form. That
leaves one linear system in the course effects, which conjugate gradient solves in about a dozen
iterations. The matrix, with an entry for every pair of courses that share a student, is never
materialised, and the vectors stay distributed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first

from semestra.operators.joins import SkewSafeJoin
from semestra.operators.linear import solve_conjugate_gradient
from semestra.plans.enrolments import ENROLMENT_KEY, aggregate_enrolments
from semestra.sources.scratch import materialise


def estimate_course_difficulty(logs: DataFrame, reg_param: float = 5.0) -> DataFrame:
    """Return each course's unadjusted mean grade and the expected grade of an average student."""
    grades = materialise(
        aggregate_enrolments(logs).select(*ENROLMENT_KEY, "final_grade").dropna()
    )
    global_mean = grades.agg(avg("final_grade")).first()[0] or 0.0
    student_join = SkewSafeJoin(grades, ["userid"])
    course_join = SkewSafeJoin(grades, ["courseid"])

    def subtract_student_effect(df: DataFrame, value: Column) -> DataFrame:
        """Add ``part``, each enrolment's residual ``value`` after removing the student effect."""
        effects = df.groupBy("userid").agg(
            (F.sum(value) / (count("*") + reg_param)).alias("student_effect")
        )
        joined = student_join.attach(df, effects)
        return joined.withColumn("part", value - col("student_effect"))

    def matvec(vector: DataFrame) -> DataFrame:
        residuals = subtract_student_effect(
            course_join.attach(grades, vector), col("value")
        )
        product = F.sum("part") + reg_param * first("value")
        return residuals.groupBy("courseid").agg(product.alias("value"))

    courses = (
        subtract_student_effect(grades, col("final_grade") - global_mean)
        .groupBy("courseid")
        .agg(
            count("*").alias("students"),
            avg("final_grade").alias("mean_grade"),
            F.sum("part").alias("right_side"),
            (count("*") + reg_param).alias("scale"),
        )
    )
    return solve_conjugate_gradient(courses, "courseid", matvec).select(
        "courseid",
        "students",
        "mean_grade",
        (global_mean + col("solution")).alias("adjusted_grade"),
    )

"""Model entry points that take a Spark session and a directory of input tables.

Fitted models and their holdout metrics are stored in a new scratch namespace. Metrics are also logged.
"""

from pyspark.sql import DataFrame, SparkSession

from semestra.models import (
    difficulty,
    forecast,
    outcomes,
    recommendations,
    study_patterns,
)
from semestra.skills.graph import SkillGraph
from semestra.sources.namespace import Namespace
from semestra.sources.tables import read_table


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of failing a course from activity up to mid-term."""
    return outcomes.failure_risk(
        _load_examples(spark, data_dir), _create_model_namespace(spark)
    )


def final_grade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every final grade from activity up to mid-term."""
    return outcomes.predicted_grades(
        _load_examples(spark, data_dir), _create_model_namespace(spark)
    )


def early_warning_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure risk and predicted grade for each ungraded enrolment."""
    examples = _load_examples(spark, data_dir)
    model_namespace = _create_model_namespace(spark)
    outcomes.failure_risk(examples, model_namespace)
    outcomes.predicted_grades(examples, model_namespace)
    return outcomes.early_warnings(examples, model_namespace)


def study_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster enrolments into five study patterns."""
    return study_patterns.study_patterns(
        read_table(spark, data_dir, "user_logs"), _create_model_namespace(spark)
    )


def course_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each course's events one week ahead."""
    return forecast.course_forecast(
        read_table(spark, data_dir, "user_logs"), _create_model_namespace(spark)
    )


def course_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how strictly each course is graded."""
    return difficulty.estimate_course_difficulty(
        read_table(spark, data_dir, "user_logs")
    )


def knowledge_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five knowledge items per employee, holding out some known items for evaluation."""
    return recommendations.evaluate(
        SkillGraph.open(spark, data_dir), _create_model_namespace(spark)
    )


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.build_midterm_examples(read_table(spark, data_dir, "user_logs"))


def _create_model_namespace(spark: SparkSession) -> Namespace:
    return Namespace.scratch(spark, "models")

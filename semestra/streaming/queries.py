"""Replay a stored table through each streaming job in three batches, restarting in between."""

from pyspark.sql import DataFrame, SparkSession

from semestra.plans.enrolments import ENROLMENT_KEY
from semestra.skills.graph import SkillGraph
from semestra.sources.namespace import Namespace
from semestra.sources.schemas import LOG_EXPORT_SCHEMA
from semestra.sources.tables import read_table
from semestra.streaming import awards, logs
from semestra.streaming.replay import split_into_batches, replay_batches


def stream_student_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the student mart from the logs as a stream."""
    target = Namespace.scratch(spark, "live")
    batches = _split_logs_into_batches(
        spark, data_dir, *ENROLMENT_KEY, "namer_level", "depart", "num_sem", "kurs"
    )
    replay_batches(batches, lambda df: logs.follow_student_mart(df, target))
    return logs.STUDENT_MART.read(target).drop("last_update")


def stream_performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each enrolment's activity metrics from the logs as a stream."""
    target = Namespace.scratch(spark, "live")
    batches = _split_logs_into_batches(
        spark, data_dir, *ENROLMENT_KEY, "num_week", "s_all"
    )
    replay_batches(batches, lambda df: logs.follow_metrics(df, target))
    return logs.METRICS.read(target)


def stream_weekly_department_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain activity per department and week from the logs as a stream."""
    target = Namespace.scratch(spark, "live")
    departments = read_table(spark, data_dir, "departments")
    batches = _split_logs_into_batches(spark, data_dir, "depart", "num_week", "s_all")
    replay_batches(
        batches, lambda df: logs.start_department_weeks_stream(df, departments, target)
    )
    return logs.DEPARTMENT_WEEKS.read(target)


def stream_inactivity_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the watchlist of inactive enrolments from the logs as a stream."""
    target = Namespace.scratch(spark, "live")
    batches = _split_logs_into_batches(
        spark, data_dir, *ENROLMENT_KEY, "num_week", "s_all"
    )
    replay_batches(batches, lambda df: logs.follow_watchlist(df, target))
    return logs.WATCHLIST.read(target)


def stream_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the logs as a stream and count the stored records per course and week."""
    target = Namespace.scratch(spark, "live")
    batches = _split_logs_into_batches(spark, data_dir, *LOG_EXPORT_SCHEMA.names)
    replay_batches(batches, lambda df: logs.follow_unique_records(df, target))
    return logs.record_totals(target)


def stream_competency_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award competencies from the skill edits as a stream."""
    target = Namespace.scratch(spark, "live")
    graph = SkillGraph.open(spark, data_dir)
    batches = split_into_batches(read_table(spark, data_dir, "skill_edits"), "edit_id")
    replay_batches(
        batches, lambda edits: awards.start_awards_stream(edits, graph, target)
    )
    return awards.AWARDS.read(target)


def _split_logs_into_batches(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[DataFrame]:
    """Split the logs into batches in arrival order, selecting only the given columns."""
    batches = split_into_batches(read_table(spark, data_dir, "user_logs"), "loaded_at")
    return [batch.select(*columns) for batch in batches]

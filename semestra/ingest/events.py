"""Aggregate raw portal events (``ts``, ``userid``, ``courseid``, ``action``) into weekly logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_diff, trunc, weekofyear

from semestra.plans.enrolments import ENROLMENT_KEY
from semestra.sources.namespace import Namespace
from semestra.sources.schemas import COUNTER_COLUMNS

WEEKLY_LOGS = "weekly_logs"
EVENT_WEEK_KEY = (*ENROLMENT_KEY, "week_start")

# Actions with a dedicated counter column. Every event counts towards s_all.
ACTION_COUNTERS = {
    "course_viewed": "s_course_viewed",
    "quiz_viewed": "s_q_attempt_viewed",
    "module_viewed": "s_a_course_module_viewed",
    "submitted": "s_a_submission_status_viewed",
}


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Drop events with a null student id, course id or timestamp."""
    return events.dropna(subset=[*ENROLMENT_KEY, "ts"])


def aggregate_weekly_counts(events: DataFrame) -> DataFrame:
    """Compute the five counters per student, course and ISO week; ``week_start`` is the Monday."""
    week_start = trunc(col("ts").cast("date"), "week").alias("week_start")
    action_counts = [
        count_if(col("action") == action).alias(counter)
        for action, counter in ACTION_COUNTERS.items()
    ]
    return (
        filter_valid_events(events)
        .groupBy(*ENROLMENT_KEY, week_start)
        .agg(count("*").alias("s_all"), *action_counts)
    )


def weekly_logs(events: DataFrame) -> DataFrame:
    """Compute weekly counts and the running mean ``s_all_avg``, which includes inactive weeks."""
    window = Window.partitionBy(*ENROLMENT_KEY).orderBy("week_start")
    elapsed_weeks = date_diff("week_start", F.min("week_start").over(window)) / 7 + 1
    return aggregate_weekly_counts(events).select(
        *EVENT_WEEK_KEY,
        weekofyear("week_start").alias("num_week"),
        *COUNTER_COLUMNS,
        (F.sum("s_all").over(window) / elapsed_weeks).alias("s_all_avg"),
    )


def rebuild_weekly_logs(events: DataFrame, target: Namespace) -> DataFrame:
    """Overwrite the stored weekly log table and return it."""
    target.publish(replace={WEEKLY_LOGS: weekly_logs(events)})
    return target.read(WEEKLY_LOGS)

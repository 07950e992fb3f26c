"""Tables updated incrementally from a stream of log rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from semestra.functions.arithmetic import sum_or_zero
from semestra.functions.ordering import int_key
from semestra.marts import student
from semestra.plans.enrolments import ENROLMENT_KEY, MART_KEY, with_mart_key
from semestra.plans.logs import with_department_name
from semestra.plans.summary import peak_key, with_weekly_measures
from semestra.sources.namespace import Namespace
from semestra.sources.schemas import LOG_EXPORT_SCHEMA
from semestra.streaming.sinks import (
    UpsertTable,
    append_deduplicated,
    keep_latest_by_key,
    start,
)

# An enrolment is on the watchlist while it has been inactive for at least this many logged weeks.
MIN_INACTIVE_WEEKS = 3

UNIQUE_RECORDS = "unique_log_records"
STUDENT_MART = UpsertTable(
    student.TABLE,
    keep_latest_by_key(MART_KEY),
    lambda df: df.filter(student.is_on_scale()),
)
METRICS = UpsertTable("performance_metrics", keep_latest_by_key(MART_KEY))
DEPARTMENT_WEEKS = UpsertTable(
    "department_weeks", keep_latest_by_key(("department_id", "num_week"))
)
WATCHLIST = UpsertTable(
    "watchlist",
    keep_latest_by_key(ENROLMENT_KEY),
    lambda df: df.filter(col("quiet_weeks") >= MIN_INACTIVE_WEEKS),
)


def follow_student_mart(
    logs: DataFrame, target: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``STUDENT_MART``. Enrolments whose highest grade is out of range are excluded."""
    updates = student.enrolment_maxima(logs).withColumn(
        "last_update", current_timestamp()
    )
    return STUDENT_MART.follow(updates, target, interval)


def follow_metrics(
    logs: DataFrame, target: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``METRICS``: total events, weekly mean, consistency and peak week per enrolment."""
    aggregates = (
        logs.dropna(subset=ENROLMENT_KEY)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.sum("s_all").alias("total_events"),
            size(collect_set("num_week")).alias("weeks"),
            size(collect_set(_active_week())).alias("active_weeks"),
            F.max(peak_key(int_key("s_all"), int_key("num_week"))).alias("peak"),
        )
    )
    updates = with_mart_key(with_weekly_measures(aggregates)).drop("active_weeks")
    return METRICS.follow(updates, target, interval)


def start_department_weeks_stream(
    logs: DataFrame,
    departments: DataFrame,
    target: Namespace,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``DEPARTMENT_WEEKS``: row counts and mean events per department and week."""
    weekly = (
        logs.dropna(subset=["depart", "num_week"])
        .groupBy(col("depart").alias("department_id"), "num_week")
        .agg(
            count("*").alias("log_rows"),
            count_if(col("s_all") > 0).alias("active_rows"),
            avg("s_all").alias("avg_events"),
        )
    )
    updates = with_department_name(weekly, departments, "department_id").select(
        "department_id",
        "num_week",
        "department_name",
        "log_rows",
        "active_rows",
        "avg_events",
    )
    return DEPARTMENT_WEEKS.follow(updates, target, interval)


def follow_watchlist(
    logs: DataFrame, target: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``WATCHLIST``. New or late-arriving activity can remove an enrolment from it."""
    aggregates = (
        logs.dropna(subset=[*ENROLMENT_KEY, "num_week"])
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.max(_active_week()).alias("last_active_week"),
            collect_set("num_week").alias("weeks"),
        )
    )
    last_active = col("last_active_week")
    inactive_weeks = F.filter(
        "weeks", lambda week: last_active.isNull() | (week > last_active)
    )
    updates = aggregates.select(
        *ENROLMENT_KEY,
        last_active,
        array_max("weeks").alias("last_week"),
        size(inactive_weeks).alias("quiet_weeks"),
    )
    return WATCHLIST.follow(updates, target, interval)


def follow_unique_records(
    logs: DataFrame, target: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Append log records to ``UNIQUE_RECORDS``, deduplicating within and across batches."""

    def write_batch(namespace: Namespace, batch: DataFrame, batch_no: int) -> None:
        append_deduplicated(namespace, UNIQUE_RECORDS, batch, "num_week", batch_no)

    return start(
        UNIQUE_RECORDS,
        logs.select(*LOG_EXPORT_SCHEMA.names),
        write_batch,
        target,
        interval,
    )


def record_totals(target: Namespace) -> DataFrame:
    """Return the deduplicated record count and total events per course and week."""
    return (
        target.read(UNIQUE_RECORDS)
        .groupBy("courseid", "num_week")
        .agg(count("*").alias("records"), sum_or_zero("s_all").alias("events"))
    )


def _active_week() -> Column:
    return when(col("s_all") > 0, col("num_week"))

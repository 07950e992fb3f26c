"""Audits of the portal feed for late-arriving, missing, modified and duplicate rows."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    col,
    count,
    count_if,
    extract,
    lit,
    make_dt_interval,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from semestra.functions.arithmetic import sum_or_zero
from semestra.functions.text import EXACT_DECIMAL
from semestra.functions.weeks import (
    NIGHTLY_RUN_TIME,
    SPRING_2025,
    Term,
    timestamp_ntz_literal,
)
from semestra.plans.enrolments import ENROLMENT_KEY, enrolled, enrolment_weeks
from semestra.plans.logs import parse_running_mean


def running_average_audit(
    logs: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find enrolments whose reported running mean does not reconcile with their weekly counts.

    A mismatch suggests missing or modified rows. Each week is deduplicated to its latest row.
    """
    reported_mean = parse_running_mean(logs, "s_all_avg", EXACT_DECIMAL).alias("stated")
    weekly = (
        enrolled(logs)
        .dropna(subset=["num_week", "s_all"])
        .select(
            *ENROLMENT_KEY,
            "num_week",
            struct("loaded_at", "s_all", reported_mean).alias("row"),
        )
        .groupBy(*ENROLMENT_KEY, "num_week")
        .agg(F.max("row").alias("row"))
    )
    enrolment_window = Window.partitionBy(*ENROLMENT_KEY).orderBy("num_week")
    running_totals = weekly.withColumns(
        {
            "events": F.sum("row.s_all").over(enrolment_window),
            "weeks": row_number().over(enrolment_window),
        }
    )

    # Multiply both sides by the week count to avoid division and rounding.
    events = col("events")
    week_count = col("weeks").cast("decimal(9,0)")
    lower_bound, upper_bound = (
        (col("row.stated") + margin) * week_count for margin in (-tolerance, tolerance)
    )
    is_mismatch = ~events.between(lower_bound, upper_bound)
    audit_results = running_totals.groupBy(*ENROLMENT_KEY).agg(
        count("row.stated").cast("int").alias("weeks_checked"),
        count_if(is_mismatch).cast("int").alias("weeks_off"),
        F.min(when(is_mismatch, col("num_week"))).alias("first_week_off"),
    )
    return audit_results.filter("weeks_off > 0")


def build_late_arrival_report(logs: DataFrame, term: Term = SPRING_2025) -> DataFrame:
    """Count each week's rows that missed the next Monday's nightly run, with the maximum delay."""
    week = col("num_week")
    last_loaded_at = col("last_loaded_at")
    week_zero_cutoff = timestamp_ntz_literal(
        datetime.combine(term.first_monday, NIGHTLY_RUN_TIME)
    )
    cutoff = week_zero_cutoff + make_dt_interval(days=week * 7)
    weekly = (
        logs.filter(week.between(1, term.weeks_in_year))
        .groupBy("num_week")
        .agg(
            count("*").alias("log_rows"),
            count_if(col("loaded_at") >= cutoff).alias("late_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    missed_runs = when(
        last_loaded_at >= cutoff, extract(lit("DAY"), last_loaded_at - cutoff) + 1
    ).otherwise(0)
    return weekly.select(
        week,
        "log_rows",
        "late_rows",
        missed_runs.alias("max_nights_missed"),
        last_loaded_at,
    )


def missing_weeks(logs: DataFrame, term: Term = SPRING_2025) -> DataFrame:
    """Find enrolments with gaps between their first and last logged week of the term.

    The portal sends a row even for an inactive week, so a gap is a missing row to backfill.
    """
    term_logs = logs.filter(col("num_week").between(term.first_week, term.last_week))
    first_week = array_min("logged_weeks")
    last_week = array_max("logged_weeks")
    enrolments_with_gaps = enrolment_weeks(term_logs).filter(
        size("logged_weeks") <= last_week - first_week
    )
    return enrolments_with_gaps.select(
        *ENROLMENT_KEY,
        first_week.alias("first_week"),
        last_week.alias("last_week"),
        array_except(sequence(first_week, last_week), "logged_weeks").alias(
            "missing_weeks"
        ),
    )


def measure_duplicate_inflation(logs: DataFrame) -> DataFrame:
    """Measure how much duplicate and corrected rows inflate the marts' event totals per week.

    ``events`` sums all rows, as the marts do. ``current_events`` sums only the latest row per
    enrolment and week.
    """
    per_enrolment = (
        enrolled(logs)
        .dropna(subset=["num_week"])
        .groupBy(*ENROLMENT_KEY, "num_week")
        .agg(
            count("*").alias("log_rows"),
            F.sum("s_all").alias("events"),
            F.max(struct("loaded_at", "s_all"))["s_all"].alias("current_events"),
        )
    )
    return per_enrolment.groupBy("num_week").agg(
        count("*").alias("enrolments"),
        (F.sum("log_rows") - count("*")).alias("surplus_rows"),
        sum_or_zero("events").alias("events"),
        sum_or_zero("current_events").alias("current_events"),
    )

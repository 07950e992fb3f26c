"""Enrolment-level aggregations of the logs. An enrolment is one student in one course."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, flatten, isnull, sort_array, when

from semestra.functions import weeks
from semestra.functions.labels import CATEGORY_PERCENTILES, GRADES, activity_category
from semestra.functions.ordering import total_key
from semestra.operators.ranking import exact_quantiles
from semestra.plans.logs import grade
from semestra.sources.scratch import materialise

ENROLMENT_KEY = ("userid", "courseid")
MART_KEY = ("student_id", "course_id")


def enrolled(logs: DataFrame) -> DataFrame:
    """Filter to log rows with non-null student and course ids, and add ``grade``."""
    has_keys = col("userid").isNotNull() & col("courseid").isNotNull()
    return logs.filter(has_keys).withColumn("grade", grade())


def get_graded_rows_missing_keys(logs: DataFrame) -> DataFrame:
    """Return graded log rows that the marts exclude because the student or course id is null.

    Selects only the columns needed to trace a row, to avoid scanning the others a second time.
    """
    null_key_rows = logs.filter(
        (isnull("userid") | isnull("courseid")) & grade().isNotNull()
    )
    return null_key_rows.select(
        *ENROLMENT_KEY, "num_week", "namer_level", "depart", "loaded_at"
    )


def with_mart_key(enrolments: DataFrame) -> DataFrame:
    """Rename the ``ENROLMENT_KEY`` columns to their ``MART_KEY`` names."""
    return enrolments.withColumnsRenamed(dict(zip(ENROLMENT_KEY, MART_KEY)))


def aggregate_enrolments(
    logs: DataFrame, *extra_aggs: Column, split_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per enrolment with ``total_events``, grades and any extra aggregates.

    ``best_grade`` is the maximum grade. ``final_grade`` equals ``best_grade`` if that is on the
    grading scale, and is null otherwise. The ``split_by`` columns are added to the grouping key,
    giving one row per enrolment for each combination of their values.
    """
    totals = (
        enrolled(logs)
        .groupBy(*ENROLMENT_KEY, *split_by)
        .agg(
            F.max("grade").alias("best_grade"),
            F.sum("s_all").alias("total_events"),
            *extra_aggs
        )
    )
    best_grade = col("best_grade")
    return totals.withColumn("final_grade", when(best_grade.isin(*GRADES), best_grade))


def aggregate_graded_enrolments(logs: DataFrame) -> DataFrame:
    """Return ``total_events`` for each enrolment with a graded row, keyed by ``MART_KEY``."""
    graded = aggregate_enrolments(logs).filter(col("best_grade").isNotNull())
    return with_mart_key(graded).select(*MART_KEY, "total_events")


def enrolment_weeks(logs: DataFrame) -> DataFrame:
    """Collect sorted ``logged_weeks`` and ``active_weeks`` (events > 0) arrays per enrolment."""
    week = col("num_week")
    masks = (
        enrolled(logs)
        .filter(week.isNotNull())
        .groupBy(*ENROLMENT_KEY, weeks.week_to_block(week).alias("block"))
        .agg(
            weeks.build_week_mask(week).alias("logged_weeks"),
            weeks.build_week_mask(when(col("s_all") > 0, week)).alias("active_weeks"),
        )
    )

    def collect_weeks(mask_col: str) -> Column:
        weeks_per_block = collect_list(weeks.mask_to_weeks(col("block"), col(mask_col)))
        return sort_array(flatten(weeks_per_block)).alias(mask_col)

    return masks.groupBy(*ENROLMENT_KEY).agg(
        collect_weeks("logged_weeks"), collect_weeks("active_weeks")
    )


def with_activity_category(enrolments: DataFrame) -> DataFrame:
    """Add ``activity_category`` based on the exact global percent rank of ``total_events``.

    A total has a percent rank of at most p if and only if it does not exceed the sorted total at
    index floor(p * (n - 1)), so two thresholds classify all rows without ranking or shuffling them.
    """
    enrolments = materialise(enrolments)
    total = total_key("total_events")
    totals = enrolments.select(total.alias("total"))
    thresholds = (
        exact_quantiles(totals, "total", CATEGORY_PERCENTILES, interpolate=False)
        .first()
        .quantiles
    )
    return enrolments.withColumn(
        "activity_category", activity_category(total, *thresholds)
    )

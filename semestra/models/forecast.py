"""Forecast each course's event count one week ahead from its history and term seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lag,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
)

from semestra.functions.arithmetic import positive
from semestra.functions.weeks import SPRING_2025, Term
from semestra.models.holdout import held_out, report
from semestra.operators.sizing import broadcast_if_small
from semestra.sources.namespace import Namespace
from semestra.sources.scratch import materialise

SEASONALITY_TABLE = "term_rhythm"
WARM_UP_WEEKS = 4


def course_forecast(
    logs: DataFrame, target: Namespace, term: Term = SPRING_2025
) -> DataFrame:
    """Return actual and forecast event counts per course for each term week after the first four.

    Seasonal ratios of each week's events to the previous week and to the term to date are computed
    from the training courses. Scaling a course's history by these ratios gives two estimates. They
    are blended with a weight fitted to the training courses by weighted least squares, assuming
    that variance grows with the count.
    """
    series = materialise(_build_weekly_series(logs, term))
    actual = col("actual_events")
    previous = col("previous")
    seasonality = (
        series.filter("NOT held_out")
        .groupBy("num_week")
        .agg(
            try_divide(F.sum(actual), F.sum(previous)).alias("to_previous"),
            try_divide(F.sum(actual), F.sum("so_far")).alias("to_so_far"),
        )
    )
    target.publish(replace={SEASONALITY_TABLE: seasonality})
    series = series.join(
        broadcast_if_small(target.read(SEASONALITY_TABLE)), "num_week", "left"
    )

    lag_estimate = coalesce(previous * col("to_previous"), previous)
    cumulative_estimate = coalesce(col("so_far") * col("to_so_far"), lag_estimate)
    delta = cumulative_estimate - lag_estimate
    variance = 1 + cumulative_estimate
    least_squares = try_divide(
        F.sum(delta * (actual - lag_estimate) / variance),
        F.sum(delta * delta / variance),
    )
    fitted_weight = series.filter("NOT held_out").agg(least_squares).first()[0]
    blend_weight = min(max(fitted_weight or 0.0, 0.0), 1.0)
    forecast = blend_weight * cumulative_estimate + (1 - blend_weight) * lag_estimate

    errors = series.filter("held_out").agg(
        F.sum(F.abs(forecast - actual)).alias("absolute_error"),
        F.sum(F.abs(previous - actual)).alias("absolute_error_of_previous_week"),
    )
    report(
        target,
        "course_forecast",
        {**errors.first().asDict(), "steady_weight": blend_weight},
    )
    return series.select(
        "courseid", "num_week", "held_out", actual, forecast.alias("forecast_events")
    )


def _build_weekly_series(logs: DataFrame, term: Term) -> DataFrame:
    """Return events per course and forecast week, with lag ``previous`` and prior sum ``so_far``."""
    weekly = (
        logs.dropna(subset=["courseid"])
        .groupBy("courseid", "num_week")
        .agg(F.sum(positive("s_all")).alias("events"))
    )
    in_term = col("num_week").between(term.first_week, term.last_week)
    entries = collect_list(when(in_term, struct("num_week", "events")))
    zero_filled = (
        weekly.groupBy("courseid")
        .agg(map_from_entries(entries).alias("events"))
        .withColumn("num_week", explode(lit(list(term.weeks))))
        .withColumn(
            "actual_events", coalesce(try_element_at("events", "num_week"), lit(0))
        )
    )
    course_window = Window.partitionBy("courseid").orderBy("num_week")
    return zero_filled.select(
        "courseid",
        "num_week",
        held_out("courseid"),
        "actual_events",
        lag("actual_events").over(course_window).alias("previous"),
        (F.sum("actual_events").over(course_window) - col("actual_events")).alias(
            "so_far"
        ),
    ).filter(col("num_week") >= term.first_week + WARM_UP_WEEKS)

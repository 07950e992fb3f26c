"""Weekly pipeline: load new export files into the cleaned logs and refresh both marts."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from semestra.ingest import cleaning, exports
from semestra.ingest.log_table import LOG_TABLE
from semestra.marts import performance, student
from semestra.plans.summary import enrolment_summary, maxima_as_logs
from semestra.sources.namespace import Namespace
from semestra.sources.scratch import materialise


class RunTimestamps(NamedTuple):
    """The ``last_update`` timestamp of the rows that a run wrote to each mart."""

    performance_mart: datetime
    student_mart: datetime


def run_weekly_cycle(
    portal: Namespace, export_lines: DataFrame | None = None
) -> RunTimestamps:
    """Clean the imported portal logs if needed, load any export lines, and update the marts.

    Each step is atomic and skips completed work, so an interrupted run can safely be retried.
    The logs are aggregated once for both marts.
    """
    if not cleaning.is_cleaned_schema(portal.read(LOG_TABLE).schema):
        cleaning.clean_table(portal)
    if export_lines is not None:
        exports.load_lines(export_lines, portal)
    logs = portal.read(LOG_TABLE)
    departments = portal.read("departments")
    summary = materialise(enrolment_summary(logs))
    refreshed_at = performance.refresh(logs, departments, portal, summary=summary)

    # The student mart only needs the per-enrolment maxima and the log rows with a null key.
    null_key_rows = portal.read(performance.SET_ASIDE)
    reduced_logs = maxima_as_logs(summary).unionByName(
        null_key_rows, allowMissingColumns=True
    )
    return RunTimestamps(refreshed_at, student.upsert_mart(reduced_logs, portal).run_at)

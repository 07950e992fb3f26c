"""Run each mart job end to end, from a directory of input tables into a new scratch namespace.

If a job depends on a previous run, that run uses a snapshot of the logs as of 1 May.
"""

from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, lit

from semestra.functions.weeks import SPRING_2025
from semestra.marts import cycle
from semestra.marts.recovery import SimulatedFailure, FailOnceAudit
from semestra.plans.enrolments import MART_KEY
from semestra.sources.namespace import Namespace
from semestra.sources.tables import loaded_before, read_table, read_tables

FIRST_OF_MAY = SPRING_2025.nightly_run(month=5, day=1)


def _run_number(run_timestamps: Iterable[datetime], timestamp_column: str) -> Column:
    """Return the 1-based number of the run that matches each row's timestamp."""
    return array_position(array(*map(lit, run_timestamps)), col(timestamp_column)).cast(
        "int"
    )

"""Clean the log table: parse decimal-comma strings as numbers and cast grades to integers."""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, substring, when
from pyspark.sql.types import StructType

from semestra.functions.text import EXACT_DECIMAL, matches
from semestra.operators.sizing import repartition_if_small
from semestra.plans.logs import (
    NUMERIC_TEXT_PATTERNS,
    grade,
    get_numeric_patterns,
    parse_running_mean,
)
from semestra.sources.namespace import Namespace
from semestra.sources.schemas import MAX_TEXT_LENGTH, RUNNING_MEAN_COLUMNS, TEXT

REJECTED_VALUES_TABLE = "rejected_values"
LOG_ROW_KEY = ("userid", "courseid", "num_week", "loaded_at")

log = logging.getLogger(__name__)


def cleaned(logs: DataFrame) -> DataFrame:
    """Cast numeric string columns to numeric types; unparseable values become null.

    Also adds the mean quiz views as an integer, rounded from the exact decimal value.
    An already cleaned table is returned unchanged.
    """
    if is_cleaned_schema(logs.schema):
        return logs
    quiz_mean = parse_running_mean(logs, "s_q_attempt_viewed_avg", EXACT_DECIMAL)
    return logs.withColumns(
        {
            **{
                name: parse_running_mean(logs, name, "float")
                for name in RUNNING_MEAN_COLUMNS
            },
            "namer_level": grade(),
            "date_vatt": substring("date_vatt", 1, MAX_TEXT_LENGTH),
            "s_q_attempt_viewed_avg_int": F.round(quiz_mean).cast("int"),
        }
    )


def is_cleaned_schema(schema: StructType) -> bool:
    """Check whether all numeric columns in a log schema have been converted from strings."""
    return all(schema[name].dataType != TEXT for name in NUMERIC_TEXT_PATTERNS)


def rejected_values(logs: DataFrame) -> DataFrame:
    """Return each non-null value that fails numeric parsing, with its row key and column name."""
    failures = [
        when(~matches(col(name), pattern), col(name).cast("string")).alias(name)
        for name, pattern in get_numeric_patterns(logs).items()
    ]
    invalid_df = logs.select(*LOG_ROW_KEY, *failures).dropna(
        how="all", subset=list(NUMERIC_TEXT_PATTERNS)
    )
    unpivoted_df = invalid_df.unpivot(
        LOG_ROW_KEY, list(NUMERIC_TEXT_PATTERNS), "column_name", "value"
    )
    return unpivoted_df.dropna(subset=["value"])


def clean_table(namespace: Namespace, table: str = "user_logs") -> None:
    """Overwrite a log table with its cleaned version, store rejected values and log a preview.

    The table is scanned once. Rows with an unparseable value or a null student or course id go to
    separate files, so rejected values are read from those alone and null-key scans skip the rest.
    """
    logs = namespace.read(table)
    if not is_cleaned_schema(logs.schema):
        staged = namespace.stage(
            table, _clean_and_flag_invalid(repartition_if_small(logs)), note="stated"
        )
        invalid_df = staged.noted.select(*LOG_ROW_KEY, "stated.*")
        namespace.publish(
            staged={table: staged},
            append={REJECTED_VALUES_TABLE: rejected_values(invalid_df)},
        )
    for row in preview(namespace.read(table)).collect():
        log.info("cleaned row: %s", row.asDict())


def preview(logs: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` cleaned rows for inspection."""
    return cleaned(logs).limit(num_rows)


def _clean_and_flag_invalid(logs: DataFrame) -> DataFrame:
    """Clean the logs. Rows with a parse failure or null key keep their raw values in ``stated``."""
    cleaned_df = cleaned(logs.withColumn("stated", struct(*NUMERIC_TEXT_PATTERNS)))
    parse_failures = [
        isnull(name) & isnotnull(f"stated.{name}") for name in NUMERIC_TEXT_PATTERNS
    ]
    is_invalid = reduce(or_, [isnull("userid"), isnull("courseid"), *parse_failures])
    return cleaned_df.withColumn("stated", when(is_invalid, col("stated")))

"""Row-level parsing and enrichment helpers that work on both raw and cleaned logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from semestra.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    to_integer,
    to_number,
)
from semestra.operators.sizing import broadcast_if_small
from semestra.sources.schemas import RUNNING_MEAN_COLUMNS, TEXT

# Numeric columns ingested as strings, mapped to the regex that a valid value must match.
NUMERIC_TEXT_PATTERNS = dict.fromkeys(RUNNING_MEAN_COLUMNS, DECIMAL_PATTERN) | {
    "namer_level": INTEGER_PATTERN
}


def grade() -> Column:
    """Parse the grade as an integer without checking its range; null if missing or malformed."""
    return to_integer(col("namer_level").cast("string")).alias("grade")


def parse_running_mean(logs: DataFrame, col_name: str, data_type: str) -> Column:
    """Parse a running mean column as ``data_type``, returning null for malformed values."""
    if logs.schema[col_name].dataType == TEXT:
        return to_number(col(col_name), data_type)
    if logs.schema[col_name].dataType.simpleString() == data_type:
        return col(col_name)
    # Cast via string to recover the reported value, which the binary float only approximates.
    return col(col_name).cast("string").try_cast(data_type)


def get_numeric_patterns(logs: DataFrame) -> dict[str, str]:
    """Return ``NUMERIC_TEXT_PATTERNS``, with a match-all pattern for already cleaned columns."""
    return {
        name: pattern if logs.schema[name].dataType == TEXT else ".*"
        for name, pattern in NUMERIC_TEXT_PATTERNS.items()
    }


def with_department_name(
    df: DataFrame, departments: DataFrame, join_key: str = "depart", how: str = "inner"
) -> DataFrame:
    """Add ``department_name``. An inner join drops rows with no matching department."""
    lookup = departments.select(
        col("id").alias(join_key), col("name").alias("department_name")
    )
    return df.join(broadcast_if_small(lookup), join_key, how)

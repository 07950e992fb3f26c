"""Load the portal's weekly export files, either line by line or atomically per file.

The input is a DataFrame of lines (``file_name``, ``line_no``, ``line_text``), so a single large
file can be validated in parallel.

All loaders share one registry of the files loaded into the log table. A file is owned by the first
loader to store any of its lines; other loaders skip it with a warning.
"""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from semestra.functions.arithmetic import sum_or_zero
from semestra.functions.records import (
    ANY_FIELD_PATTERN,
    INTEGER_FIELD_PATTERN,
    matches_csv_fields,
    parse_text_fields,
)
from semestra.ingest.log_table import LOG_TABLE, log_additions
from semestra.operators.joins import join_key_aggregates
from semestra.operators.sizing import broadcast_if_small, repartition_if_small
from semestra.operators.upsert import filter_new_keys
from semestra.sources.namespace import Namespace
from semestra.sources.schemas import (
    BIGINT,
    LOG_EXPORT_SCHEMA,
    MAX_TEXT_LENGTH,
    TEXT,
    build_schema,
)
from semestra.sources.scratch import materialise

QUARANTINE = "quarantined_lines"
VERDICTS = "file_verdicts"
LOADED_FILES = "loaded_files"
BY_LINE, BY_FILE = "lines", "whole_files"
LOADED = "loaded"
MALFORMED = "malformed"
BAD_INTEGER = "bad_integer"
TOO_LONG = "too_long"
LINE_KEY = ("file_name", "line_no")
QUARANTINE_SCHEMA = build_schema(
    file_name=TEXT, line_no=BIGINT, line_text=TEXT, status=TEXT
)

_INTEGER_COLUMN_TYPES = {
    field.name: field.dataType for field in LOG_EXPORT_SCHEMA if field.dataType != TEXT
}
_TEXT_COLUMNS = [
    name for name in LOG_EXPORT_SCHEMA.names if name not in _INTEGER_COLUMN_TYPES
]
_MAX_FILES_IN_WARNING = 20

log = logging.getLogger(__name__)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the typed export columns and add a validation ``status``.

    The status is ``malformed``, ``bad_integer``, ``too_long`` or ``loaded``, whichever applies
    first. The export columns are only meaningful when the status is ``loaded``.
    """
    line = col("line_text")
    patterns = [
        INTEGER_FIELD_PATTERN if name in _INTEGER_COLUMN_TYPES else ANY_FIELD_PATTERN
        for name in LOG_EXPORT_SCHEMA.names
    ]
    is_well_formed = matches_csv_fields(line, [ANY_FIELD_PATTERN] * len(patterns))
    int_columns = {
        name: col(name).try_cast(dtype) for name, dtype in _INTEGER_COLUMN_TYPES.items()
    }
    has_overflow = reduce(
        or_, (isnotnull(name) & isnull(int_columns[name]) for name in int_columns)
    )
    status = (
        when(
            ~matches_csv_fields(line, patterns),
            when(is_well_formed, BAD_INTEGER).otherwise(MALFORMED),
        )
        .when(has_overflow, BAD_INTEGER)
        .when(greatest(*map(length, _TEXT_COLUMNS)) > MAX_TEXT_LENGTH, TOO_LONG)
        .otherwise(LOADED)
    )
    parsed_df = lines.select("*", parse_text_fields(line, LOG_EXPORT_SCHEMA.names))
    return parsed_df.withColumns({"status": status, **int_columns})


def build_line_appends(
    lines: DataFrame, target: Namespace, loader: str, parse_once: bool = False
) -> dict[str, DataFrame]:
    """Build the appends for the log table, the quarantine and this loader's file registry entries.

    By default each output recomputes and parses the lines. ``parse_once`` materialises them first,
    which helps if they come from a join or if a cleaned log table also needs their rejected values.
    """
    parsed_df = parse_lines(lines)
    if parse_once:
        rejected_text = when(~_is_loaded(), col("line_text"))
        lines = parsed_df = materialise(
            parsed_df.withColumn("line_text", rejected_text)
        )
    return {
        **log_additions(parsed_df.filter(_is_loaded()), target),
        QUARANTINE: parsed_df.filter(~_is_loaded()).to(QUARANTINE_SCHEMA),
        LOADED_FILES: _get_new_file_records(lines, target, loader),
    }


def exclude_other_loader_files(
    lines: DataFrame, target: Namespace, loader: str
) -> DataFrame:
    """Drop lines from files that another loader already stored, and warn about those files."""
    if not target.has(LOADED_FILES):
        return lines
    other_loader_files = target.read(LOADED_FILES).filter(col("loader") != loader)
    skipped_files = other_loader_files.join(
        lines.select("file_name").distinct(), "file_name"
    ).select("file_name")
    names = [
        name
        for (name,) in skipped_files.orderBy("file_name").take(_MAX_FILES_IN_WARNING)
    ]
    if not names:
        return lines
    log.warning(
        "skipping %d files that another loader has stored, from %s",
        skipped_files.count(),
        names,
    )
    return lines.join(broadcast_if_small(other_loader_files), "file_name", "left_anti")


def load_lines(lines: DataFrame, target: Namespace) -> None:
    """Append valid lines to the log table and quarantine invalid ones, skipping any already stored.

    Only existing lines from redelivered files are compared, which avoids shuffling the log table.
    """
    new_lines = exclude_other_loader_files(lines, target, BY_LINE).filter(
        _is_data_line()
    )
    has_logs = target.has(LOG_TABLE)
    if has_logs:
        quarantined_df = target.read(QUARANTINE, if_absent=QUARANTINE_SCHEMA)
        existing_keys = (
            target.read(LOG_TABLE)
            .select(*LINE_KEY)
            .union(quarantined_df.select(*LINE_KEY))
        )
        incoming_files = broadcast_if_small(
            materialise(lines.select("file_name").distinct())
        )
        matched_keys = materialise(
            existing_keys.join(incoming_files, "file_name", "left_semi")
        )
        new_lines = filter_new_keys(matched_keys, new_lines, LINE_KEY)
    appends = build_line_appends(
        repartition_if_small(new_lines), target, BY_LINE, parse_once=has_logs
    )
    target.publish(append=appends)


def read_line_statuses(target: Namespace) -> DataFrame:
    """Return every stored line with its status; export columns are null for quarantined lines."""
    tables = target.read_all()
    file_logs = tables[LOG_TABLE].filter(isnotnull("file_name"))
    loaded_df = file_logs.select(
        *LINE_KEY, lit(LOADED).alias("status"), *LOG_EXPORT_SCHEMA.names
    )
    quarantined_df = tables[QUARANTINE].select(*LINE_KEY, "status")
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)


def load_files_atomically(lines: DataFrame, target: Namespace) -> None:
    """Append fully valid files to the log table and record each file's validation result.

    Rows and results are published together. Previously accepted files are skipped. Rejected files
    are revalidated, so they can be corrected and resubmitted under the same name.
    """
    lines = exclude_other_loader_files(lines, target, BY_FILE)
    previous_results = target.read(VERDICTS) if target.has(VERDICTS) else None
    if previous_results is not None:
        incoming_files = lines.select("file_name").distinct()
        pending_files = filter_new_keys(
            previous_results.filter("accepted"), incoming_files, ["file_name"]
        )
        lines = join_key_aggregates(lines, pending_files, ["file_name"])

    results = materialise(_validate_files(lines))
    accepted_lines = join_key_aggregates(
        lines, results.filter("accepted").select("file_name"), ["file_name"]
    )
    appends = log_additions(parse_lines(accepted_lines.filter(_is_data_line())), target)
    appends[LOADED_FILES] = _get_new_file_records(
        results.filter("accepted"), target, BY_FILE
    )
    if previous_results is not None:
        results = results.unionByName(
            filter_new_keys(results, previous_results, ["file_name"])
        )
    target.publish(append=appends, replace={VERDICTS: results})


def build_file_audit(target: Namespace) -> DataFrame:
    """Join each file's validation result with its actual row and event counts in the log table."""
    tables = target.read_all()
    counts_df = (
        tables[LOG_TABLE]
        .groupBy("file_name")
        .agg(
            count("*").alias("rows_loaded"), sum_or_zero("s_all").alias("events_loaded")
        )
    )
    return (
        tables[VERDICTS]
        .join(counts_df, "file_name", "left")
        .fillna(0, counts_df.columns[1:])
    )


def _get_new_file_records(df: DataFrame, target: Namespace, loader: str) -> DataFrame:
    files_df = df.select("file_name", lit(loader).alias("loader")).distinct()
    return filter_new_keys(
        target.read(LOADED_FILES, if_absent=files_df.schema), files_df, ["file_name"]
    )


def _validate_files(lines: DataFrame) -> DataFrame:
    validated_df = parse_lines(lines).withColumn(
        "is_bad", _is_data_line() & ~_is_loaded()
    )
    return validated_df.groupBy("file_name").agg(
        (count_if("is_bad") == 0).alias("accepted"),
        count_if(_is_data_line()).alias("data_lines"),
        count_if("is_bad").alias("bad_lines"),
        F.min(when(col("is_bad"), col("line_no"))).alias("first_bad_line"),
    )


def _is_loaded() -> Column:
    return col("status") == LOADED


def _is_data_line() -> Column:
    return col("line_no") != 1

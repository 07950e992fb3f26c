"""Read and write CSV files with headers so that all values round-trip losslessly.

The dialect is RFC 4180 in UTF-8: quotes are escaped by doubling, an unquoted empty field is null
and ``""`` is an empty string. A record ends at LF or CRLF outside quotes. These rules apply
regardless of file size, and every file is read in parallel blocks.
"""

import csv
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from semestra.functions.records import CSV_OPTIONS, parse_csv_line
from semestra.sources.schemas import TEXT, build_schema
from semestra.sources.scratch import materialise


class MissingColumnError(ValueError):
    """Raised when a required ``column`` is missing from a CSV header."""

    def __init__(self, file: str, column: str):
        super().__init__(f"{file} has no column {column}")
        self.column = column


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files."""
    df.write.options(**CSV_OPTIONS, header=True, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, ignore_case: bool = False
) -> DataFrame:
    """Read a CSV file or folder, resolving the columns of ``schema`` against each file's header.

    Extra columns are ignored, and a missing column raises ``MissingColumnError``. The job fails if
    a record has malformed quoting, a value that cannot be cast to its type, or a different field
    count than the header. A blank line counts as a record with one field.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )
    layouts = _group_files_by_layout(lines_df, schema.names[0], ignore_case)
    parsed_dfs = []
    for header, needs_order, files in layouts or [(None, False, [path])]:
        header_names = next(
            csv.reader([(header.lower() if ignore_case else header) if header else ""])
        )
        for name in schema.names:
            if name not in header_names:
                raise MissingColumnError(min(files), name)
        group_df = (
            lines_df if len(layouts) == 1 else lines_df.filter(col("file").isin(files))
        )
        records_df = (
            _assemble_multiline_records(group_df)
            if needs_order
            else group_df.filter(col("line") != header)
        )
        parsed_dfs.append(_parse_records(records_df, header_names, schema))
    return reduce(DataFrame.union, parsed_dfs)


def _group_files_by_layout(
    lines_df: DataFrame, required_column: str, ignore_case: bool
) -> list:
    """Group files by header and by whether parsing depends on line order.

    Order matters if a file has multiline records or a later line identical to the header. Only
    lines containing ``required_column`` are header candidates, so any other header becomes null.
    """
    line = col("line")
    is_first_block = col("block") == 0
    is_header_candidate = (
        line.rlike(rf"(?i)\Q{required_column}\E")
        if ignore_case
        else line.contains(required_column)
    )
    needs_order = (F.max("flips") > 0) | (min_by("n", "serial") > 1)
    return (
        lines_df.withColumn(
            "serial", when(is_first_block, monotonically_increasing_id())
        )
        .groupBy("file", when(is_header_candidate, line).alias("header"))
        .agg(
            F.min("serial").alias("serial"),
            F.max(_quote_parity()).alias("flips"),
            count("*").alias("n"),
        )
        .groupBy("file")
        .agg(
            min_by("header", "serial").alias("header"), needs_order.alias("needs_order")
        )
        .groupBy("header", "needs_order")
        .agg(collect_list("file"))
        .collect()
    )


def _assemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Drop each file's header line and reassemble multiline records.

    A line starts inside quotes if an odd number of quotes precede it. Each block computes a running
    sum, offset by the totals of earlier blocks, to avoid shuffling a whole file to one partition.
    """
    numbered_df = materialise(
        lines_df.withColumns(
            {"serial": monotonically_increasing_id(), "flips": _quote_parity()}
        )
    )
    parity_sum = F.sum("flips")
    prior_blocks_sum = (
        F.sum(parity_sum).over(Window.partitionBy("file").orderBy("block")) - parity_sum
    )
    blocks_df = numbered_df.groupBy("file", "block").agg(
        prior_blocks_sum.alias("flips_before"), F.min("serial").alias("first")
    )
    running_sum = parity_sum.over(Window.partitionBy("file", "block").orderBy("serial"))
    quote_state_df = (
        numbered_df.join(blocks_df, ["file", "block"])
        .filter("block > 0 OR serial > first")
        .withColumn("flips_so_far", col("flips_before") + running_sum)
    )
    # A multiline record continues while lines end inside quotes, so parity flips exactly twice.
    is_multiline = (col("flips") == 1) | (col("flips_so_far") % 2 == 1)
    sorted_lines = sort_array(collect_list(struct("block", "serial", "line")))["line"]
    record_groups = quote_state_df.filter(is_multiline).groupBy(
        "file", shiftright(col("flips_so_far") + 1, 1)
    )
    multiline_df = record_groups.agg(
        concat_ws("\n", sorted_lines).alias("line")
    ).select("file", "line")
    return (
        quote_state_df.filter(~is_multiline).select("file", "line").union(multiline_df)
    )


def _quote_parity() -> Column:
    """Return 1 if the line has an odd number of quotes, otherwise 0."""
    return (octet_length("line") - octet_length(replace("line", lit('"')))) % 2


def _parse_records(
    records_df: DataFrame, header_names: list[str], schema: StructType
) -> DataFrame:
    line = col("line")
    types = {column.name: column.dataType for column in schema}
    file_schema = build_schema(
        **{f"field_{i}": types.get(name, TEXT) for i, name in enumerate(header_names)}
    )
    error_message = format_string(
        "a record of %s cannot be parsed: '%.200s'", "file", line
    )

    def cast_fields(raw_values: Column) -> Column:
        checks = [size(raw_values) == len(header_names)]
        values = []
        for i, column in enumerate(file_schema):
            raw_value = get(raw_values, i)
            values.append(raw_value.try_cast(column.dataType).alias(column.name))
            if column.dataType != TEXT:
                checks.append(
                    raw_value.isNull() | raw_value.try_cast(column.dataType).isNotNull()
                )
        return when(reduce(and_, checks), struct(*values)).otherwise(
            raise_error(error_message)
        )

    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    parsed_df = records_df.withColumn("line", record).select(
        parse_csv_line(line, file_schema, cast_fields)
    )
    return parsed_df.select(
        *(parsed_df[header_names.index(name)].alias(name) for name in schema.names)
    )

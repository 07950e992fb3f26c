"""Batch and streaming readers that load a folder of export files with one row per line."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
    when,
)

from semestra.operators.joins import join_key_aggregates
from semestra.sources import files
from semestra.sources.scratch import materialise

log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder as (``file_name``, ``line_no``, ``line_text``) rows.

    Large files are read in parallel blocks. Each task numbers its own lines, which are then offset
    by the line counts of the preceding blocks, so no file is shuffled to a single partition.
    """
    _log_hidden_files(spark, folder)
    lines = materialise(
        spark.read.text(folder).select(
            _base_name().alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offset = cumulative_lines - F.max("serial")
    block_offsets = lines.groupBy("file_name", "block").agg(offset.alias("shift"))
    return join_key_aggregates(lines, block_offsets, ["file_name", "block"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the files that arrive in a folder as (``file_name``, ``line_text``) rows.

    A large export may arrive as part files in a partition folder ``file_name=<name>``. The parts
    are treated as a single file with that name.
    """
    _log_hidden_files(spark, input_dir)
    parent = substring_index(substring_index(_file_path(), "/", -2), "/", 1)
    partition_value = _percent_decode(substring_index(parent, "=", -1))
    file_name = when(parent.startswith("file_name="), partition_value).otherwise(
        _base_name()
    )
    lines = spark.readStream.text(input_dir, recursiveFileLookup=True)
    return lines.select(file_name.alias("file_name"), col("value").alias("line_text"))


def _log_hidden_files(spark: SparkSession, folder: str) -> None:
    """Warn about files with an underscore or dot prefix, which Spark skips as in-progress."""
    for path in files.glob_paths(spark, f"{folder}/[_.]*"):
        if not path.endswith(("/_SUCCESS", ".crc")):
            log.warning("%s is skipped because of its name; rename it to load it", path)


def _file_path() -> Column:
    return _percent_decode(col("_metadata.file_path"))


def _base_name() -> Column:
    return substring_index(_file_path(), "/", -1)


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving plus signs."""
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)

"""Streaming ingestion of log export files as they arrive in a folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from semestra.functions.arithmetic import sum_or_zero
from semestra.ingest.exports import (
    QUARANTINE,
    build_line_appends,
    exclude_other_loader_files,
)
from semestra.ingest.log_table import LOG_TABLE
from semestra.sources.namespace import Namespace
from semestra.sources.schemas import LOG_EXPORT_SCHEMA
from semestra.streaming.sinks import start

STREAM_NAME = "export_files"
HEADER_PREFIX = f"{LOG_EXPORT_SCHEMA.names[0]},"


def start_exports_stream(
    lines: DataFrame, target: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to the log table and invalid lines to the quarantine, exactly once.

    Validation rules are the same as for a batch load. Empty lines, headers and files already
    ingested by a batch load are skipped.
    """

    def write_batch(namespace: Namespace, batch: DataFrame, batch_no: int) -> None:
        appends = build_line_appends(
            exclude_other_loader_files(batch, namespace, STREAM_NAME),
            namespace,
            STREAM_NAME,
        )
        namespace.publish(append=appends, batch=(STREAM_NAME, batch_no))

    line = col("line_text")
    records = lines.filter((line != "") & ~line.startswith(HEADER_PREFIX))
    return start(STREAM_NAME, records, write_batch, target, interval)


def file_totals(target: Namespace) -> DataFrame:
    """Return the number of loaded lines, quarantined lines and loaded events for each file."""
    loaded = target.read(LOG_TABLE, if_absent="file_name string, s_all int")
    quarantined = target.read(QUARANTINE, if_absent="file_name string, status string")
    lines = loaded.unionByName(quarantined, allowMissingColumns=True)
    file_lines = lines.filter(isnotnull("file_name"))
    return file_lines.groupBy("file_name").agg(
        count_if(isnull("status")).alias("loaded"),
        count("status").alias("quarantined"),
        sum_or_zero("s_all").alias("events"),
    )

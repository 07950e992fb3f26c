"""Streaming aggregation of raw portal events into weekly activity counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from semestra.ingest.events import (
    EVENT_WEEK_KEY,
    WEEKLY_LOGS,
    filter_valid_events,
    aggregate_weekly_counts,
)
from semestra.sources.namespace import Namespace
from semestra.streaming.sinks import UpsertTable, append_deduplicated, combined, start

WEEKLY_COUNTS = UpsertTable(WEEKLY_LOGS, combined(EVENT_WEEK_KEY, F.sum))
UNIQUE_EVENTS = "unique_events"


def follow_events(
    events: DataFrame, target: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Add each batch's events to ``WEEKLY_COUNTS``, deduplicating redelivered events."""

    def write_batch(namespace: Namespace, batch: DataFrame, batch_no: int) -> None:
        append_deduplicated(namespace, UNIQUE_EVENTS, batch, "day", batch_no)
        new_events = namespace.read(UNIQUE_EVENTS).filter(col("batch_no") == batch_no)
        WEEKLY_COUNTS.upsert(namespace, aggregate_weekly_counts(new_events), batch_no)

    valid_events = filter_valid_events(events).withColumn("day", col("ts").cast("date"))
    return start(WEEKLY_LOGS, valid_events, write_batch, target, interval)

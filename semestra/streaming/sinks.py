"""Helpers for starting streaming queries and writing their micro-batches exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from semestra.operators.ranking import first_per_group
from semestra.operators.sizing import (
    limit_scan_partition_bytes,
    scale_shuffle_partitions,
)
from semestra.operators.upsert import filter_to_incoming_periods, anti_join_null_safe
from semestra.sources.namespace import Namespace

# State store defaults, applied unless already set on the session.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# An upsert table is compacted into a single data folder once it has this many.
MAX_PIECES = 16


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read streaming sink whose upsert cost scales with batch size, not table size.

    Each batch appends only its changes. ``fold`` merges them into one row per key, both on read
    and during compaction every ``MAX_PIECES`` batches. ``present`` transforms the merged rows for
    readers and may filter some out.
    """

    name: str
    fold: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def stored_name(self) -> str:
        """Name of the underlying changelog table."""
        return f"{self.name}_changes"

    def read(self, target: Namespace) -> DataFrame:
        """Merge the stored changes and return the current rows."""
        return self.present(self.fold(target.read(self.stored_name))).drop("batch_no")

    def upsert(self, target: Namespace, changes: DataFrame, batch_no: int) -> None:
        """Write one batch's changes. Idempotent if the batch is replayed after a restart."""
        name = self.stored_name
        changes = changes.withColumn("batch_no", lit(batch_no))
        if len(target.folders(name)) < MAX_PIECES:
            target.publish(append={name: changes}, batch=(name, batch_no))
        else:
            compacted = self.fold(target.read(name).unionByName(changes)).select(
                *changes.columns
            )
            target.publish(replace={name: compacted}, batch=(name, batch_no))

    def follow(
        self, updates: DataFrame, target: Namespace, interval: str | None = None
    ) -> StreamingQuery:
        """Start a stream that upserts ``updates`` into this table."""
        return start(self.name, updates, self.upsert, target, interval)


def keep_latest_by_key(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the row from the latest batch for each key."""
    return lambda changes: first_per_group(changes, key, [desc("batch_no")])


def combined(
    key: Sequence[str], agg_func: Callable
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that aggregates values by key across batches, e.g. by sum or min."""

    def merge_changes(changes: DataFrame) -> DataFrame:
        value_cols = [
            name for name in changes.columns if name not in (*key, "batch_no")
        ]
        agg_exprs = (agg_func(name).alias(name) for name in value_cols)
        return changes.groupBy(*key).agg(
            *agg_exprs, F.max("batch_no").alias("batch_no")
        )

    return merge_changes


def append_deduplicated(
    target: Namespace, name: str, batch: DataFrame, period_col: str, batch_no: int
) -> None:
    """Append the batch's distinct rows that are not yet in the table, tagged with ``batch_no``.

    Duplicates are combined before the shuffle, and only existing rows in the batch's periods are
    compared. The partition count scales with the row count to keep task size bounded.
    """
    # Every scan of a micro-batch reads all its columns, so get periods and row count in one pass.
    rows_per_period = dict(batch.groupBy(period_col).count().collect())
    new_rows = batch.distinct()
    inputs = [batch]
    row_count = sum(rows_per_period.values())
    if target.has(name):
        existing = filter_to_incoming_periods(
            target.read(name), batch, period_col, rows_per_period.keys()
        )
        new_rows = anti_join_null_safe(new_rows, existing)
        inputs = [batch, existing]
        row_count = row_count + existing.count()
    tagged_rows = new_rows.withColumn("batch_no", lit(batch_no))
    with limit_scan_partition_bytes(batch.sparkSession), scale_shuffle_partitions(
        *inputs, rows=row_count
    ):
        target.publish(append={name: tagged_rows}, batch=(name, batch_no))


def start(
    name: str,
    updates: DataFrame,
    write_batch: Callable[[Namespace, DataFrame, int], None],
    target: Namespace,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, passing each batch and its number to ``write_batch``.

    With a trigger ``interval`` such as "5 minutes", the query runs until stopped; otherwise it
    processes the available data and ends. The checkpoint is stored inside ``target`` so that it
    always stays with the tables.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{target.location}/_progress/{name}")
        .trigger(**trigger)
        .foreachBatch(
            lambda batch, batch_no: write_batch(
                target.within(batch.sparkSession), batch, batch_no
            )
        )
    )
    with _temporary_conf_defaults(updates.sparkSession, STATE_SETTINGS):
        return writer.start()


def await_all(*streams: StreamingQuery) -> None:
    """Wait for all streams to terminate, raising as soon as any of them fails."""
    running = list(streams)
    while running:
        running = [
            stream for stream in running if not stream.awaitTermination(timeout=1)
        ]


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A stream copies the config on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

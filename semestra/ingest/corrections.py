"""Maintain the latest log row per student, course and week by upserting overlapping batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from semestra.ingest.log_table import LOG_TABLE
from semestra.operators.ranking import first_per_group
from semestra.operators.sizing import (
    limit_scan_partition_bytes,
    scale_shuffle_partitions,
)
from semestra.operators.upsert import filter_to_incoming_periods, anti_join_null_safe
from semestra.sources.namespace import Namespace

# The merged table reuses the log table's name so that every job can read it as input.
CURRENT_LOGS = LOG_TABLE
KEYLESS_ROWS = "keyless_log_rows"
WEEK_KEY = ("userid", "courseid", "num_week")

# Deduplication keeps the first row when sorted by these columns, descending with nulls last.
DEDUP_ORDER_COLUMNS = ("loaded_at", "s_all", "namer_level")


def latest_rows(logs: DataFrame) -> DataFrame:
    """Return the latest row per key. The remaining columns break ties deterministically."""
    tiebreakers = [
        name for name in logs.columns if name not in WEEK_KEY + DEDUP_ORDER_COLUMNS
    ]
    order_by = [desc_nulls_last(name) for name in (*DEDUP_ORDER_COLUMNS, *tiebreakers)]
    return first_per_group(logs, WEEK_KEY, order_by)


def upsert_log_batch(batch_df: DataFrame, target: Namespace) -> None:
    """Atomically upsert log rows into the stored table and quarantine rows with a null key.

    The table is partitioned by week, and only the weeks in the batch are read and rewritten.
    The upsert is idempotent for both tables. A ``target`` that contains unmerged logs is rejected,
    since merging would lose their history. Task count scales with the input to bound task size.
    """
    has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in WEEK_KEY))
    valid_df = batch_df.filter(~has_null_key)
    null_key_df = batch_df.filter(has_null_key)
    if target.has(KEYLESS_ROWS):
        valid_df = filter_to_incoming_periods(
            target.read(CURRENT_LOGS), valid_df, "num_week"
        ).unionByName(valid_df)
        null_key_df = anti_join_null_safe(
            null_key_df, target.read(KEYLESS_ROWS).distinct()
        )
    elif target.has(CURRENT_LOGS):
        raise ValueError(f"{target.location} holds logs that were not merged")
    with limit_scan_partition_bytes(valid_df.sparkSession), scale_shuffle_partitions(
        valid_df
    ):
        target.publish(
            replace={CURRENT_LOGS: latest_rows(valid_df)},
            append={KEYLESS_ROWS: null_key_df},
            partition_by="num_week",
        )

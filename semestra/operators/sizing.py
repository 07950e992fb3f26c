"""Helpers that choose broadcast hints and partition counts based on table size."""

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from semestra.session import settings
from semestra.sources.scratch import materialise, materialise_with_metrics

BROADCAST_BYTES = 10 * 2**20
_FIELD_BYTES = 8

# Spark's minimum file split size for a scan task; a sixteenth is enough for expensive per-row work.
MIN_SPLIT_BYTES = 4 * 2**20
COSTLY_SPLIT_BYTES = MIN_SPLIT_BYTES // 16

# Target input for a task that sorts or groups whole rows, in file bytes or in shuffled rows.
TASK_FILE_BYTES = 8 * 2**20
TASK_ROWS = 500_000
_FILES_PER_TASK = 32


def estimate_size_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for a table, which is derived from its actual file sizes."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(table: DataFrame) -> bool:
    """Return whether a table's estimated size is small enough to broadcast."""
    return fits_broadcast(estimate_size_bytes(table))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small lookup table; leave a large one to a shuffle join."""
    return broadcast(table) if is_small(table) else table


def materialise_unless_small(table: DataFrame) -> DataFrame:
    """Return the table if it is known to be small, else materialise it to get its actual size."""
    return table if is_small(table) else materialise(table)


def materialise_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a table and return it with its uncompressed in-memory size in bytes."""
    materialised, metrics = materialise_with_metrics(
        table, size=F.sum(_estimate_value_bytes(struct("*"), table.schema))
    )
    return materialised, metrics["size"] or 0


def fits_broadcast(size: int) -> bool:
    """Return whether ``size`` bytes is within the broadcast threshold."""
    return size <= BROADCAST_BYTES


def materialise_for_join(table: DataFrame) -> DataFrame:
    """Materialise a table and add a broadcast or sort-merge join hint based on its measured size."""
    materialised, size = materialise_with_size(table)
    return materialised.hint("broadcast" if fits_broadcast(size) else "merge")


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    base_bytes = lit(_FIELD_BYTES).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            base_bytes,
        )
    if isinstance(kind, ArrayType):
        element_type = kind.elementType
        total = aggregate(
            value,
            base_bytes,
            lambda size, item: size + _estimate_value_bytes(item, element_type),
        )
        return coalesce(total, base_bytes)
    if isinstance(kind, StringType | BinaryType):
        return base_bytes + coalesce(octet_length(value), lit(0))
    return base_bytes


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into twice the shuffle partitions before a step that multiplies rows.

    Adaptive query execution sizes tasks by their input, so it would give such a step too few tasks.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(2 * shuffle_partitions, *keys)


def limit_scan_partition_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a ``with`` block, cap scan partitions at ``TASK_FILE_BYTES`` or a single row group.

    A task that aggregates whole rows before a shuffle holds its entire input in memory, where a row
    can be thirty times its Parquet size. Keep the block open for a streaming query's whole run.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_FILE_BYTES,
        "spark.sql.files.openCostInBytes": TASK_FILE_BYTES // _FILES_PER_TASK,
    }
    overrides = {
        key: str(min(parse_bytes(spark.conf.get(key)), limit))
        for key, limit in limits.items()
    }
    return settings(spark, overrides)


def scale_shuffle_partitions(
    *tables: DataFrame, rows: int | None = None
) -> AbstractContextManager[None]:
    """Within a ``with`` block, use at least one shuffle partition per ``TASK_ROWS`` input rows.

    Adaptive query execution coalesces small partitions but never adds more for a larger input.
    Pass the total row count as ``rows`` if it is already known, to avoid rescanning the tables.
    """
    spark = tables[0].sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    if rows is None:
        rows = sum(table.count() for table in tables)
    min_partitions = ceil(rows / TASK_ROWS)
    return settings(
        spark, {conf_key: str(max(int(spark.conf.get(conf_key)), min_partitions))}
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input before expensive per-row work. Large inputs are never shuffled."""
    size = estimate_size_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if size >= num_cores * MIN_SPLIT_BYTES / 2:
        return rows
    num_tasks = min(num_cores, size // COSTLY_SPLIT_BYTES)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 2 * max(len(rows.inputFiles()), 1)
        else rows
    )

"""Scratch folders on storage that is shared by all executors and survives executor loss."""

from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from semestra.session import settings
from semestra.sources import files

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Scratch folders created by this process. Random names prevent collisions with other paths.
_made: list[str] = []


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below ``spark.checkpoint.dir``."""
    folder = f"{_get_scratch_root(spark).rstrip('/')}/semestra/{purpose}-{uuid4().hex}"
    _made.append(folder)
    return folder


def materialise(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss, so the step's shuffle files are
    freed immediately. Unlike a checkpoint, the result has accurate size statistics and supports
    column pruning.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    with settings(spark, _FREE_SHUFFLE_FILES):
        rows.write.parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


def materialise_with_metrics(
    rows: DataFrame, compression: str = "snappy", **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialise``, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        materialise(rows.observe(observation, *metric_columns), compression),
        observation.get,
    )


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folders. Call only after all results have been consumed."""
    while _made:
        files.remove_folder(spark, _made.pop())


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    # Local mode runs in one JVM, so use the application's temp folder, which Spark deletes on exit.
    return SparkFiles.getRootDirectory()

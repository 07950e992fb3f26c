"""Replay a stored table through a streaming job, for backfills or test runs."""

from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from semestra.operators.sizing import limit_scan_partition_bytes
from semestra.sources.scratch import new_scratch_path


def split_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split all rows into equal-width ranges of their arrival timestamp or sequence number."""
    min_value, max_value = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_value is None or num_batches == 1:
        return [df]
    column = col(arrival_col)
    data_type = df.schema[arrival_col].dataType
    bounds = [
        min_value + (max_value - min_value) * i // num_batches
        for i in range(1, num_batches)
    ]
    splits = [lit(str(bound)).cast(data_type) for bound in bounds]
    return [
        df.filter(column.isNull() | (column < splits[0])),
        *(
            df.filter((column >= lower) & (column < upper))
            for lower, upper in pairwise(splits)
        ),
        df.filter(column >= splits[-1]),
    ]


def replay_batches(
    batches: Iterable[DataFrame], job: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Write the batches to an input folder one at a time, running the job to completion after each.

    Every run after the first therefore resumes from the job's checkpoint.
    """
    input_dir = None
    for batch in batches:
        spark = batch.sparkSession
        input_dir = input_dir or new_scratch_path(spark, "inbox")
        with limit_scan_partition_bytes(spark):
            batch.write.mode("append").parquet(input_dir)
            job(
                spark.readStream.schema(batch.schema).parquet(input_dir)
            ).awaitTermination()

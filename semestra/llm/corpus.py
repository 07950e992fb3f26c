"""Corpus table readers and the join, chunking and UDF helpers shared by the operators."""

from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, crc32, struct, xxhash64

from semestra.llm.arrays import find_run_offsets
from semestra.operators.sizing import repartition_if_small, materialise_for_join

# Approximate amount of text a task processes at a time. A single longer text is never split.
CHUNK_BYTES = 2**19
_ROW_BYTES = 64


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: doc_id, text, lang, source and n_chars."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/documents.parquet"))


def read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read ``doc_id`` and one column of the ``labels`` table, aliased as ``label``."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels_df.select("doc_id", col(label_column).alias("label"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table: item_id and text."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def get_consistent_labels(labels_df: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping non-binary labels and ids with conflicts."""
    valid_df = labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    mean_labels_df = valid_df.groupBy("doc_id").agg(avg("label").alias("label"))
    return mean_labels_df.filter("label IN (0, 1)").select(
        "doc_id", col("label").cast("int")
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to test classifiers."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def identity() -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate ids.

    Rows with the same id and text are duplicates of one document and share the same key.
    """
    doc_id = col("doc_id").cast("bigint")
    return struct(doc_id.alias("doc_id"), xxhash64("text").alias("text_hash"))


def get_unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return ``prefix`` with a numeric suffix that avoids collisions with existing columns."""
    existing_names = {column.lower() for column in df.columns}
    return next(
        candidate
        for suffix in count()
        if (candidate := f"{prefix}_{suffix}") not in existing_names
    )


def join_annotations(
    documents: DataFrame, annotations_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join annotations as a struct column and return the result and that column's name.

    ``annotations_df`` must have at most one row per ``identity``. If it is small enough to
    broadcast, the document text is not shuffled.
    """
    column_name = get_unused_column_name(documents, "finding")
    struct_df = materialise_for_join(
        annotations_df.select(struct("*").alias(column_name))
    )
    return (
        documents.join(struct_df, identity() == col(column_name)["identity"], "left"),
        column_name,
    )


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join documents against ``excluded_df`` on ``identity``, preserving all columns."""
    key_column = get_unused_column_name(documents, "identity")
    keys_df = materialise_for_join(
        excluded_df.select(col("identity").alias(key_column)).distinct()
    )
    return documents.join(keys_df, identity() == col(key_column), "left_anti")


def iter_chunk_slices(
    texts: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, about ``chunk_size`` bytes or tokens each, to bound memory."""
    length_func = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    lengths = pc.fill_null(length_func(texts), 0).to_numpy()
    chunk_ids = np.cumsum(lengths + _ROW_BYTES, dtype=np.int64) // chunk_size
    return (
        slice(start, stop)
        for start, stop in pairwise(find_run_offsets(chunk_ids).tolist())
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks to texts and any additional columns."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk_slice in iter_chunk_slices(columns[0], chunk_bytes):
                yield func(*(column[chunk_slice] for column in columns))

    return arrow_udf(apply_in_chunks, return_type)

"""Helpers for reading input tables by name and creating small result DataFrames."""

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from semestra.functions.weeks import timestamp_ntz_literal
from semestra.sources import files
from semestra.sources.namespace import Namespace
from semestra.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table published in ``data_dir``, falling back to ``<data_dir>/<name>.parquet``."""
    namespace = Namespace(spark, data_dir)
    if namespace.has(name):
        return namespace.read(name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir`` in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def shallow_copy(data_dir: str, name: str, target: Namespace) -> None:
    """Shallow-copy a table into ``target``, sharing the source files until the copy is replaced."""
    spark = target.spark
    folders = Namespace(spark, data_dir).folders(name) or [f"{data_dir}/{name}.parquet"]
    target.adopt(name, read_table(spark, data_dir, name).schema, folders)


def stream_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream the Parquet files arriving in ``landing_dir`` using the named table's schema."""
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(landing_dir)


def read_all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all input and published tables in ``data_dir``, keyed by name."""
    inputs = [
        name
        for name in TABLE_SCHEMAS
        if files.exists(spark, f"{data_dir}/{name}.parquet")
    ]
    tables = {name: read_table(spark, data_dir, name) for name in inputs}
    return tables | Namespace(spark, data_dir).read_all()


def loaded_before(cutoff: datetime) -> Column:
    """Return a predicate matching log rows loaded before ``cutoff`` (local time)."""
    return col("loaded_at") < timestamp_ntz_literal(cutoff)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def show(df: DataFrame, num_rows: int = 50) -> None:
    """Print the first ``num_rows`` rows of a DataFrame."""
    df.show(num_rows, truncate=60)

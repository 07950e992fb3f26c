"""Table profiling, for use after ingestion and before changing column types."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from semestra.functions.arithmetic import sum_or_zero
from semestra.functions.text import matches
from semestra.plans.logs import NUMERIC_TEXT_PATTERNS, get_numeric_patterns
from semestra.sources.namespace import Tables
from semestra.sources.tables import create_small_df

CATALOG_SCHEMA = """table_name string, column_name string, ordinal int, data_type string,
    table_rows bigint, null_values bigint"""


def profile_numeric_casts(logs: DataFrame) -> DataFrame:
    """Count null, castable, malformed and comma-containing values in each numeric text column."""
    # Cardinality is low, so aggregate first and validate each distinct value once.
    unpivoted = logs.unpivot([], list(NUMERIC_TEXT_PATTERNS), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", col("value").cast("string")).count()
    zero_counts = create_small_df(
        logs.sparkSession,
        [(name, None, 0) for name in NUMERIC_TEXT_PATTERNS],
        value_counts.schema.toDDL(),
    )

    value, count = col("value"), col("count")
    is_castable = coalesce(
        *(
            when(col("column_name") == name, matches(value, pattern))
            for name, pattern in get_numeric_patterns(logs).items()
        )
    )
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            sum_or_zero(when(value.isNull(), count)).alias("null_values"),
            sum_or_zero(when(is_castable, count)).alias("convertible"),
            sum_or_zero(when(~is_castable, count)).alias("failing"),
            sum_or_zero(when(value.contains(","), count)).alias("with_comma"),
            F.min(when(~is_castable, struct(-count, value)))["value"].alias(
                "commonest_failure"
            ),
        )
    )


def read_catalog_tables(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """Return the non-temporary tables in a Spark catalog namespace, keyed by name."""
    catalog_entries = spark.sql(f"SHOW TABLES IN `{namespace}`").collect()
    table_names = [
        table.tableName for table in catalog_entries if not table.isTemporary
    ]
    return {name: spark.table(f"`{namespace}`.`{name}`") for name in table_names}


def describe_tables(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the data type, row count and null count of every column, scanning each table once."""
    profiles = [_profile_columns(name, df) for name, df in tables.items()]
    return reduce(
        DataFrame.unionByName, profiles, create_small_df(spark, [], CATALOG_SCHEMA)
    )


def _profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("table_rows"),
            (F.count("*") - F.count(f"`{field.name}`")).alias("null_values"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

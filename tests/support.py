"""Test helpers for building small tables, querying them with DuckDB, and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from semestra.sources.schemas import TABLE_SCHEMAS

_DUCKDB_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def make_arrow_table(table_name, records):
    """Build an Arrow input table from dictionaries, filling omitted columns with null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def make_input_df(spark, table_name, records):
    return spark.createDataFrame(
        make_arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def make_log_record(**overrides):
    """Build a minimal log record for student 1 in course 1, applying any overrides."""
    return {
        "userid": 1,
        "courseid": 1,
        "num_week": 6,
        "loaded_at": datetime(2025, 3, 1),
        **overrides,
    }


def make_logs_df(spark, *records):
    return make_input_df(spark, "user_logs", records)


def records_from_tuples(table_name, *rows):
    """Convert tuples in the input table's column order to dictionaries."""
    return [
        dict(zip(TABLE_SCHEMAS[table_name].names, row, strict=True)) for row in rows
    ]


def write_tables(data_dir, **records_by_table):
    """Write every input table to ``data_dir``, empty unless records are given, and return the path."""
    for table_name in TABLE_SCHEMAS:
        table = make_arrow_table(table_name, records_by_table.get(table_name, []))
        pq.write_table(table, Path(data_dir) / f"{table_name}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir):
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def fetch_sql_rows(data_dir, statement):
    with connect_duckdb(data_dir) as conn:
        return conn.sql(statement).fetchall()


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def count_rows_per_file(df):
    """Return the row count of each data file, showing how many rows each task wrote."""
    return [count for _, count in df.groupBy("_metadata.file_path").count().collect()]


def assert_same_rows(actual, expected):
    """Assert that rows are equal, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(df, statement, data_dir):
    """Assert that column names, types and rows match a DuckDB query over the same tables."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(statement)
        assert df.dtypes == list(
            zip(expected.columns, map(_to_spark_type, expected.types))
        )
        assert_same_rows(df.collect(), expected.fetchall())


def _to_spark_type(duckdb_type):
    type_name = str(duckdb_type).lower()
    if type_name.endswith("[]"):
        return f"array<{_to_spark_type(type_name[:-2])}>"
    return _DUCKDB_TYPES.get(type_name, type_name)


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        f"{value:.6g}" if isinstance(value, float) else "" for value in row
    ]

"""Test that each deterministic query matches the columns, types and rows of its reference SQL.

Queries are paired with their SQL by name, from each package's ``queries`` and ``sql`` modules.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_matches_sql

PACKAGES = ("ingest", "quality", "reports", "marts", "skills", "streaming")


def find_queries_with_sql():
    for package in PACKAGES:
        statements = vars(import_module(f"semestra.{package}.sql"))
        for name, query in vars(import_module(f"semestra.{package}.queries")).items():
            if callable(query) and name.upper() in statements:
                yield name, (query, statements[name.upper()])


QUERY_CASES = dict(find_queries_with_sql())


def compare(spark, name, data_dir):
    query, statement = QUERY_CASES[name]
    try:
        assert_matches_sql(
            query(spark, data_dir).drop("last_update"), statement, data_dir
        )
    except Exception as exc:
        exc.add_note(f"on the tables in {data_dir}")
        raise


@pytest.mark.parametrize("name", QUERY_CASES)
def test_query_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, name, sample_dir, awkward_dir, empty_dir
):
    with ThreadPoolExecutor() as pool:
        input_dirs = (sample_dir, awkward_dir, empty_dir)
        for future in [
            pool.submit(compare, spark, name, input_dir) for input_dir in input_dirs
        ]:
            future.result()

"""Tests for atomic table commits in a namespace."""

from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, raise_error, when

from semestra.sources.namespace import ConcurrentWriteError, Namespace


def ids(df):
    return sorted(row.id for row in df.collect())


def test_reading_missing_table_raises_unless_schema_is_given(namespace):
    assert namespace.read("t", if_absent="id bigint").collect() == []
    with pytest.raises(LookupError, match="no table t"):
        namespace.read("t")


def test_publish_does_not_affect_other_tables_or_earlier_snapshots(spark, namespace):
    namespace.publish(replace=dict.fromkeys("abc", spark.range(2)))
    snapshot_df = namespace.read("a")
    namespace.publish(
        replace={"a": snapshot_df.filter("id > 0")}, append={"b": spark.range(1)}
    )

    assert ids(snapshot_df) == [0, 1]
    ids_by_table = {name: ids(df) for name, df in namespace.read_all().items()}
    assert ids_by_table == {"a": [1], "b": [0, 0, 1], "c": [0, 1]}


def test_partial_write_failure_leaves_all_tables_unchanged(spark, namespace):
    namespace.publish(replace={"a": spark.range(1), "b": spark.range(1)})
    raise_on_last_row = when(col("id") == 99, raise_error("disk full")).otherwise(
        col("id")
    )
    failing_df = spark.range(100).select(raise_on_last_row.alias("id"))
    with pytest.raises(Exception, match="disk full"):
        namespace.publish(replace={"a": spark.range(5), "b": failing_df})
    assert [ids(df) for df in namespace.read_all().values()] == [[0], [0]]


def test_audit_receives_full_staged_table_and_can_abort_publish(spark, namespace):
    def reject_publish(staged_tables):
        assert ids(namespace.read("a")) == [0]
        raise ValueError(f"refused {ids(staged_tables['a'])}")

    namespace.publish(replace={"a": spark.range(1)})
    with pytest.raises(ValueError, match=r"refused \[0, 5\]"):
        namespace.publish(append={"a": spark.range(5, 6)}, audits=[reject_publish])
    assert ids(namespace.read("a")) == [0]


def test_concurrent_write_to_same_table_fails_later_commit(spark, namespace):
    def make_concurrent_writer(table_name):
        return lambda _: namespace.publish(replace={table_name: spark.range(7, 8)})

    namespace.publish(
        replace={"a": spark.range(1)}, audits=[make_concurrent_writer("b")]
    )
    with pytest.raises(ConcurrentWriteError):
        namespace.publish(
            replace={"a": spark.range(2)}, audits=[make_concurrent_writer("a")]
        )
    assert [ids(df) for df in namespace.read_all().values()] == [[7], [7]]


def test_publish_from_stale_snapshot_fails_and_can_be_retried(spark, namespace):
    namespace.publish(replace={"a": spark.range(1)})
    stale_df = namespace.read("a")
    Namespace(spark, namespace.location).publish(append={"a": spark.range(1, 2)})
    with pytest.raises(ConcurrentWriteError):
        namespace.publish(replace={"a": stale_df})
    namespace.publish(replace={"a": namespace.read("a")})
    assert ids(namespace.read("a")) == [0, 1]


def test_batch_is_committed_once_per_stream(spark, namespace):
    for batch in [("one", 0), ("one", 0), ("two", 0), ("one", 1), ("one", 0)]:
        namespace.publish(append={"a": spark.range(1)}, batch=batch)
    assert namespace.read("a").count() == 3


def test_append_rejects_schema_mismatch(spark, namespace):
    namespace.publish(append={"a": spark.range(1)})
    with pytest.raises(ValueError, match="cannot append"):
        namespace.publish(append={"a": spark.range(1).toDF("other")})


def test_external_files_are_never_modified_or_listed_as_unused(
    spark, namespace, tmp_path
):
    source_dir = tmp_path / "source"
    spark.range(3).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}

    namespace.adopt("a", spark.range(0).schema, [str(source_dir)])
    namespace.publish(append={"a": spark.range(1)})
    assert ids(namespace.read("a")) == [0, 0, 1, 2]

    _, appended_dir = namespace.folders("a")
    namespace.publish(replace={"a": spark.range(1)})
    assert namespace.unused_folders() == [appended_dir]
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_namespace_can_be_moved(spark, tmp_path):
    Namespace(spark, str(tmp_path / "here")).publish(replace={"a": spark.range(2)})
    new_location = Path(tmp_path / "here").rename(tmp_path / "there")
    assert ids(Namespace(spark, str(new_location)).read("a")) == [0, 1]


def test_sql_reads_latest_published_version(spark, tmp_path):
    catalog_name = f"marts_{uuid4().hex}"
    namespace = Namespace(
        spark, str(tmp_path / "with space"), catalog_name=catalog_name
    )
    for expected in ([0], [0, 0]):
        namespace.publish(append={"a": spark.range(1)})
        assert ids(spark.sql(f"SELECT id FROM {catalog_name}.a")) == expected

"""Tests for CSV files, text files, scratch directories and relational databases."""

import itertools
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from pyspark.sql.functions import spark_partition_id
from semestra.session import settings
from semestra.sources import scratch
from semestra.sources.csv_files import MissingColumnError, read_csv, write_csv
from semestra.sources.schemas import TABLE_SCHEMAS
from semestra.sources.tables import create_small_df
from semestra.sources.text_files import read_lines
from tests.awkward import TEXTS
from tests.support import assert_same_rows, collect_sorted_rows

GRADES_SCHEMA = "k bigint, grade int"


def test_csv_round_trip_preserves_all_strings(spark, tmp_path):
    generated_texts = map(
        "".join, itertools.product('a",\\ \n\r\0\ufeff\uffff', repeat=4)
    )
    rows = [
        (text, n, text)
        for n, text in enumerate([*TEXTS, *generated_texts, None, "x" * 100_000])
    ]
    df = create_small_df(
        spark, [*rows, (None, None, None)], "first string, n int, last string"
    )
    write_csv(df, str(tmp_path / "t.csv"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "t.csv"), df.schema)
    ) == collect_sorted_rows(df)


def test_reads_spreadsheet_csv_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes('id,name\r\n1,"а, б"\r\n2,в'.encode("utf-8-sig"))
    schema = create_small_df(spark, [], "id int, name string").schema
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "t.csv"), schema)) == [
        (1, "а, б"),
        (2, "в"),
    ]


def test_special_characters_are_checked_once_per_line_not_per_field(
    spark, tmp_path, capsys
):
    # Synthetic corrupt text: characters at and just outside the bounds of each special range.
    texts = [None, "", *"\0\x1f \ufefe\ufeff\uffff\U00010000"]
    rows = list(itertools.product([None, 1], texts, texts)) * 2
    df = create_small_df(spark, rows, "n int, first string, last string")
    write_csv(df, str(tmp_path / "t.csv"))
    actual_df = read_csv(spark, str(tmp_path / "t.csv"), df.schema)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(df)
    actual_df.explain()
    assert capsys.readouterr().out.count(r"\x00-\x1f") == 1


@pytest.fixture(params=["16", "128m"], ids=["in blocks", "at once"])
def departments_in(spark, tmp_path, request):
    """Yield a function that reads departments CSV text in many small splits or a single split."""

    def read_departments(text):
        path = tmp_path / f"{uuid4().hex}.csv"
        path.write_bytes(text.encode())
        return collect_sorted_rows(
            read_csv(spark, str(path), TABLE_SCHEMAS["departments"])
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield read_departments


def test_parses_line_endings_and_quoted_newlines_at_any_split_size(departments_in):
    assert departments_in("id,name\n1,a\r\n2,b\n3,c\r\n") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    multiline_field = 'a\r\n\n5,looks like a record\nid,name\n""\n'
    actual = departments_in(f'id,name\r\n1,"{multiline_field}"\r\n2,"\n"\n3,c')
    assert actual == [(1, multiline_field.replace('""', '"')), (2, "\n"), (3, "c")]


def test_malformed_record_fails_job_at_any_split_size(departments_in):
    for line in ("", "   ", "id,name", "2,a\rb", '"",a', '2,a"b'):
        with pytest.raises(Exception, match="cannot be parsed"):
            departments_in(f"id,name\n1,Physics\n{line}\n3,History\n")


def test_columns_are_resolved_by_name_at_any_split_size(departments_in):
    assert departments_in('note,"name",id\nx,5,1\n,,\n') == [(1, "5"), (None, None)]
    for text, column in {
        "id,other\n": "name",
        "ID,name\n1,id\n": "id",
        "": "id",
    }.items():
        with pytest.raises(MissingColumnError) as exc_info:
            departments_in(text)
        assert exc_info.value.column == column


def test_each_file_in_directory_uses_its_own_header(spark, tmp_path):
    (tmp_path / "a 100%.csv").write_text("ID,Name\n1,2\n")
    (tmp_path / "б.csv").write_text('name,id\n"3\n",4\n')
    actual_df = read_csv(
        spark, str(tmp_path), TABLE_SCHEMAS["departments"], ignore_case=True
    )
    assert collect_sorted_rows(actual_df) == [(1, "2"), (4, "3\n")]


@pytest.mark.parametrize("text", ['a, "b"', "a\nb"])
def test_large_csv_file_is_split_across_tasks(spark, tmp_path, text):
    rows = list(enumerate([text, "", None, " "] * 1000))
    df = create_small_df(spark, rows, "n int, text string")
    path = str(tmp_path / "t.csv")
    write_csv(df.coalesce(1), path)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, small_split_conf):
        actual = (
            read_csv(spark, path, df.schema).select("*", spark_partition_id()).collect()
        )
    assert len({partition_id for *_, partition_id in actual}) > 3
    assert_same_rows([row[:2] for row in actual], rows)


def test_hidden_files_skipped_by_spark_are_logged(spark, tmp_path, caplog):
    for name in ("week.csv", "_week.csv", "_SUCCESS"):
        (tmp_path / name).write_text("line")
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == [
        ("week.csv", 1, "line")
    ]
    assert ["_week.csv is skipped" in message for message in caplog.messages] == [True]


def test_line_numbers_are_preserved_across_splits(spark, tmp_path):
    lines_by_file = {
        "large 100%+.csv": [f"line {n}" for n in range(3000)],
        "малый.csv": ["a", "", "c"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = read_lines(spark, str(tmp_path)).collect()
    assert_same_rows(
        actual,
        [
            (name, *line)
            for name in lines_by_file
            for line in enumerate(lines_by_file[name], 1)
        ],
    )


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_path_requires_configured_checkpoint_dir(monkeypatch):
    monkeypatch.setattr(scratch, "_made", [])
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_scratch_path(configured_session, "step").startswith(
        "hdfs:///shared/semestra/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_fake_cluster_session({}), "step")


def test_cleanup_deletes_only_current_run_scratch_dirs(spark, monkeypatch):
    def write_scratch_file():
        return Path(urlparse(scratch.materialise(spark.range(1)).inputFiles()[0]).path)

    other_run_file = write_scratch_file()
    monkeypatch.setattr(scratch, "_made", [])
    current_run_file = write_scratch_file()
    scratch.cleanup_scratch(spark)
    assert other_run_file.exists() and not current_run_file.exists()

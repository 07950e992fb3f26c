"""End-to-end tests of CLI commands, chained the way an operator would run them."""

import shlex
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

from semestra import cli
from semestra.skills import closure, store
from semestra.skills import sql as skills_sql
from semestra.skills.graph import SkillGraph
from semestra.sources.namespace import Namespace
from semestra.sources.schemas import LOG_EXPORT_SCHEMA
from tests.awkward import export_line
from tests.support import (
    assert_matches_sql,
    make_input_df,
    make_log_record,
    make_logs_df,
    collect_sorted_rows,
    records_from_tuples,
)


@pytest.fixture
def semestra(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns captured stdout."""

    def run(command_line):
        arguments = shlex.split(command_line.replace("~", str(tmp_path)))
        cli.run(cli.build_parser().parse_args(arguments), spark)
        return capsys.readouterr().out

    return run


def write_export(path, *records):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join([",".join(LOG_EXPORT_SCHEMA.names), *map(export_line, records)])
    )


def test_applied_and_pending_edits_produce_same_closure(
    spark, semestra, awkward_dir, tmp_path
):
    store.export_files(SkillGraph.open(spark, awkward_dir), str(tmp_path / "files"))
    semestra("import-skills --files ~/files --target ~/skills")
    semestra(f"apply-edits --data {awkward_dir} --target ~/skills")
    semestra("derive-skills --data ~/skills --target ~/skills")
    links_df = closure.read_derived_links(Namespace(spark, str(tmp_path / "skills")))
    assert_matches_sql(links_df, skills_sql.SKILL_CLOSURE, awkward_dir)


def test_sql_reads_namespace_shared_by_multiple_streams(
    spark, semestra, empty_dir, tmp_path
):
    make_logs_df(spark, make_log_record(s_all=1230, namer_level="4")).write.parquet(
        str(tmp_path / "inbox")
    )
    semestra(f"stream-logs --inbox ~/inbox --data {empty_dir} --target ~/live")
    statement = """SELECT total_events + final_grade
                   FROM performance_metrics NATURAL JOIN analytics_student"""
    assert "1234" in semestra(f"sql --data ~/live --statement '{statement}'")


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("merge-logs", "user_logs"),
        ("sketch-students", "active_student_sketches"),
        ("refresh-performance-mart", "analytics_student_performance"),
        ("upsert-student-mart", "analytics_student"),
        ("recommend-knowledge", "suggested_knowledge"),
    ],
)
def test_job_publishes_output_table(semestra, namespace, awkward_dir, command, table):
    semestra(f"{command} --data {awkward_dir} --target {namespace.location}")
    assert not namespace.read(table).isEmpty()


def test_models_train_and_score_with_custom_term(semestra, namespace, awkward_dir):
    for command in ("train-student-models", "warn-early"):
        semestra(
            f"{command} --data {awkward_dir} --target {namespace.location} --term 2025:6:9:12"
        )
    assert not namespace.read("early_warnings").isEmpty()
    weeks_df = namespace.read("course_forecasts").select("num_week").distinct()
    assert collect_sorted_rows(weeks_df) == [(10,), (11,), (12,)]


def test_batch_and_streaming_event_counts_match(spark, semestra, tmp_path):
    events = records_from_tuples(
        "portal_events", *((n, datetime(2025, 3, n), 1, 1, "a") for n in (1, 2, 3))
    )
    make_input_df(spark, "portal_events", events).write.parquet(
        f"{tmp_path}/portal_events.parquet"
    )
    semestra("aggregate-events --data ~ --target ~/batch")
    semestra("stream-events --inbox ~/portal_events.parquet --target ~/live")
    statement = "SELECT sort_array(collect_list(s_all)) FROM weekly_logs"
    for target_dir in ("batch", "live"):
        assert "[1, 2]" in semestra(
            f"sql --data ~/{target_dir} --statement '{statement}'"
        )


def test_ingested_exports_can_be_queried(semestra, tmp_path):
    write_export(tmp_path / "inbox/6.csv", make_log_record(userid=4321, s_all=1))
    semestra("stream-exports --inbox ~/inbox --target ~/portal")
    assert "4321" in semestra("query --name most_active_student --data ~/portal")


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        query.__doc__.splitlines()[0] in help_text for query in cli.QUERIES.values()
    )


def test_query_prints_or_writes_result(spark, semestra, sample_dir, tmp_path):
    assert "students" in semestra(
        f"query --name grade_distribution --data {sample_dir}"
    )
    semestra(f"query --name grade_distribution --data {sample_dir} --out ~/result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


def test_failed_job_exits_with_nonzero_code(tmp_path):
    arguments = [
        "upsert-student-mart",
        "--data",
        tmp_path / "absent",
        "--target",
        tmp_path,
    ]
    result = subprocess.run(
        [sys.executable, "-m", "semestra", *arguments],
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode != 0 and "PATH_NOT_FOUND" in result.stderr

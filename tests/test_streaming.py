"""Test streaming table contents between micro-batches and after worst-case crash recovery."""

import re
from datetime import datetime
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from semestra.skills.graph import SkillGraph
from semestra.sources.namespace import Namespace
from semestra.sources.tables import create_small_df, stream_table
from semestra.sources.text_files import stream_lines
from semestra.streaming import awards, events, exports, logs, sinks
from semestra.streaming.replay import split_into_batches, replay_batches
from tests.awkward import export_line
from tests.support import (
    make_arrow_table,
    make_log_record,
    collect_sorted_rows,
    count_rows_per_file,
    records_from_tuples,
    write_tables,
)


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


@pytest.fixture
def feed(spark, inbox, namespace):
    """Return a function that writes records to the inbox and runs a job from its checkpoint."""

    def write_and_run(job, table, *records):
        pq.write_table(
            make_arrow_table(table, records), inbox / f"{uuid4().hex}.parquet"
        )
        job(stream_table(spark, str(inbox), table), namespace).awaitTermination()

    return write_and_run


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a stream after it publishes but before Spark commits the batch."""
    original_publish = Namespace.publish

    def publish_and_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise RuntimeError("power cut")

    def run_until_crash(run):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(Namespace, "publish", publish_and_fail)
            run()

    return run_until_crash


def test_replayed_batch_is_counted_once(feed, crash, namespace):
    feed(logs.follow_metrics, "user_logs", make_log_record(s_all=1))
    crash(
        lambda: feed(
            logs.follow_metrics, "user_logs", make_log_record(s_all=10, num_week=7)
        )
    )
    feed(logs.follow_metrics, "user_logs", make_log_record(s_all=100))
    metrics_df = logs.METRICS.read(namespace).select(
        "total_events", "weeks", "peak_activity_week"
    )
    assert collect_sorted_rows(metrics_df) == [(111, 2, 6)]


def test_records_are_deduplicated_across_batches_and_crash(feed, crash, namespace):
    job = logs.follow_unique_records
    redelivered_record = make_log_record(s_all=1, loaded_at=datetime(2025, 8, 1))
    crash(
        lambda: feed(
            job, "user_logs", make_log_record(s_all=1), make_log_record(s_all=1)
        )
    )
    feed(job, "user_logs", redelivered_record, make_log_record(s_all=1, name_vatt=""))
    assert collect_sorted_rows(
        namespace.read(logs.UNIQUE_RECORDS).select("name_vatt")
    ) == [("",), (None,)]


def test_duplicates_are_partially_aggregated_before_shuffle(
    feed, namespace, monkeypatch, capsys
):
    original_publish = Namespace.publish

    def explain_and_publish(target, append, **kwargs):
        append[logs.UNIQUE_RECORDS].explain("formatted")
        original_publish(target, append=append, **kwargs)

    feed(
        logs.follow_unique_records,
        "user_logs",
        make_log_record(num_sem=1),
        make_log_record(num_week=None),
    )
    monkeypatch.setattr(Namespace, "publish", explain_and_publish)
    duplicates = [
        make_log_record(num_sem=1),
        make_log_record(kurs=1),
        make_log_record(num_week=None),
    ] * 10_000
    feed(logs.follow_unique_records, "user_logs", *duplicates)

    stored_df = namespace.read(logs.UNIQUE_RECORDS).select("num_sem", "kurs")
    assert collect_sorted_rows(stored_df) == [(1, None), (None, 1), (None, None)]
    plan = capsys.readouterr().out
    assert re.search(r"Exchange.*\n.*HashAggregate", plan) and "Arrow" not in plan
    assert "PushedFilters: [Or(EqualTo(num_week,6),IsNull(num_week))]" in plan


def test_batch_is_scanned_once_for_sizing_and_once_for_writing(
    spark, inbox, feed, namespace
):
    feed(logs.follow_unique_records, "user_logs", make_log_record())
    batch = make_arrow_table(
        "user_logs", [make_log_record(userid=n) for n in range(10)]
    )
    pq.write_table(batch, inbox / "second.parquet")
    query = logs.follow_unique_records(
        stream_table(spark, str(inbox), "user_logs"), namespace
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        batch
    )


def test_deduplication_handles_nulls_and_empty_batches(feed, namespace):
    null_key_record = make_log_record(userid=None, courseid=None, num_week=None)
    initial_records = [null_key_record, null_key_record, make_log_record(name_vatt="")]
    for batch in (
        [],
        initial_records,
        [],
        [*initial_records, make_log_record(), make_log_record(num_week=None)],
    ):
        feed(logs.follow_unique_records, "user_logs", *batch)
    stored_df = namespace.read(logs.UNIQUE_RECORDS).select(
        "userid", "num_week", "name_vatt"
    )
    assert collect_sorted_rows(stored_df) == [
        (1, 6, ""),
        (1, 6, None),
        (1, None, None),
        (None, None, None),
    ]


def test_deduplication_parallelism_scales_with_record_count(
    feed, namespace, tasks_are_tiny
):
    for student_ids in (range(2000), range(1000, 3000)):
        feed(
            logs.follow_unique_records,
            "user_logs",
            *(make_log_record(userid=n) for n in student_ids),
        )
    stored_df = namespace.read(logs.UNIQUE_RECORDS)
    assert sorted(row.userid for row in stored_df.collect()) == list(range(3000))
    assert max(count_rows_per_file(stored_df)) <= 150
    assert len(count_rows_per_file(stored_df.filter("batch_no = 1"))) == 40


def test_replay_scans_batches_in_small_splits(spark, namespace, tasks_are_tiny):
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows_per_task = []

    def record_partition_sizes(tables, batch_df, batch_no):
        rows_per_task.extend(
            n for _, n in batch_df.groupBy(spark_partition_id()).count().collect()
        )

    input_df = spark.range(32_000, numPartitions=32).select(xxhash64("id").alias("id"))
    replay_batches(
        [input_df],
        lambda stream_df: sinks.start(
            "sizes", stream_df, record_partition_sizes, namespace
        ),
    )
    assert rows_per_task == [1000] * 32
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size


def test_student_mart_updates_only_affected_timestamps_and_drops_invalid_grades(
    feed, namespace
):
    def get_update_times():
        return dict(
            logs.STUDENT_MART.read(namespace)
            .select("student_id", "last_update")
            .collect()
        )

    job = logs.follow_student_mart
    feed(
        job,
        "user_logs",
        *(make_log_record(userid=n, namer_level="4") for n in (1, 2, 3)),
    )
    before = get_update_times()
    feed(
        job,
        "user_logs",
        make_log_record(userid=2, namer_level="3"),
        make_log_record(userid=3, namer_level="54"),
    )
    assert {
        key: updated_at > before[key] for key, updated_at in get_update_times().items()
    } == {1: False, 2: True}


def test_late_activity_removes_enrolment_from_watchlist(feed, namespace):
    feed(
        logs.follow_watchlist,
        "user_logs",
        *(make_log_record(num_week=w, s_all=0) for w in (6, 7, 9)),
    )
    assert collect_sorted_rows(logs.WATCHLIST.read(namespace)) == [(1, 1, None, 9, 3)]
    feed(logs.follow_watchlist, "user_logs", make_log_record(num_week=6, s_all=1))
    assert collect_sorted_rows(logs.WATCHLIST.read(namespace)) == []


def test_redelivered_event_is_counted_once(feed, crash, namespace):
    event_time = datetime(2025, 3, 9, 2, 30)
    first, second = records_from_tuples(
        "portal_events", (1, event_time, 1, 1, "submitted"), (2, event_time, 1, 1, None)
    )
    crash(lambda: feed(events.follow_events, "portal_events", first, first))
    feed(events.follow_events, "portal_events", first, second)
    week_start = datetime(2025, 3, 3).date()
    assert collect_sorted_rows(events.WEEKLY_COUNTS.read(namespace)) == [
        (1, 1, week_start, 2, 0, 0, 0, 1)
    ]


def test_late_edit_backdates_award(spark, feed, crash, namespace, tmp_path):
    tables = {
        "knowledge": [(1, "a"), (2, "b"), (3, "c")],
        "competencies": [(7, "x")],
        "competency_knowledge": [(7, 1), (7, 2), (7, 3)],
        "employees": [(employee_id, None, 1) for employee_id in range(100)],
    }
    queries = []
    graph_dir = write_tables(
        tmp_path,
        **{name: records_from_tuples(name, *rows) for name, rows in tables.items()},
    )

    def start_job(edits_df, target):
        queries.append(
            awards.start_awards_stream(
                edits_df, SkillGraph.open(spark, graph_dir), target
            )
        )
        return queries[-1]

    def add_knowledge(knowledge_id, month):
        edit = {
            "edit_kind": "add_knowledge",
            "employee_id": 5,
            "knowledge_id": knowledge_id,
        }
        feed(start_job, "skill_edits", edit | {"edited_at": datetime(2025, month, 1)})
        return collect_sorted_rows(awards.AWARDS.read(namespace))

    assert add_knowledge(1, month=2) == []
    crash(lambda: add_knowledge(2, month=4))
    assert add_knowledge(3, month=6) == [(5, 7, 2, datetime(2025, 6, 1))]
    assert add_knowledge(3, month=3) == [(5, 7, 2, datetime(2025, 4, 1))]
    (state_operator,) = queries[-1].recentProgress[0].stateOperators
    assert (
        queries[-1].recentProgress[0].numInputRows,
        state_operator.numRowsUpdated,
    ) == (1, 1)


def test_export_file_is_loaded_exactly_once_after_crash(spark, inbox, crash, namespace):
    def ingest_file(name, *lines):
        (inbox / name).write_text("\r\n".join(["courseid,userid", *lines]))
        exports.start_exports_stream(
            stream_lines(spark, str(inbox)), namespace
        ).awaitTermination()

    # Both files are synthetic, and one line is intentionally malformed.
    valid_line = export_line(make_log_record(s_all=5))
    crash(lambda: ingest_file("week 6.csv", valid_line, "", valid_line, "cut short"))
    ingest_file("week 7.csv", valid_line)
    totals = collect_sorted_rows(exports.file_totals(namespace))
    assert totals == [("week 6.csv", 2, 1, 10), ("week 7.csv", 1, 0, 5)]


@pytest.mark.parametrize(
    ("fold", "expected"),
    [
        (sinks.keep_latest_by_key(["k"]), [(0, 4), (1, 3)]),
        (sinks.combined(["k"], F.sum), [(0, 6), (1, 4)]),
    ],
)
def test_compaction_preserves_upsert_table_contents(
    spark, namespace, monkeypatch, fold, expected
):
    monkeypatch.setattr(sinks, "MAX_PIECES", 2)
    table = sinks.UpsertTable("t", fold)
    for batch_no in (0, 1, 2, 2, 3, 3, 4):
        table.upsert(
            namespace,
            create_small_df(spark, [(batch_no % 2, batch_no)], "k int, v long"),
            batch_no,
        )
        assert len(namespace.folders(table.stored_name)) <= 2
    assert collect_sorted_rows(table.read(namespace)) == expected


@pytest.mark.parametrize("count", [1, 2, 5])
def test_split_into_batches_includes_each_row_once(spark, count):
    df = create_small_df(
        spark, [(n,) for n in (None, -3, 0, 0, 1, 2**63 - 1)], "n bigint"
    )
    batches = split_into_batches(df, "n", count)
    assert len(batches) == count
    assert [row for batch_df in batches for row in batch_df.collect()] == df.collect()

"""Tests for what ingestion jobs load, reject and skip, using valid and malformed synthetic files."""

import logging
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from semestra.ingest import cleaning, corrections, events, exports
from semestra.sources.namespace import Namespace
from semestra.sources.schemas import LOG_EXPORT_SCHEMA
from semestra.sources.tables import read_table, shallow_copy
from semestra.sources.text_files import read_lines, stream_lines
from semestra.streaming.exports import start_exports_stream
from tests.awkward import export_line
from tests.support import (
    make_input_df,
    make_log_record,
    make_logs_df,
    collect_sorted_rows,
    count_rows_per_file,
    records_from_tuples,
)

HEADER = ",".join(LOG_EXPORT_SCHEMA.names)
VALID_LINE = export_line(
    make_log_record(s_all=5, s_all_avg="2,5", namer_level="4", depart=1)
)


def make_csv_lines_df(spark, **files):
    rows = [
        (name, *line)
        for name in files
        for line in enumerate([HEADER, *files[name]], start=1)
    ]
    return make_input_df(
        spark, "log_csv_lines", records_from_tuples("log_csv_lines", *rows)
    )


def test_integers_are_validated_by_range_regardless_of_length(spark):
    expected = {"2147483647": 2**31 - 1, " -2147483648 ": -(2**31), "0" * 40 + "7": 7}
    invalid_values = ["2147483648", "7.0", "", "\t7"]
    lines = [
        export_line(make_log_record(s_all=text, name_vatt=text))
        for text in [*expected, *invalid_values]
    ]
    loaded_df = exports.parse_lines(make_csv_lines_df(spark, a=lines)).filter(
        "status = 'loaded'"
    )
    assert dict(loaded_df.select("name_vatt", "s_all").collect()) == expected


ANY_CHARACTER = st.characters(codec="utf-8") | st.sampled_from('",\\\r\n\0\uffff')
FIELD = st.none() | st.text(ANY_CHARACTER) | st.text('a",\\ #\x85\u2028😀')


@settings(deadline=None, max_examples=4)
@given(st.lists(st.tuples(FIELD, FIELD), min_size=50, max_size=100))
def test_parsing_preserves_arbitrary_field_values(spark, pairs):
    expected = [(*pair, 7) for pair in [*pairs, ("a\uffffb", "\uffff")]]
    lines = [
        export_line(make_log_record(s_all_avg=a, date_vatt=b, depart=c))
        for a, b, c in expected
    ]
    lines.append(export_line(make_log_record(s_all_avg="\uffff", date_vatt="x" * 300)))
    parsed = (
        exports.parse_lines(make_csv_lines_df(spark, a=lines))
        .orderBy("line_no")
        .collect()[1:]
    )
    assert [row.status for row in parsed] == ["loaded"] * len(expected) + ["too_long"]
    assert [
        (row.s_all_avg, row.date_vatt, row.depart) for row in parsed[:-1]
    ] == expected


@pytest.mark.parametrize("first", range(3))
def test_file_is_ingested_once_across_all_loaders(
    spark, namespace, tmp_path, caplog, first
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "week.csv").write_text(f"{HEADER}\n{VALID_LINE}\n")
    loaders = [
        lambda: start_exports_stream(
            stream_lines(spark, str(inbox)), namespace
        ).awaitTermination(),
        lambda: exports.load_lines(read_lines(spark, str(inbox)), namespace),
        lambda: exports.load_files_atomically(read_lines(spark, str(inbox)), namespace),
    ]
    for load in loaders[first:] + loaders[:first]:
        load()
    assert namespace.read("user_logs").count() == 1
    assert sum("week.csv" in message for message in caplog.messages) == 2


def test_rerun_loads_only_new_lines(spark, namespace):
    exports.load_lines(make_csv_lines_df(spark, a=[VALID_LINE, "cut"]), namespace)
    exports.load_lines(
        make_csv_lines_df(
            spark, a=[VALID_LINE, "cut", VALID_LINE], b=["x" + VALID_LINE]
        ),
        namespace,
    )
    assert collect_sorted_rows(
        namespace.read("user_logs").select(*exports.LINE_KEY)
    ) == [("a", 2), ("a", 4)]
    assert collect_sorted_rows(namespace.read(exports.QUARANTINE)) == [
        ("a", 3, "cut", "malformed"),
        ("b", 2, "x" + VALID_LINE, "bad_integer"),
    ]


def test_accepted_file_loads_once_and_rejected_file_can_be_corrected(spark, namespace):
    exports.load_files_atomically(
        make_csv_lines_df(spark, a=[VALID_LINE], b=[VALID_LINE, "cut"], c=[""]),
        namespace,
    )
    assert collect_sorted_rows(namespace.read("user_logs").select("file_name")) == [
        ("a",)
    ]

    exports.load_files_atomically(
        make_csv_lines_df(spark, a=[VALID_LINE], b=[VALID_LINE, VALID_LINE]), namespace
    )
    assert collect_sorted_rows(exports.build_file_audit(namespace)) == [
        ("a", True, 1, 0, None, 1, 5),
        ("b", True, 2, 0, None, 2, 10),
        ("c", False, 1, 1, 2, 0, 0),
    ]


def test_cleaning_stores_rejected_values_logs_preview_and_is_idempotent(
    spark, awkward_dir, namespace, caplog
):
    shallow_copy(awkward_dir, "user_logs", namespace)
    with caplog.at_level(logging.INFO, "semestra"):
        cleaning.clean_table(namespace)
    assert sum("cleaned row" in message for message in caplog.messages) == 10

    first_run_rows = collect_sorted_rows(namespace.read("user_logs"))
    cleaning.clean_table(namespace)
    assert collect_sorted_rows(namespace.read("user_logs")) == first_run_rows
    rejected_df = cleaning.rejected_values(read_table(spark, awkward_dir, "user_logs"))
    assert (
        collect_sorted_rows(namespace.read(cleaning.REJECTED_VALUES_TABLE))
        == collect_sorted_rows(rejected_df)
        != []
    )


def test_cleaning_scans_logs_once_and_writes_invalid_rows_separately(
    spark, namespace, written
):
    records = [
        make_log_record(),
        make_log_record(userid=None),
        make_log_record(namer_level="?"),
        make_log_record(courseid=None),
    ]
    namespace.publish(replace={"user_logs": make_logs_df(spark, *records).coalesce(1)})
    input_files = namespace.read("user_logs").inputFiles()
    cleaning.clean_table(namespace)
    assert sum(df.inputFiles() == input_files for df in written) == 1
    assert sorted(count_rows_per_file(namespace.read("user_logs"))) == [1, 3]


@pytest.mark.parametrize("copies", [0, 2])
def test_cleaning_preserves_duplicates_with_null_keys_or_unparseable_values(
    spark, namespace, copies
):
    records = [
        make_log_record(
            userid=student, courseid=course, namer_level=level, s_all_avg=mean, depart=7
        )
        for student, course, level, mean in product(
            [1, None], [1, None], ["4", "", None], "2?"
        )
    ]
    logs_df = make_logs_df(spark, *records * copies)
    namespace.publish(replace={"user_logs": logs_df})
    cleaning.clean_table(namespace)
    assert collect_sorted_rows(namespace.read("user_logs")) == collect_sorted_rows(
        cleaning.cleaned(logs_df)
    )
    assert collect_sorted_rows(
        namespace.read(cleaning.REJECTED_VALUES_TABLE)
    ) == collect_sorted_rows(cleaning.rejected_values(logs_df))


def test_upsert_is_order_independent_and_idempotent(spark, awkward_dir):
    logs_df = read_table(spark, awkward_dir, "user_logs")
    early_df = logs_df.filter("month(loaded_at) < 4")
    late_df = logs_df.filter("month(loaded_at) >= 4")

    def upsert_and_collect(*batches):
        target = Namespace.scratch(spark, "portal")
        for batch_df in batches:
            corrections.upsert_log_batch(batch_df, target)
        return {name: collect_sorted_rows(df) for name, df in target.read_all().items()}

    single_batch_tables = upsert_and_collect(logs_df)
    assert upsert_and_collect(late_df, early_df, late_df) == single_batch_tables
    non_null_key_df = logs_df.dropna(subset=corrections.WEEK_KEY)
    assert (
        len(single_batch_tables[corrections.KEYLESS_ROWS])
        == logs_df.count() - non_null_key_df.count()
    )


def test_upsert_rewrites_only_affected_week_partitions(spark, namespace):
    records = [make_log_record(num_week=week, s_all=1) for week in (6, 7, 17)]
    corrections.upsert_log_batch(make_logs_df(spark, *records), namespace)
    original_dirs = set(namespace.folders("user_logs"))
    corrections.upsert_log_batch(
        make_logs_df(spark, make_log_record(num_week=7, s_all=2)), namespace
    )

    (replaced_dir,) = original_dirs - set(namespace.folders("user_logs"))
    assert replaced_dir.endswith("=7") and namespace.unused_folders() == [replaced_dir]
    current_df = namespace.read("user_logs").select("num_week", "s_all")
    assert dict(current_df.collect()) == {6: 1, 7: 2, 17: 1}


def test_upsert_task_count_scales_with_row_count(spark, namespace, tasks_are_tiny):
    records = [make_log_record(userid=n, s_all=1) for n in range(2000)]
    for batch in (records, [make_log_record(s_all=2)]):
        corrections.upsert_log_batch(make_logs_df(spark, *batch), namespace)
        assert max(count_rows_per_file(namespace.read("user_logs"))) <= 150
    current_df = namespace.read("user_logs").select("userid", "s_all")
    assert sorted(current_df.collect()) == [
        (n, 2 if n == 1 else 1) for n in range(2000)
    ]


def test_upsert_rejects_target_with_unmerged_logs(spark, namespace):
    logs_df = make_logs_df(spark, make_log_record(), make_log_record())
    namespace.publish(replace={"user_logs": logs_df})
    with pytest.raises(ValueError, match="not merged"):
        corrections.upsert_log_batch(logs_df, namespace)

    merged_namespace = Namespace.scratch(spark, "merged")
    corrections.upsert_log_batch(logs_df, merged_namespace)
    assert read_table(spark, merged_namespace.location, "user_logs").count() == 1


def test_later_null_overwrites_earlier_value(spark):
    earlier = make_log_record(s_all=9, kurs=1)
    later = make_log_record(loaded_at=datetime(2025, 4, 1))
    latest_df = corrections.latest_rows(make_logs_df(spark, earlier, later))
    assert collect_sorted_rows(latest_df.select("s_all", "kurs")) == [(None, None)]


def test_running_average_includes_inactive_weeks_and_spans_year_boundary(
    spark, namespace
):
    records = records_from_tuples(
        "portal_events",
        (1, datetime(2024, 12, 29, 23, 59), 1, 1, "course_viewed"),
        (2, datetime(2024, 12, 30), 1, 1, "quiz_viewed"),
        (3, datetime(2025, 1, 5), 1, 1, "module_viewed"),
        (4, datetime(2025, 1, 13), 1, 1, "submitted"),
        (5, datetime(2025, 1, 14), 1, 1, None),
        (6, None, 1, 1, "submitted"),
        (7, datetime(2025, 1, 14), None, 1, "submitted"),
    )
    weekly_df = events.rebuild_weekly_logs(
        make_input_df(spark, "portal_events", records), namespace
    )
    assert [row[3:] for row in weekly_df.orderBy("week_start").collect()] == [
        (52, 1, 1, 0, 0, 0, 1.0),
        (1, 2, 0, 1, 1, 0, 1.5),
        (3, 2, 0, 0, 0, 1, 1.25),
    ]

"""Jobs exposed as CLI commands. Each function's parameters become its command's options.

``data`` is a directory of input tables, ``files`` is a directory of CSV files, and ``target`` is
the output namespace.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from semestra.functions.weeks import SPRING_2025, Term
from semestra.ingest import cleaning, corrections, database, events, exports
from semestra.marts import cycle, performance, student
from semestra.models import forecast, outcomes, recommendations, study_patterns
from semestra.operators.sizing import limit_scan_partition_bytes
from semestra.quality import profiling
from semestra.reports import bulletin, estimates
from semestra.skills import closure, edits, ontology, review, store
from semestra.skills.graph import SkillGraph
from semestra.sources.jdbc import Database
from semestra.sources.namespace import Namespace
from semestra.sources.tables import (
    read_table,
    read_tables,
    show,
    read_all_tables,
    stream_table,
)
from semestra.sources.text_files import read_lines, stream_lines
from semestra.streaming import logs as log_streams
from semestra.streaming.awards import AWARDS, start_awards_stream
from semestra.streaming.events import WEEKLY_COUNTS, follow_events
from semestra.streaming.exports import start_exports_stream
from semestra.streaming.sinks import await_all

LIVE_TABLES = (
    log_streams.STUDENT_MART,
    log_streams.METRICS,
    log_streams.DEPARTMENT_WEEKS,
    log_streams.WATCHLIST,
    WEEKLY_COUNTS,
    AWARDS,
)


def import_portal(
    files: str, target: Namespace, logs_file: str = database.LOGS_FILE
) -> None:
    """Create the log and department tables from the log file and departments.csv."""
    database.import_portal(files, target, logs_file)
    show(database.import_check(target.read("user_logs"), target.read("departments")))


def copy_portal(target: Namespace, schema: str | None = None) -> None:
    """Copy the log and department tables from the database configured by the DB_* env vars."""
    database.copy_portal(Database.from_environment(target.spark), target, schema)
    show(database.import_check(target.read("user_logs"), target.read("departments")))


def load_lines(files: str, target: Namespace) -> None:
    """Load weekly export files and quarantine invalid lines."""
    exports.load_lines(read_lines(target.spark, files), target)
    show(exports.read_line_statuses(target).groupBy("status").count())


def load_files(files: str, target: Namespace) -> None:
    """Load each weekly export file atomically, rejecting files with any invalid line."""
    exports.load_files_atomically(read_lines(target.spark, files), target)
    show(target.read(exports.VERDICTS).orderBy("accepted", "file_name"))


def clean_logs(target: Namespace) -> None:
    """Overwrite the stored log table with its cleaned version."""
    cleaning.clean_table(target)


def merge_logs(data: str, target: Namespace) -> None:
    """Upsert a batch of log rows into the current log table."""
    corrections.upsert_log_batch(read_table(target.spark, data, "user_logs"), target)


def aggregate_events(data: str, target: Namespace) -> None:
    """Rebuild the weekly log table from raw portal events."""
    events.rebuild_weekly_logs(read_table(target.spark, data, "portal_events"), target)


def report(data: str, target: Namespace) -> None:
    """Run all standard portal reports and store the result tables."""
    bulletin.publish_report(
        *read_tables(target.spark, data, "user_logs", "departments"), target
    )
    show(bulletin.read_report_summary(target))


def sketch_students(data: str, target: Namespace) -> None:
    """Update the stored sketches of active students with a batch of log rows."""
    estimates.store_student_sketches(
        read_table(target.spark, data, "user_logs"), target
    )
    show(
        estimates.estimate_distinct_students(target)
        .filter("depart IS NULL")
        .orderBy("num_week")
    )


def rebuild_performance_mart(data: str, target: Namespace) -> None:
    """Rebuild the performance mart from scratch."""
    performance.rebuild(
        *read_tables(target.spark, data, "user_logs", "departments"), target
    )
    show(performance.category_totals(target.read(performance.TABLE)))


def refresh_performance_mart(data: str, target: Namespace) -> None:
    """Add new enrolments to the performance mart and recompute its measures."""
    performance.refresh(
        *read_tables(target.spark, data, "user_logs", "departments"), target
    )
    show(performance.category_totals(target.read(performance.TABLE)))


def check_performance_mart(data: str, target: Namespace) -> None:
    """Find and store performance mart rows with a stale grade or department."""
    logs = read_table(target.spark, data, "user_logs")
    stale_df = performance.stale_rows(target.read(performance.TABLE), logs)
    target.publish(replace={performance.STALE: stale_df})
    print(
        f"{target.read(performance.STALE).count()} rows would be corrected by a rebuild"
    )


def upsert_student_mart(data: str, target: Namespace) -> None:
    """Upsert the student mart from all log rows."""
    print(student.upsert_mart(read_table(target.spark, data, "user_logs"), target))


def nightly_student_mart(data: str, target: Namespace, due_at: datetime) -> None:
    """Upsert the student mart from the rows that arrived before a scheduled time; retry once."""
    student.run_nightly(read_table(target.spark, data, "user_logs"), target, due_at)


def deliver_student_mart(spark: SparkSession, data: str) -> None:
    """Upsert the student mart into the database configured by the DB_* env vars."""
    student.deliver(
        read_table(spark, data, "user_logs"), Database.from_environment(spark)
    )


def deliver_performance_mart(spark: SparkSession, data: str) -> None:
    """Refresh the performance mart in the database configured by the DB_* env vars."""
    logs, departments = read_tables(spark, data, "user_logs", "departments")
    performance.deliver(logs, departments, Database.from_environment(spark))


def weekly_cycle(files: str, target: Namespace) -> None:
    """Load weekly exports into the cleaned log table and update both marts in its namespace."""
    cycle.run_weekly_cycle(target, read_lines(target.spark, files))
    show(performance.category_totals(target.read(performance.TABLE)))


def import_skills(files: str, target: Namespace) -> None:
    """Import the six skill CSV files and store them as a graph."""
    store.import_files(files, target)
    show(store.read_graph_rows(target).groupBy("kind").count())


def apply_edits(data: str, target: Namespace) -> None:
    """Merge skill edits into the stored graph."""
    edits.apply_edits(read_table(target.spark, data, "skill_edits"), target)
    show(edits.read_edit_outcomes(target).groupBy("outcome").count())


def derive_skills(
    data: str, target: Namespace, pending_edits: str | None = None
) -> None:
    """Derive and store every employee's competencies and eligible positions."""
    graph = SkillGraph.open(target.spark, data)
    if pending_edits:
        graph = graph.edited(read_table(target.spark, pending_edits, "skill_edits"))
    closure.store_closure(graph, target)
    show(closure.read_derived_links(target).groupBy("relation").count())


def review_skills(files: str, pending_edits: str, target: Namespace) -> None:
    """Load the six skill files, apply the edits, derive all links and store every report."""
    review.run_review(
        files, read_table(target.spark, pending_edits, "skill_edits"), target
    )
    show(review.summary(target))


def export_ontology(
    data: str, target: Namespace, base: str = ontology.BASE_IRI
) -> None:
    """Export the skill graph and its derived links as N-Triples and print the output location."""
    ontology.export(SkillGraph.open(target.spark, data), target, base)
    print(*target.read(ontology.MANIFEST_TABLE).first(), sep="\n")


def train_student_models(
    data: str, target: Namespace, term: Term = SPRING_2025
) -> None:
    """Train the models on the logs and store them with their predictions and holdout metrics."""
    logs = read_table(target.spark, data, "user_logs")
    examples = outcomes.build_midterm_examples(logs, term)
    target.publish(
        replace={
            "failure_risks": outcomes.failure_risk(examples, target),
            "predicted_grades": outcomes.predicted_grades(examples, target),
            "enrolment_patterns": study_patterns.study_patterns(
                logs, target, term=term
            ),
            "course_forecasts": forecast.course_forecast(logs, target, term),
        }
    )


def warn_early(data: str, target: Namespace, term: Term = SPRING_2025) -> None:
    """Use the stored models to score enrolments that have no final grade yet."""
    examples = outcomes.build_midterm_examples(
        read_table(target.spark, data, "user_logs"), term
    )
    target.publish(
        replace={"early_warnings": outcomes.early_warnings(examples, target)}
    )
    show(target.read("early_warnings").orderBy("risk", ascending=False))


def recommend_knowledge(data: str, target: Namespace) -> None:
    """Train the recommender and store it with its recommendations of new knowledge items."""
    suggestions = recommendations.recommend(SkillGraph.open(target.spark, data), target)
    target.publish(replace={"suggested_knowledge": suggestions})


def stream_exports(inbox: str, target: Namespace, every: str | None = None) -> None:
    """Ingest export files as they arrive in a landing directory."""
    start_exports_stream(
        stream_lines(target.spark, inbox), target, every
    ).awaitTermination()


def stream_events(inbox: str, target: Namespace, every: str | None = None) -> None:
    """Stream portal events from a Parquet landing directory and update the weekly counts."""
    event_stream = stream_table(target.spark, inbox, "portal_events")
    with limit_scan_partition_bytes(target.spark):
        follow_events(event_stream, target, every).awaitTermination()


def stream_awards(
    inbox: str, data: str, target: Namespace, every: str | None = None
) -> None:
    """Stream skill edits from a Parquet landing directory and award competencies."""
    edit_stream = stream_table(target.spark, inbox, "skill_edits")
    start_awards_stream(
        edit_stream, SkillGraph.open(target.spark, data), target, every
    ).awaitTermination()


def stream_logs(
    inbox: str, data: str, target: Namespace, every: str | None = None
) -> None:
    """Stream log rows from a Parquet landing directory and update the live tables."""
    logs = stream_table(target.spark, inbox, "user_logs")
    departments = read_table(target.spark, data, "departments")
    with limit_scan_partition_bytes(target.spark):
        await_all(
            log_streams.follow_student_mart(logs, target, every),
            log_streams.follow_metrics(logs, target, every),
            log_streams.start_department_weeks_stream(logs, departments, target, every),
            log_streams.follow_watchlist(logs, target, every),
            log_streams.follow_unique_records(logs, target, every),
        )


def sql(spark: SparkSession, data: str, statement: str) -> None:
    """Run a Spark SQL statement against the tables in a directory, including live tables."""
    for name, df in _read_all_tables(spark, data).items():
        df.createOrReplaceTempView(name)
    show(spark.sql(statement))


def describe(spark: SparkSession, data: str) -> None:
    """Show the Spark version and the schema, row and null counts of each table in a directory."""
    print(f"Spark {spark.version}")
    tables = _read_all_tables(spark, data)
    column_count = sum(len(df.columns) for df in tables.values())
    show(profiling.describe_tables(spark, tables), column_count)


def compact(target: Namespace, table: str) -> None:
    """Compact a table built from many appends into one directory of well-sized files."""
    if target.is_partitioned(table):
        raise ValueError(
            f"{table} has one folder per partition, and needs no compacting"
        )
    target.publish(replace={table: target.read(table).hint("rebalance")})


def unused_folders(target: Namespace) -> None:
    """List the directories of old table versions that a retention job can expire."""
    for folder in target.unused_folders():
        print(folder)


def _read_all_tables(spark: SparkSession, data: str) -> dict[str, DataFrame]:
    namespace = Namespace(spark, data)
    live_tables = [table for table in LIVE_TABLES if namespace.has(table.stored_name)]
    return read_all_tables(spark, data) | {
        table.name: table.read(namespace) for table in live_tables
    }

"""Ingestion jobs that read input tables from a directory and write to a new scratch namespace."""

from pyspark.sql import DataFrame, SparkSession

from semestra.functions.weeks import SPRING_2025
from semestra.ingest import cleaning, corrections, exports
from semestra.sources.namespace import Namespace
from semestra.sources.scratch import new_scratch_path
from semestra.sources.tables import loaded_before, read_table, read_tables, shallow_copy


def load_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged export lines and return each line with its load status."""
    portal = Namespace.scratch(spark, "portal")
    exports.load_lines(read_table(spark, data_dir, "log_csv_lines"), portal)
    return exports.read_line_statuses(portal)


def load_log_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the export files with no invalid lines and return one audit row per file."""
    portal = Namespace.scratch(spark, "portal")
    exports.load_files_atomically(read_table(spark, data_dir, "log_csv_lines"), portal)
    return exports.build_file_audit(portal)


def clean_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a working copy of the log table and return it."""
    portal = Namespace.scratch(spark, "portal")
    shallow_copy(data_dir, "user_logs", portal)
    cleaning.clean_table(portal)
    return portal.read("user_logs")


def rejected_log_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that cleaning would reject, with the keys of their source rows."""
    return cleaning.rejected_values(read_table(spark, data_dir, "user_logs"))


def log_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logs in two batches, split on 1 May, and return the latest row per week key."""
    logs_df = read_table(spark, data_dir, "user_logs")
    portal = Namespace.scratch(spark, "portal")
    is_before_cutoff = loaded_before(SPRING_2025.nightly_run(month=5, day=1))
    for batch_df in (
        logs_df.filter(is_before_cutoff),
        logs_df.filter(~is_before_cutoff),
    ):
        corrections.upsert_log_batch(batch_df, portal)
    current_df = portal.read(corrections.CURRENT_LOGS)
    return current_df.select(*corrections.WEEK_KEY, "s_all", "namer_level", "loaded_at")

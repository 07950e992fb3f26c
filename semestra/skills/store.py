"""Load the six skill CSV files into one table per node type and link type."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from semestra.operators.upsert import filter_new_keys
from semestra.session import run_concurrently
from semestra.skills import model
from semestra.skills.graph import SkillGraph
from semestra.skills.model import LinkKind, NodeKind
from semestra.sources.csv_files import read_csv, write_csv
from semestra.sources.namespace import Namespace
from semestra.sources.schemas import TABLE_SCHEMAS
from semestra.sources.scratch import materialise

QUARANTINE_TABLE = "quarantined_requirements"

# CSV file name for each input table.
CSV_FILE_NAMES = {
    "employees": "employees.csv",
    "knowledge": "knowledge.csv",
    "competencies": "competencies.csv",
    "competency_knowledge": "competency_knowledge.csv",
    "job_positions": "positions.csv",
    "position_competency": "position_competency.csv",
}

log = logging.getLogger(__name__)


def export_files(graph: SkillGraph, folder: str) -> None:
    """Export the graph's input tables, including invalid rows, as CSV for ``import_files``."""
    tables = {
        f"{folder}/{file_name}": graph.read(table)
        for table, file_name in CSV_FILE_NAMES.items()
    }
    spark = graph.read(model.EMPLOYEE.table).sparkSession
    run_concurrently(spark, lambda path: write_csv(tables[path], path), tables)


def read_file(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table from CSV, matching header names case-sensitively; see ``read_csv``."""
    return read_csv(spark, f"{folder}/{CSV_FILE_NAMES[table]}", TABLE_SCHEMAS[table])


def import_files(folder: str, target: Namespace) -> None:
    """Load the graph from the CSV files in ``folder`` and publish it to ``target``.

    Requirements with a null or unknown id are logged as errors and quarantined. Employee links to
    unknown knowledge ids are skipped.
    """
    tables = run_concurrently(
        target.spark, partial(read_file, target.spark, folder), CSV_FILE_NAMES
    )
    graph = SkillGraph(tables.__getitem__)
    invalid_dfs = [
        _link_rows(
            link,
            filter_new_keys(
                graph.requirements(link), graph.read(link.table), link.ends
            ),
        )
        for link in model.REQUIREMENTS
    ]
    target.publish(
        replace={
            **get_graph_tables(graph),
            QUARANTINE_TABLE: reduce(DataFrame.union, invalid_dfs),
        }
    )
    if error_count := target.read(QUARANTINE_TABLE).count():
        log.error(
            "%d requirement rows have a null or unknown id; see %s",
            error_count,
            QUARANTINE_TABLE,
        )


def get_graph_tables(
    graph: SkillGraph, requirements: tuple[LinkKind, ...] = model.REQUIREMENTS
) -> dict[str, DataFrame]:
    """Return the graph's node and link tables, keyed by table name."""
    employees_df = materialise(graph.people())
    employee_knowledge_df = employees_df.select(
        "employee_id", explode("knowledge_ids").alias("knowledge_id")
    )
    return {
        **{node.table: graph.read(node.table) for node in model.CATALOGUES},
        **{link.table: graph.requirements(link).distinct() for link in requirements},
        model.EMPLOYEE.table: employees_df.select("employee_id", "full_name"),
        model.HAS_KNOWLEDGE.table: employee_knowledge_df,
    }


def read_graph_rows(namespace: Namespace) -> DataFrame:
    """Union all stored nodes (with a ``name``) and non-derived links (with an ``object_id``)."""
    tables = namespace.read_all()
    nodes = [
        _node_rows(node, tables[node.table])
        for node in (*model.CATALOGUES, model.EMPLOYEE)
    ]
    links = [
        _link_rows(link, tables[link.table])
        for link in (*model.REQUIREMENTS, model.HAS_KNOWLEDGE)
    ]
    return reduce(DataFrame.union, links).unionByName(
        reduce(DataFrame.union, nodes), allowMissingColumns=True
    )


def find_reference_violations(graph: SkillGraph) -> DataFrame:
    """Return null and orphaned foreign keys in the input tables, per column, with row counts.

    Severity is ``error`` for requirement tables and ``skipped`` for all others.
    """

    def check_foreign_key(table: str, node: NodeKind, severity: str) -> DataFrame:
        id_counts_df = (
            graph.read(table).groupBy(node.id).agg(count("*").alias("row_count"))
        )
        valid_ids_df = graph.read(node.table).select(node.id).distinct()
        return filter_new_keys(valid_ids_df, id_counts_df, [node.id]).select(
            lit(table).alias("table_name"),
            lit(node.id).alias("column_name"),
            col(node.id).alias("bad_id"),
            "row_count",
            lit(severity).alias("severity"),
        )

    violation_dfs = [
        check_foreign_key(model.EMPLOYEE.table, model.KNOWLEDGE, "skipped")
    ]
    for link in (*model.REQUIREMENTS, model.ASSIGNED_TO):
        severity = "error" if link in model.REQUIREMENTS else "skipped"
        violation_dfs += [
            check_foreign_key(link.table, endpoint, severity)
            for endpoint in (link.subject, link.object)
        ]
    return reduce(DataFrame.union, violation_dfs)


def _node_rows(node: NodeKind, df: DataFrame) -> DataFrame:
    return df.select(lit(node.kind), node.id, node.name).toDF(
        "kind", "subject_id", "name"
    )


def _link_rows(link: LinkKind, df: DataFrame) -> DataFrame:
    return df.select(lit(link.kind), *link.ends).toDF("kind", "subject_id", "object_id")

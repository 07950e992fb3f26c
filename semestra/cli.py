"""Command-line interface: one subcommand per job, plus ``query`` to run any query by name.

Job exceptions propagate, so the process exits with a non-zero status that a scheduler can detect.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import SparkSession

from semestra import commands
from semestra.functions.weeks import Term
from semestra.ingest import queries as ingest
from semestra.marts import queries as marts
from semestra.models import queries as models
from semestra.quality import queries as quality
from semestra.reports import queries as reports
from semestra.session import build_session
from semestra.skills import queries as skills
from semestra.sources.namespace import Namespace
from semestra.sources.scratch import cleanup_scratch
from semestra.sources.tables import show
from semestra.streaming import queries as streaming


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = _get_public_functions(
    ingest, quality, reports, marts, skills, streaming, models
)

OPTIONS = {
    "data": {
        "help": "folder of input tables: NAME.parquet, or a namespace that a job wrote"
    },
    "files": {"help": "folder of CSV files"},
    "logs_file": {"help": "name of the log file in that folder (default: %(default)s)"},
    "table": {"help": "name of a table in the namespace"},
    "term": {
        "help": "year with first, middle and last week, as 2025:6:17:29",
        "type": Term.parse,
    },
    "inbox": {"help": "folder in which new files land"},
    "target": {"help": "folder of the namespace to write to"},
    "due_at": {
        "help": "scheduled time, as 2025-05-01T02:00",
        "type": datetime.fromisoformat,
    },
    "every": {
        "help": "keep running, with a batch every '5 minutes' say; else catch up and stop"
    },
    "pending_edits": {"help": "folder whose skill_edits are applied before the rules"},
    "base": {"help": "namespace of the ontology's names (default: %(default)s)"},
    "schema": {"help": "database schema that holds the tables"},
    "statement": {"help": "the SQL text"},
    "name": {"help": "one of the queries below", "choices": QUERIES, "metavar": "NAME"},
    "out": {
        "help": "new folder for the whole result as Parquet; else the first rows are shown"
    },
}


def query(spark: SparkSession, name: str, data: str, out: str | None = None) -> None:
    """Run a query by name."""
    result = QUERIES[name](spark, data)
    if out:
        result.write.parquet(out)
    else:
        show(result)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="semestra", description="Learning analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in {"query": query, **_get_public_functions(commands)}.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=doc, description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)

    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(func).splitlines()[0]}"
        for name, func in QUERIES.items()
    )
    return parser


def run(options: argparse.Namespace, spark: SparkSession) -> None:
    """Run a parsed command in the given Spark session."""
    kwargs = dict(vars(options))
    job = kwargs.pop("job")
    if "target" in kwargs:
        kwargs["target"] = Namespace(spark, kwargs["target"], kwargs.pop("catalog"))
    else:
        kwargs["spark"] = spark
    job(**kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command and clean up its scratch directories."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("semestra").setLevel(logging.INFO)
    spark = build_session(f"semestra {options.job.__name__}")
    try:
        run(options, spark)
    finally:
        cleanup_scratch(spark)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "spark":
        return
    flag = f"--{parameter.name.replace('_', '-')}"
    required = parameter.default is parameter.empty
    default = None if required else parameter.default
    parser.add_argument(
        flag, required=required, default=default, **OPTIONS[parameter.name]
    )
    if parameter.name == "target":
        parser.add_argument("--catalog", help="catalog namespace to show its tables in")

"""Parquet tables with atomic commits, using the write-audit-publish pattern.

Spark's ``overwrite`` truncates a table before writing, so a failed job would leave it empty.
Instead, every write goes to a new folder, and a versioned JSON manifest in ``_published`` lists the
current folders. Readers use the latest manifest. Files are never modified or deleted.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from semestra.session import settings, run_concurrently
from semestra.sources import files
from semestra.sources.scratch import new_scratch_path

Tables = Mapping[str, DataFrame]
Audit = Callable[[Tables], None]

# Serialise commits, since streams in the same application may share a namespace.
_PUBLISH_LOCK = Lock()

_PARTITION_PREFIX = "/partition="

# Allowing more writers than needed lets a task write two partition folders without sorting.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job published a table after this job started working on it."""


@dataclass(frozen=True)
class _Table:
    """A table's DDL schema and data folders, which are relative to the namespace unless external."""

    schema: str
    folders: list[str]

    def extended(self, other: "_Table") -> "_Table":
        if other.schema != self.schema:
            raise ValueError(
                f"cannot append ({other.schema}) to a table of ({self.schema})"
            )
        return _Table(self.schema, self.folders + other.folders)

    def overlaid(self, other: "_Table") -> "_Table":
        """Return this table with the partitions of ``other`` added, overwriting any that match."""
        if not all(_PARTITION_PREFIX in folder for folder in self.folders):
            raise ValueError(
                "cannot replace partitions of a table that is not partitioned"
            )
        new_partitions = {
            folder.rpartition(_PARTITION_PREFIX)[2] for folder in other.folders
        }
        retained_folders = [
            folder
            for folder in self.folders
            if folder.rpartition(_PARTITION_PREFIX)[2] not in new_partitions
        ]
        return _Table(self.schema, retained_folders).extended(other)


@dataclass(frozen=True)
class StagedTable:
    """A written but unpublished table, and the subset of its rows with a non-null note."""

    table: _Table
    noted: DataFrame


@dataclass(frozen=True)
class _Manifest:
    """A snapshot of the published tables and each stream's last committed batch id."""

    version: int = 0
    tables: dict[str, _Table] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


class Namespace:
    """A folder of tables, also exposed to SQL as ``catalog_name.table`` if ``catalog_name`` is set.

    Writes use optimistic concurrency. Each is based on the first manifest this instance read after
    its previous write, and is rejected if another job has since published any of its target tables.
    """

    def __init__(
        self, spark: SparkSession, location: str, catalog_name: str | None = None
    ):
        self.spark = spark
        self.location = files.qualified(spark, location)
        self.catalog_name = catalog_name
        self._first_seen: _Manifest | None = None

    @classmethod
    def scratch(
        cls, spark: SparkSession, purpose: str, in_catalog: bool = False
    ) -> "Namespace":
        """Create an empty namespace in the shared scratch folder."""
        catalog_name = f"{purpose}_{uuid4().hex}" if in_catalog else None
        return cls(spark, new_scratch_path(spark, purpose), catalog_name)

    def within(self, spark: SparkSession) -> "Namespace":
        """Return this namespace bound to another session, such as a micro-batch session."""
        return Namespace(spark, self.location, self.catalog_name)

    def has(self, name: str) -> bool:
        """Return whether the named table has been published."""
        return name in self._listing().tables

    def read(self, name: str, if_absent: StructType | str | None = None) -> DataFrame:
        """Read a table's latest version. A missing table reads as empty if a schema is given."""
        if table := self._listing().tables.get(name):
            return self._open(table)
        if if_absent is None:
            raise LookupError(f"no table {name} in {self.location}")
        return self.spark.read.schema(if_absent).parquet().limit(0)

    def read_all(self) -> dict[str, DataFrame]:
        """Read all tables from one consistent snapshot."""
        return {
            name: self._open(table) for name, table in self._listing().tables.items()
        }

    def schema(self, name: str) -> StructType | None:
        """Return a table's schema without listing its files, or None if it does not exist."""
        table = self._listing().tables.get(name)
        return StructType.fromDDL(table.schema) if table else None

    def is_partitioned(self, name: str) -> bool:
        """Return whether a table was published with ``partition_by``."""
        return self.has(name) and all(
            _PARTITION_PREFIX in folder for folder in self.folders(name)
        )

    def folders(self, name: str) -> list[str]:
        """Return a table's current data folders, or an empty list if it does not exist."""
        table = self._listing().tables.get(name)
        return self._paths(table) if table else []

    def unused_folders(self) -> list[str]:
        """List folders from old versions and failed runs. They can be expired while no job runs."""
        return [
            unused
            for name, table in self._listing().tables.items()
            for folder in files.glob_paths(self.spark, f"{self.location}/{name}/*")
            for unused in self._unused_within(folder, self._paths(table))
        ]

    def stage(self, name: str, df: DataFrame, note: str) -> StagedTable:
        """Write a table before ``publish`` so that another can be derived from some of its rows.

        Rows where the ``note`` column is non-null go to a separate partition and are read back
        without scanning the rest. That column stays in the files but is not in the table schema.
        """
        path = f"{self.location}/{name}/{uuid4().hex}"
        flagged_df = df.withColumn("noted", df[note].isNotNull())
        with settings(self.spark, _CONCURRENT_WRITERS_CONF):
            flagged_df.write.parquet(path, partitionBy="noted")
        partition_paths = files.glob_paths(self.spark, f"{path}/noted=*")
        if not partition_paths:
            # An empty partitioned write produces no data files, but a catalog view needs one.
            df.limit(0).write.parquet(path, mode="append")
        folders = [
            folder.removeprefix(f"{self.location}/")
            for folder in partition_paths or [path]
        ]
        flagged_folders = [
            folder for folder in folders if folder.endswith("/noted=true")
        ]
        return StagedTable(
            _Table(df.drop(note).schema.toNullable().toDDL(), folders),
            self._open(_Table(df.schema.toNullable().toDDL(), flagged_folders)),
        )

    def publish(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        audits: Sequence[Audit] = (),
        batch: tuple[str, int] | None = None,
        partition_by: str | None = None,
        staged: Mapping[str, StagedTable] | None = None,
    ) -> None:
        """Atomically replace some tables and append to others, creating any that do not exist.

        Audits run on the written tables before they become visible and abort the commit by raising.
        ``batch`` is a (stream name, batch id) pair; an already published batch is skipped. With
        ``partition_by``, the ``replace`` tables use dynamic partition overwrite on that column:
        partitions absent from the new data are retained. ``staged`` tables are also replaced.
        """
        changes = {**(replace or {}), **(append or {})}
        base_manifest = self._take_basis()
        batches = dict([batch] if batch else [])
        if any(
            batch_id <= base_manifest.batches.get(stream, -1)
            for stream, batch_id in batches.items()
        ):
            # Force evaluation: a stateful stream commits its state only when the batch is computed.
            for df in changes.values():
                df.write.format("noop").mode("append").save()
            return

        partition_columns = dict.fromkeys(replace, partition_by) if partition_by else {}
        written = run_concurrently(
            self.spark,
            lambda name: self._write(name, changes[name], partition_columns.get(name)),
            changes,
        )
        written |= {
            name: staged_table.table for name, staged_table in (staged or {}).items()
        }
        for name in partition_columns.keys() & base_manifest.tables.keys():
            written[name] = base_manifest.tables[name].overlaid(written[name])
        for name in (append or {}).keys() & base_manifest.tables.keys():
            written[name] = base_manifest.tables[name].extended(written[name])
        for audit in audits:
            audit({name: self._open(table) for name, table in written.items()})
        self._commit(base_manifest, written, batches)

    def adopt(self, name: str, schema: StructType, folders: Sequence[str]) -> None:
        """Publish external Parquet data as a table without copying or modifying it."""
        paths = [files.qualified(self.spark, folder) for folder in folders]
        self._commit(
            self._take_basis(), {name: _Table(schema.toNullable().toDDL(), paths)}, {}
        )

    def register(self, *names: str) -> None:
        """Register views for the named tables (default: all), creating the namespace if needed."""
        namespace = _quote_identifier(self.catalog_name)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION :path",
            {"path": self.location},
        )
        tables = self._read_listing().tables
        for name in names or tables:
            columns = ", ".join(
                map(_quote_identifier, StructType.fromDDL(tables[name].schema).names)
            )
            paths = map(_quote_identifier, self._paths(tables[name]))
            selects = (f"SELECT {columns} FROM parquet.{path}" for path in paths)
            empty_query = (
                f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{tables[name].schema}>>))"
            )
            view = f"{namespace}.{_quote_identifier(name)}"
            query = " UNION ALL ".join(selects) or empty_query
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> _Table:
        folder = f"{name}/{uuid4().hex}"
        schema = df.schema.toNullable().toDDL()
        path = f"{self.location}/{folder}"
        if partition_by is None:
            df.write.parquet(path)
            return _Table(schema, [folder])
        output_df = df.withColumn("partition", df[partition_by])
        output_df.write.parquet(path, partitionBy="partition")
        partition_paths = files.glob_paths(self.spark, f"{path}{_PARTITION_PREFIX}*")
        return _Table(
            schema,
            [
                partition.removeprefix(f"{self.location}/")
                for partition in partition_paths
            ],
        )

    def _unused_within(self, folder: str, active_paths: list[str]) -> list[str]:
        paths = files.glob_paths(self.spark, f"{folder}/*=*") or [folder]
        return [path for path in paths if path not in active_paths]

    def _paths(self, table: _Table) -> list[str]:
        return [
            path if ":/" in path else f"{self.location}/{path}"
            for path in table.folders
        ]

    def _open(self, table: _Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(*self._paths(table))

    def _listing(self) -> _Manifest:
        manifest = self._read_listing()
        self._first_seen = self._first_seen or manifest
        return manifest

    def _take_basis(self) -> _Manifest:
        base_manifest, self._first_seen = self._first_seen or self._read_listing(), None
        return base_manifest

    def _read_listing(self) -> _Manifest:
        text = files.read_last_file(self.spark, f"{self.location}/_published/*.json")
        if text is None:
            return _Manifest()
        payload = json.loads(text)
        tables = {name: _Table(**table) for name, table in payload["tables"].items()}
        return _Manifest(payload["version"], tables, payload["batches"])

    def _commit(
        self, base_manifest: _Manifest, written: dict[str, _Table], batches: dict
    ) -> None:
        with _PUBLISH_LOCK:
            current = self._read_listing()
            for name in written:
                if current.tables.get(name) != base_manifest.tables.get(name):
                    raise ConcurrentWriteError(
                        f"{name} changed in {self.location} during this run"
                    )
            manifest = _Manifest(
                current.version + 1, current.tables | written, current.batches | batches
            )
            path = f"{self.location}/_published/{manifest.version:012d}.json"
            files.create_file_atomically(self.spark, path, json.dumps(asdict(manifest)))
        log.info(
            "published %s as version %d of %s",
            list(written),
            manifest.version,
            self.location,
        )
        if self.catalog_name:
            self.register(*written)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"

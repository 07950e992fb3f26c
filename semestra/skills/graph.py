"""A cleaned view of the skill tables, from which all skill reports are derived.

Only the employee data grows large. It is aggregated to one row per employee with a set of
knowledge ids, bounded by the catalogue size. Requirements are then matched against those rows.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    collect_set,
    explode_outer,
    first,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from semestra.operators.division import with_matched_rules
from semestra.operators.sizing import (
    broadcast_if_small,
    materialise_unless_small,
    repartition_for_fanout,
)
from semestra.skills import model
from semestra.skills.model import LinkKind, NodeKind
from semestra.sources.namespace import Namespace
from semestra.sources.tables import read_table


class SkillGraph:
    """A graph over the tables that ``read`` loads by name, with any pending ``edits`` applied.

    Links have set semantics, and links with a null or unknown endpoint are ignored. Tables are
    read lazily, only when a query needs them.
    """

    def __init__(
        self, read: Callable[[str], DataFrame], edits: DataFrame | None = None
    ):
        self.read = read
        self._edits = edits

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "SkillGraph":
        """Open a graph from a directory of input tables or the namespace it was stored in."""
        namespace = Namespace(spark, data_dir)

        def read(name: str) -> DataFrame:
            table = read_table(spark, data_dir, name)
            if name == model.EMPLOYEE.table and namespace.has(
                model.HAS_KNOWLEDGE.table
            ):
                links = namespace.read(model.HAS_KNOWLEDGE.table)
                return table.unionByName(links, allowMissingColumns=True)
            return table

        return cls(read)

    def edited(self, edits: DataFrame) -> "SkillGraph":
        """Return a view of the graph with the edits applied. Edit order does not matter."""
        return SkillGraph(self.read, edits)

    def people(self) -> DataFrame:
        """Return one row per employee with the maximum ``full_name`` and sorted ``knowledge_ids``."""
        employees = self.read(model.EMPLOYEE.table).withColumn("is_listed", lit(True))
        if self._edits is not None:
            new_employees = self._added(model.ADD_EMPLOYEE, "employee_id", "full_name")
            new_knowledge = self._added(model.ADD_KNOWLEDGE, *model.HAS_KNOWLEDGE.ends)
            for new_rows in (
                new_employees.withColumn("is_listed", lit(True)),
                new_knowledge,
            ):
                employees = employees.unionByName(new_rows, allowMissingColumns=True)

        catalogue_ids = self.read(model.KNOWLEDGE.table).selectExpr(
            "knowledge_id AS item"
        )
        return (
            employees.filter(col("employee_id").isNotNull())
            .join(
                broadcast_if_small(catalogue_ids),
                col("knowledge_id") == col("item"),
                "left",
            )
            .groupBy("employee_id")
            .agg(
                F.max("full_name").alias("full_name"),
                sort_array(collect_set("item")).alias("knowledge_ids"),
                bool_or("is_listed").alias("is_listed"),
            )
            .filter("is_listed")
            .drop("is_listed")
        )

    def knowledge_sets(self) -> DataFrame:
        """Return the sorted ``knowledge_ids`` of each employee."""
        return self.people().drop("full_name")

    def competent(self) -> DataFrame:
        """Return ``people`` with the sorted ``competency_ids`` whose requirements they fully meet."""
        rules = self.rules(model.REQUIRES_KNOWLEDGE)
        employees = repartition_for_fanout(self.people(), "employee_id")
        return with_matched_rules(employees, "knowledge_ids", rules, "competency_ids")

    def qualified(self) -> DataFrame:
        """Return ``competent`` with the sorted ``position_ids`` whose requirements they fully meet."""
        rules = self.rules(model.REQUIRES_COMPETENCY)
        return with_matched_rules(
            self.competent(), "competency_ids", rules, "position_ids"
        )

    def requirements(self, link: LinkKind) -> DataFrame:
        """Return requirement links with both endpoints in their catalogues, keeping duplicates."""
        links = self.read(link.table)
        if self._edits is not None and link == model.REQUIRES_COMPETENCY:
            links = links.unionByName(self._added(model.ADD_REQUIREMENT, *link.ends))
        return self.catalogued(
            self.catalogued(links, link.subject), link.object
        ).select(*link.ends)

    def rules(self, link: LinkKind) -> DataFrame:
        """Return one row per competency or position with its sorted ``required`` ids."""
        return self._collected(self.requirements(link), link.subject, link.object)

    def position_knowledge_rules(self) -> DataFrame:
        """Return each position with all the knowledge ``required`` by any of its competencies."""
        position_knowledge = self.requirements(model.REQUIRES_COMPETENCY).join(
            self.requirements(model.REQUIRES_KNOWLEDGE), "competency_id"
        )
        return self._collected(position_knowledge, model.POSITION, model.KNOWLEDGE)

    def catalogued(self, df: DataFrame, node: NodeKind) -> DataFrame:
        """Filter to rows whose ``node`` id exists in the corresponding catalogue."""
        catalogue_ids = self.read(node.table).select(node.id)
        return df.join(broadcast_if_small(catalogue_ids), node.id, "left_semi")

    def with_names(self, df: DataFrame, *nodes: NodeKind) -> DataFrame:
        """Add a ``<kind>_names`` array aligned with each ``<kind>_ids`` array.

        The id arrays must be sorted in ascending order, and the first column must be the key.
        """
        key, *passthrough_columns = df.columns
        labels = [
            self.read(node.table).select(lit(index), node.id, node.label())
            for index, node in enumerate(nodes)
        ]
        name_lookup = reduce(DataFrame.union, labels).toDF("kind", "id", "name")

        def collect_names(index: int, node: NodeKind) -> Column:
            matches_kind = (col("kind") == index) & isnotnull("id")
            entries = collect_list(when(matches_kind, struct("id", "name")))
            return sort_array(entries)["name"].alias(f"{node.kind}_names")

        id_lists = array(*(f"{node.kind}_ids" for node in nodes))
        return (
            df.select("*", posexplode(id_lists).alias("kind", "ids"))
            .withColumn("id", explode_outer("ids"))
            .join(broadcast_if_small(name_lookup), ["kind", "id"], "left")
            .groupBy(key)
            .agg(
                *(first(name).alias(name) for name in passthrough_columns),
                *(collect_names(index, node) for index, node in enumerate(nodes)),
            )
        )

    def _added(self, edit_kind: str, *columns: str) -> DataFrame:
        return self._edits.filter(col("edit_kind") == edit_kind).select(*columns)

    def _collected(
        self, links: DataFrame, subject: NodeKind, item: NodeKind
    ) -> DataFrame:
        subjects = self.read(subject.table).select(subject.id)
        return materialise_unless_small(
            links.unionByName(subjects, allowMissingColumns=True)
            .groupBy(subject.id)
            .agg(sort_array(collect_set(item.id)).alias("required"))
        )

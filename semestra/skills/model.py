"""Node and link types of the skill graph, and the tables and columns that store them."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit


@dataclass(frozen=True)
class NodeKind:
    """A node type. ``unnamed`` is the label prefix for nodes whose name is null."""

    kind: str
    table: str
    id: str
    name: str
    unnamed: str

    def label(self) -> Column:
        """Return the display name, falling back to ``unnamed`` followed by the node id."""
        return coalesce(
            self.name, concat(lit(self.unnamed), col(self.id).cast("string"))
        )


@dataclass(frozen=True)
class LinkKind:
    """A link type. A link is valid only if both endpoints are nodes of the expected types."""

    kind: str
    table: str
    subject: NodeKind
    object: NodeKind

    @property
    def ends(self) -> tuple[str, str]:
        """The subject and object id column names."""
        return self.subject.id, self.object.id


# The last argument of each node type is the Russian label prefix used when the name is null.
KNOWLEDGE = NodeKind(
    "knowledge", "knowledge", "knowledge_id", "knowledge_name", "знание_"
)
COMPETENCY = NodeKind(
    "competency", "competencies", "competency_id", "competency_name", "компетенция_"
)
POSITION = NodeKind(
    "position", "job_positions", "position_id", "position_name", "должность_"
)
EMPLOYEE = NodeKind("employee", "employees", "employee_id", "full_name", "Сотрудник ")
CATALOGUES = (KNOWLEDGE, COMPETENCY, POSITION)

# Links read from the source data.
REQUIRES_KNOWLEDGE = LinkKind(
    "requires_knowledge", "competency_knowledge", COMPETENCY, KNOWLEDGE
)
REQUIRES_COMPETENCY = LinkKind(
    "requires_competency", "position_competency", POSITION, COMPETENCY
)
HAS_KNOWLEDGE = LinkKind("has_knowledge", "employee_knowledge", EMPLOYEE, KNOWLEDGE)
ASSIGNED_TO = LinkKind("assigned_to", "position_assignments", EMPLOYEE, POSITION)
REQUIREMENTS = (REQUIRES_KNOWLEDGE, REQUIRES_COMPETENCY)

# Derived links.
HAS_COMPETENCY = LinkKind("has_competency", "employee_competency", EMPLOYEE, COMPETENCY)
CAN_HOLD_POSITION = LinkKind(
    "can_hold_position", "employee_position", EMPLOYEE, POSITION
)

# Edit types that add to the graph.
ADD_EMPLOYEE = "add_employee"
ADD_KNOWLEDGE = "add_knowledge"
ADD_REQUIREMENT = "add_requirement"

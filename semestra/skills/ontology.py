"""Export the skill graph and its derived links as an OWL ontology in N-Triples format."""

import re
from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    regexp_extract,
    replace,
    split,
    transform,
    when,
)

from semestra.skills import model
from semestra.skills.graph import SkillGraph
from semestra.skills.model import LinkKind, NodeKind
from semestra.sources import files
from semestra.sources.namespace import Namespace
from semestra.sources.scratch import materialise
from semestra.sources.tables import create_small_df

BASE_IRI = "http://example.org/skills#"

# Stores the paths of the current ``vocabulary`` file and ``individuals`` directory.
MANIFEST_TABLE = "ontology_files"

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"

# Russian ontology terms. Each node type maps to (class name, individual name prefix, label
# property), and each link type maps to its object property.
NODE_TERMS = {
    model.KNOWLEDGE: ("Знание", "знание_", "название"),
    model.COMPETENCY: ("Компетенция", "компетенция_", "название"),
    model.POSITION: ("Должность", "должность_", "название"),
    model.EMPLOYEE: ("Специалист", "сотрудник_", "имя_сотрудника"),
}
LINK_TERMS = {
    model.REQUIRES_KNOWLEDGE: "требует_знание",
    model.REQUIRES_COMPETENCY: "требует_компетенцию",
    model.HAS_KNOWLEDGE: "обладает_знанием",
    model.HAS_COMPETENCY: "обладает_компетенцией",
    model.CAN_HOLD_POSITION: "может_занимать_должность",
}

# Characters that must be escaped in an N-Triples literal, in addition to the backslash.
_ESCAPES = {'"': r"\"", "\n": r"\n", "\r": r"\r"}


def export(graph: SkillGraph, target: Namespace, base: str = BASE_IRI) -> None:
    """Write the vocabulary and all individuals, then point the manifest at the new files."""
    if not re.fullmatch(r'[A-Za-z][A-Za-z0-9+.-]*:[^\x00-\x20<>"{}|^`\\]*[#/:]', base):
        raise ValueError(
            f"the base must be an absolute IRI that ends in #, / or a colon: {base}"
        )
    employees = materialise(graph.qualified())
    triple_dfs = [
        _node_triples(node, graph.read(node.table), base) for node in model.CATALOGUES
    ]
    triple_dfs.append(_node_triples(model.EMPLOYEE, employees, base))
    for link in LINK_TERMS:
        if link in model.REQUIREMENTS:
            pairs = graph.requirements(link).distinct()
        else:
            pairs = employees.withColumn(
                link.object.id, explode(f"{link.object.kind}_ids")
            )
        triple_dfs.append(_link_triples(link, pairs, base))

    output_dir = f"{target.location}/ontology/{uuid4().hex}"
    paths = f"{output_dir}/vocabulary.nt", f"{output_dir}/individuals.nt"
    files.create_file_atomically(
        target.spark,
        paths[0],
        "".join(f"{line} .\n" for line in _vocabulary_triples(base)),
    )
    reduce(DataFrame.union, triple_dfs).write.text(paths[1])
    manifest = create_small_df(
        target.spark, [paths], "vocabulary string, individuals string"
    )
    target.publish(replace={MANIFEST_TABLE: manifest})


def read_triples(namespace: Namespace) -> DataFrame:
    """Read the published triples for individuals, with local names and unescaped literals."""
    lines = namespace.spark.read.text(
        namespace.read(MANIFEST_TABLE).first().individuals
    )
    terms = split("value", " ", 3)
    is_literal = terms[2].startswith('"')

    def extract_local_name(term: Column) -> Column:
        return regexp_extract(term, "[#/:]([^#/:>]*)>", 1)

    text = _unescape_literal(terms[2].substr(lit(2), length(terms[2]) - len('"" .')))
    return lines.select(
        extract_local_name(terms[0]).alias("subject"),
        extract_local_name(terms[1]).alias("predicate"),
        when(is_literal, text).otherwise(extract_local_name(terms[2])).alias("object"),
        is_literal.alias("is_literal"),
    )


def _vocabulary_triples(base: str) -> Iterator[str]:
    """Yield the class and property declarations, including property domains and ranges."""
    yield f"<{base[:-1]}> <{RDF}type> <{OWL}Ontology>"
    class_iris, classes_by_property = {}, {}
    for node, (name, _, label_property) in NODE_TERMS.items():
        class_iris[node] = f"<{base}{name}>"
        classes_by_property.setdefault(label_property, []).append(class_iris[node])
        yield f"{class_iris[node]} <{RDF}type> <{OWL}Class>"

    def declare_property(
        name: str, property_type: str, domain: str, range_iri: str
    ) -> Iterator[str]:
        yield f"<{base}{name}> <{RDF}type> <{OWL}{property_type}>"
        yield f"<{base}{name}> <{RDFS}domain> {domain}"
        yield f"<{base}{name}> <{RDFS}range> {range_iri}"

    for link, name in LINK_TERMS.items():
        yield from declare_property(
            name, "ObjectProperty", class_iris[link.subject], class_iris[link.object]
        )
    for index, (name, domain_classes) in enumerate(classes_by_property.items()):
        domain = domain_classes[0]
        if len(domain_classes) > 1:
            domain = f"_:domain{index}"
            yield from _union_class_triples(domain, domain_classes)
        yield from declare_property(name, "DatatypeProperty", domain, f"<{XSD_STRING}>")


def _union_class_triples(union_node: str, class_iris: list[str]) -> Iterator[str]:
    list_nodes = [
        *(f"{union_node}_{index}" for index in range(len(class_iris))),
        f"<{RDF}nil>",
    ]
    yield f"{union_node} <{RDF}type> <{OWL}Class>"
    yield f"{union_node} <{OWL}unionOf> {list_nodes[0]}"
    for class_iri, list_node, next_node in zip(class_iris, list_nodes, list_nodes[1:]):
        yield f"{list_node} <{RDF}first> {class_iri}"
        yield f"{list_node} <{RDF}rest> {next_node}"


def _node_triples(node: NodeKind, df: DataFrame, base: str) -> DataFrame:
    class_name, _, label_property = NODE_TERMS[node]
    subject_iri = _individual_iri(node, base)
    type_triple = concat(subject_iri, lit(f" <{RDF}type> <{base}{class_name}> ."))
    label_triple = concat(
        subject_iri,
        lit(f' <{base}{label_property}> "'),
        _escape_literal(node.name),
        lit('" .'),
    )
    return df.select(explode(array_compact(array(type_triple, label_triple))))


def _link_triples(link: LinkKind, pairs: DataFrame, base: str) -> DataFrame:
    subject_iri = _individual_iri(link.subject, base)
    object_iri = _individual_iri(link.object, base)
    predicate = lit(f" <{base}{LINK_TERMS[link]}> ")
    return pairs.select(concat(subject_iri, predicate, object_iri, lit(" .")))


def _individual_iri(node: NodeKind, base: str) -> Column:
    _, prefix, _ = NODE_TERMS[node]
    return concat(lit(f"<{base}{prefix}"), col(node.id).cast("string"), lit(">"))


def _escape_literal(text: Column | str) -> Column:
    for character, escape in {"\\": r"\\", **_ESCAPES}.items():
        text = replace(text, lit(character), lit(escape))
    return text


def _unescape_literal(literal: Column) -> Column:
    def unescape_segment(text: Column) -> Column:
        for character, escape in _ESCAPES.items():
            text = replace(text, lit(escape), lit(character))
        return text

    return concat_ws("\\", transform(split(literal, r"\\\\"), unescape_segment))

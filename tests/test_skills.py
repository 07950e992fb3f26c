"""Test the skill graph against hand-computed results, and its searches against brute force."""

import re
from collections import Counter
from datetime import datetime
from fractions import Fraction

import pytest
from semestra.skills import (
    closure,
    edits,
    model,
    ontology,
    profiles,
    queries,
    review,
    sql,
    store,
)
from semestra.skills.graph import SkillGraph
from tests.support import (
    assert_matches_sql,
    fetch_sql_rows,
    make_input_df,
    collect_sorted_rows,
    records_from_tuples,
    write_tables,
)

# Synthetic team data. Competency 3 and position 3 have no valid requirements.
TEAM_TABLES = {
    "knowledge": [(1, "SQL"), (2, "Spark"), (3, None)],
    "competencies": [(1, "Reporting"), (2, "Engineering"), (3, "Induction")],
    "job_positions": [(1, "Analyst"), (2, "Lead"), (3, "Trainee")],
    "competency_knowledge": [(1, 1), (1, 1), (2, 2), (2, 3), (3, 99), (None, 1)],
    "position_competency": [(1, 1), (2, 1), (2, 2)],
    "employees": [(1, "Ann", 1), (1, "ann", 3), (2, None, 99), (None, "Nobody", 2)],
}


@pytest.fixture
def graph(spark, tmp_path):
    tables = {
        name: records_from_tuples(name, *rows) for name, rows in TEAM_TABLES.items()
    }
    return SkillGraph.open(spark, write_tables(tmp_path, **tables))


def make_skill_edits_df(spark, *rows):
    edited_at = datetime(2025, 3, 1)
    records = [
        {"edit_id": n, "edit_kind": kind, "edited_at": edited_at, **ids}
        for n, kind, ids in rows
    ]
    return make_input_df(spark, "skill_edits", records)


def fetch_objects_by_subject(data_dir, relation):
    """Return the set of objects linked to each subject in a relation of the cleaned graph."""
    objects_by_subject = {}
    for subject, item in fetch_sql_rows(
        data_dir, f"WITH {sql.build_graph_ctes(with_edits=False)} FROM {relation}"
    ):
        objects_by_subject.setdefault(subject, set()).add(item)
    return objects_by_subject


def test_profiles_and_gaps_match_hand_computed_results(graph):
    assert collect_sorted_rows(profiles.build_employee_profiles(graph)) == [
        (
            1,
            "ann",
            ["SQL", "знание_3"],
            ["Reporting", "Induction"],
            ["Analyst", "Trainee"],
        ),
        (2, "Сотрудник 2", [], ["Induction"], ["Trainee"]),
    ]
    assert collect_sorted_rows(
        profiles.position_gaps(graph).filter("NOT qualifies").drop("qualifies")
    ) == [
        (1, 2, [2]),
        (2, 1, [1]),
        (2, 2, [1, 2]),
    ]


def test_import_quarantines_invalid_requirements(
    spark, graph, namespace, tmp_path, caplog
):
    store.export_files(graph, str(tmp_path))
    store.import_files(str(tmp_path), namespace)
    assert collect_sorted_rows(namespace.read(store.QUARANTINE_TABLE)) == [
        ("requires_knowledge", 3, 99),
        ("requires_knowledge", None, 1),
    ]
    assert "2 requirement rows" in caplog.text
    stored_graph = SkillGraph.open(spark, namespace.location)
    assert collect_sorted_rows(stored_graph.qualified()) == collect_sorted_rows(
        graph.qualified()
    )


def test_edits_are_idempotent_and_quarantined_until_employee_exists(
    spark, graph, namespace
):
    namespace.publish(replace=store.get_graph_tables(graph))
    knowledge_edits_df = make_skill_edits_df(
        spark,
        (1, model.ADD_KNOWLEDGE, {"employee_id": 1, "knowledge_id": 2}),
        (2, model.ADD_KNOWLEDGE, {"employee_id": 8, "knowledge_id": 2}),
    )
    for _ in range(2):
        edits.apply_edits(knowledge_edits_df, namespace)
        assert collect_sorted_rows(namespace.read(model.HAS_KNOWLEDGE.table)) == [
            (1, 1),
            (1, 2),
            (1, 3),
        ]
        assert collect_sorted_rows(
            namespace.read(edits.QUARANTINE).select("edit_id")
        ) == [(2,)]

    edits.apply_edits(
        make_skill_edits_df(spark, (3, model.ADD_EMPLOYEE, {"employee_id": 8})),
        namespace,
    )
    assert collect_sorted_rows(namespace.read(model.HAS_KNOWLEDGE.table)) == [
        (1, 1),
        (1, 2),
        (1, 3),
        (8, 2),
    ]
    assert collect_sorted_rows(
        edits.read_edit_outcomes(namespace).groupBy("outcome").count()
    ) == [("applied", 3)]


def test_closure_inserts_only_missing_links(spark, graph, namespace):
    closure.store_closure(graph, namespace)
    initial_links = collect_sorted_rows(closure.read_derived_links(namespace))
    knowledge_edit_df = make_skill_edits_df(
        spark, (1, model.ADD_KNOWLEDGE, {"employee_id": 1, "knowledge_id": 2})
    )
    closure.store_closure(graph.edited(knowledge_edit_df), namespace)
    new_links = [(1, "has_competency", 2), (1, "can_hold_position", 2)]
    assert collect_sorted_rows(closure.read_derived_links(namespace)) == sorted(
        initial_links + new_links
    )


def test_closure_warns_when_new_requirement_invalidates_stored_position(
    spark, graph, namespace, caplog
):
    closure.store_closure(graph, namespace)
    initial_links = collect_sorted_rows(closure.read_derived_links(namespace))
    assert namespace.read(closure.WARNINGS_TABLE).isEmpty()

    requirement_edit_df = make_skill_edits_df(
        spark, (1, model.ADD_REQUIREMENT, {"position_id": 1, "competency_id": 2})
    )
    for run_count in (1, 2):
        closure.store_closure(graph.edited(requirement_edit_df), namespace)
        assert collect_sorted_rows(
            namespace.read(closure.WARNINGS_TABLE).drop("required")
        ) == [(1, 1, [2])]
        assert caplog.text.count("1 stored positions lack a competency") == run_count
    assert collect_sorted_rows(closure.read_derived_links(namespace)) == initial_links


def test_review_rerun_overwrites_reports(spark, graph, namespace, tmp_path):
    store.export_files(graph, str(tmp_path))
    employee_edit_df = make_skill_edits_df(
        spark, (1, model.ADD_EMPLOYEE, {"employee_id": 8})
    )
    for pending_edits_df in (employee_edit_df, make_skill_edits_df(spark)):
        review.run_review(str(tmp_path), pending_edits_df, namespace)
    assert collect_sorted_rows(review.summary(namespace)) == [
        (1, 2, 2, 2, 2, 1, 1),
        (2, 0, 0, 1, 1, 3, 3),
    ]
    gaps_df = namespace.read(review.COMPETENCY_GAPS).filter("competency_id = 2")
    assert collect_sorted_rows(gaps_df) == [
        (1, "ann", 2, "Engineering", [2], ["Spark"]),
        (2, "Сотрудник 2", 2, "Engineering", [2, 3], ["Spark", "знание_3"]),
    ]


def test_ontology_is_valid_and_declares_all_classes_and_properties(
    spark, graph, awkward_dir, namespace
):
    for source_graph in (graph, SkillGraph.open(spark, awkward_dir)):
        ontology.export(source_graph, namespace, base="urn:team:")
    node_pattern = r'(<[^\x00-\x20<>"]+>|_:\w+)'
    triple_pattern = re.compile(
        rf'{node_pattern} (<\S+>) (?:{node_pattern}|"(?:[^"\\\r\n]|\\["\\nr])*") \.'
    )
    vocabulary, facts = (
        [
            triple_pattern.fullmatch(line).groups()
            for (line,) in spark.read.text(path).collect()
        ]
        for path in namespace.read(ontology.MANIFEST_TABLE).first()
    )

    def get_declared_subjects(predicate, value=None):
        return {
            s
            for s, p, o in vocabulary
            if p == predicate and value in (o, None) and "urn" in s
        }

    rdf_type = f"<{ontology.RDF}type>"
    properties = {predicate for _, predicate, _ in facts} - {rdf_type}
    assert len(properties) == 7
    assert (
        get_declared_subjects(f"<{ontology.RDFS}domain>")
        == get_declared_subjects(f"<{ontology.RDFS}range>")
        == properties
    )
    assert get_declared_subjects(rdf_type, f"<{ontology.OWL}Class>") == {
        o for _, p, o in facts if p == rdf_type
    }
    assert_matches_sql(
        ontology.read_triples(namespace), sql.SKILL_ONTOLOGY_EXPORT, awkward_dir
    )


def test_training_programme_matches_greedy_reference(spark, data_dir):
    knowledge = fetch_objects_by_subject(data_dir, "knows")
    requirements = fetch_objects_by_subject(data_dir, "competency_needs").values()
    employees = fetch_objects_by_subject(data_dir, "people")
    gaps = [
        required - knowledge.get(employee_id, set())
        for employee_id in employees
        for required in requirements
    ]
    expected, total = [], 0
    for step in range(1, 11):
        gains = Counter(min(items) for items in gaps if len(items) == 1)
        if gains:
            best_item = min(gains, key=lambda item: (-gains[item], item))
            total += gains[best_item]
            expected.append((step, best_item, gains[best_item], total))
            gaps = [items - {best_item} for items in gaps]
    assert queries.training_programme(spark, data_dir).collect() == expected


def test_covering_team_matches_greedy_set_cover(spark, data_dir):
    attained_sql = (
        "each_competency ANTI JOIN lacks_knowledge USING (employee_id, competency_id)"
    )
    competencies, covered, expected = (
        fetch_objects_by_subject(data_dir, attained_sql),
        set(),
        [],
    )
    while covered != set().union(*competencies.values()):
        best_employee = min(
            competencies,
            key=lambda employee_id: (
                -len(competencies[employee_id] - covered),
                employee_id,
            ),
        )
        added = sorted(competencies[best_employee] - covered)
        covered |= competencies[best_employee]
        expected.append((len(expected) + 1, best_employee, added, len(covered)))
    assert queries.covering_team(spark, data_dir).collect() == expected


def test_approx_substitutes_have_no_false_positives_and_high_recall(spark, data_dir):
    knowledge = fetch_objects_by_subject(data_dir, "knows")
    similarity_by_pair = {
        (employee_id, other_id): float(similarity)
        for employee_id, a in knowledge.items()
        for other_id, b in knowledge.items()
        if employee_id != other_id
        and (similarity := Fraction(len(a & b), len(a | b))) >= Fraction(3, 5)
    }
    actual = queries.approx_employee_substitute(spark, data_dir).collect()
    assert all(similarity_by_pair.get(row[:2]) == row.similarity for row in actual)
    assert len({row.employee_id for row in actual}) == len(actual)
    assert len(actual) >= 0.97 * len(
        {employee_id for employee_id, _ in similarity_by_pair}
    )

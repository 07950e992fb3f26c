"""DuckDB SQL reference implementations of the skill queries over the input tables.

These queries use brute force, checking every employee against every competency and position.
"""


def build_graph_ctes(with_edits: bool) -> str:
    """Build the CTEs for the cleaned graph, its skill gaps and its derived links."""
    return f"""
edits AS (SELECT * FROM skill_edits WHERE {with_edits}),
people AS (
    SELECT employee_id, max(full_name) AS full_name FROM (
        SELECT employee_id, full_name FROM employees
        UNION SELECT employee_id, full_name FROM edits WHERE edit_kind = 'add_employee'
    ) WHERE employee_id IS NOT NULL GROUP BY employee_id
),
knows AS (
    SELECT * FROM (
        SELECT employee_id, knowledge_id FROM employees
        UNION SELECT employee_id, knowledge_id FROM edits WHERE edit_kind = 'add_knowledge'
    ) SEMI JOIN people USING (employee_id) SEMI JOIN knowledge USING (knowledge_id)
),
competency_needs AS (
    SELECT DISTINCT * FROM competency_knowledge
    SEMI JOIN competencies USING (competency_id) SEMI JOIN knowledge USING (knowledge_id)
),
position_needs AS (
    SELECT * FROM (
        SELECT * FROM position_competency
        UNION SELECT position_id, competency_id FROM edits WHERE edit_kind = 'add_requirement'
    ) SEMI JOIN job_positions USING (position_id) SEMI JOIN competencies USING (competency_id)
),
each_competency AS (
    SELECT employee_id, unnest((SELECT list(competency_id) FROM competencies)) AS competency_id
    FROM people
),
each_position AS (
    SELECT employee_id, unnest((SELECT list(position_id) FROM job_positions)) AS position_id
    FROM people
),
lacks_knowledge AS (
    SELECT * FROM each_competency JOIN competency_needs USING (competency_id)
    ANTI JOIN knows USING (employee_id, knowledge_id)
),
has AS (SELECT * FROM each_competency ANTI JOIN lacks_knowledge USING (employee_id, competency_id)),
lacks_competency AS (
    SELECT * FROM each_position JOIN position_needs USING (position_id)
    ANTI JOIN has USING (employee_id, competency_id)
),
can_hold AS (
    SELECT * FROM each_position ANTI JOIN lacks_competency USING (employee_id, position_id)
),
lacks_for_position AS (
    SELECT DISTINCT employee_id, position_id, knowledge_id
    FROM lacks_knowledge JOIN position_needs USING (competency_id)
)"""


def _ids(column: str) -> str:
    return f"coalesce(list_sort(list(DISTINCT {column}) FILTER ({column} IS NOT NULL)), [])"


def _names(kind: str, fallback_prefix: str) -> str:
    return f"""coalesce(list(coalesce({kind}_name, '{fallback_prefix}' || {kind}_id) ORDER BY {kind}_id)
               FILTER ({kind}_id IS NOT NULL), []) AS {kind}_names"""


_PLAIN = build_graph_ctes(with_edits=False)
_EDITED = build_graph_ctes(with_edits=True)
_FULL_NAME = "coalesce(full_name, 'Сотрудник ' || employee_id) AS full_name"
_KNOWLEDGE_NAMES = _names("knowledge", "знание_")
_COMPETENCY_NAMES = _names("competency", "компетенция_")

LOAD_SKILL_GRAPH = f"""
WITH {_PLAIN}
SELECT 'knowledge' AS kind, knowledge_id AS subject_id, NULL::BIGINT AS object_id,
       knowledge_name AS name FROM knowledge
UNION ALL SELECT 'competency', competency_id, NULL, competency_name FROM competencies
UNION ALL SELECT 'position', position_id, NULL, position_name FROM job_positions
UNION ALL SELECT 'employee', employee_id, NULL, full_name FROM people
UNION ALL SELECT 'requires_knowledge', *, NULL FROM competency_needs
UNION ALL SELECT 'requires_competency', *, NULL FROM position_needs
UNION ALL SELECT 'has_knowledge', *, NULL FROM knows
"""

SKILL_GRAPH_APPLY_EDITS = f"""
WITH {_EDITED},
valid AS (
    SELECT edit_id, edit_kind, [employee_id] AS fact FROM edits
    WHERE edit_kind = 'add_employee' AND employee_id IS NOT NULL
    UNION ALL SELECT edit_id, edit_kind, [employee_id, knowledge_id] FROM edits
    SEMI JOIN knows USING (employee_id, knowledge_id) WHERE edit_kind = 'add_knowledge'
    UNION ALL SELECT edit_id, edit_kind, [position_id, competency_id] FROM edits
    SEMI JOIN position_needs USING (position_id, competency_id) WHERE edit_kind = 'add_requirement'
),
held AS (
    SELECT 'add_employee' AS held_kind, [employee_id] AS held_fact FROM employees
    UNION SELECT 'add_knowledge', [employee_id, knowledge_id] FROM employees
    UNION SELECT 'add_requirement', [position_id, competency_id] FROM position_competency
),
accepted AS (
    SELECT edit_id,
           CASE WHEN held_kind IS NOT NULL THEN 'present'
                WHEN edit_id > min(edit_id) OVER (PARTITION BY edit_kind, fact) THEN 'repeat'
                ELSE 'applied' END AS outcome
    FROM valid LEFT JOIN held ON edit_kind = held_kind AND fact = held_fact
)
SELECT edit_id, edit_kind, coalesce(outcome, 'rejected') AS outcome
FROM skill_edits LEFT JOIN accepted USING (edit_id)
"""

_FOREIGN_KEYS = [
    ("competency_knowledge", "competency_id", "competencies", "error"),
    ("competency_knowledge", "knowledge_id", "knowledge", "error"),
    ("position_competency", "position_id", "job_positions", "error"),
    ("position_competency", "competency_id", "competencies", "error"),
    ("position_assignments", "employee_id", "employees", "skipped"),
    ("position_assignments", "position_id", "job_positions", "skipped"),
    ("employees", "knowledge_id", "knowledge", "skipped"),
]

SKILL_REFERENCE_VIOLATIONS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_id,
       count(*) AS row_count, '{severity}' AS severity
FROM {table} ANTI JOIN {target} USING ({column}) GROUP BY {column}"""
    for table, column, target, severity in _FOREIGN_KEYS
)

SKILL_CLOSURE = f"""
WITH {_EDITED}
SELECT employee_id, 'has_competency' AS relation, competency_id AS target_id FROM has
UNION ALL SELECT employee_id, 'can_hold_position', position_id FROM can_hold
"""

ASSIGNMENT_CHECK = f"""
WITH {_EDITED},
sizes AS (SELECT position_id, count(*)::INTEGER AS required FROM position_needs GROUP BY ALL)
SELECT employee_id, position_id, required, {_ids("competency_id")} AS missing_competencies
FROM lacks_competency JOIN sizes USING (position_id)
SEMI JOIN position_assignments USING (employee_id, position_id) GROUP BY ALL
"""

EDIT_IMPACT = f"""
WITH before AS (WITH {_PLAIN} SELECT * FROM can_hold),
after AS (WITH {_EDITED} SELECT * FROM can_hold),
changes AS (
    SELECT *, 'gained' AS effect FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
    UNION ALL SELECT *, 'lost' FROM (SELECT * FROM before EXCEPT SELECT * FROM after)
)
SELECT *, NOT EXISTS (SELECT 1 FROM employees WHERE employee_id = changes.employee_id)
              AS new_employee
FROM changes
"""

EMPLOYEE_PROFILE = f"""
WITH {_EDITED}
SELECT employee_id, {_FULL_NAME},
       (SELECT {_KNOWLEDGE_NAMES} FROM knows JOIN knowledge USING (knowledge_id)
        WHERE employee_id = people.employee_id) AS knowledge_names,
       (SELECT {_COMPETENCY_NAMES} FROM has JOIN competencies USING (competency_id)
        WHERE employee_id = people.employee_id) AS competency_names,
       (SELECT {_names("position", "должность_")}
        FROM can_hold JOIN job_positions USING (position_id)
        WHERE employee_id = people.employee_id) AS position_names
FROM people
"""

COMPETENCY_GAPS = f"""
WITH {_EDITED}
SELECT employee_id, competency_id, count(knowledge_id) = 0 AS attained,
       {_ids("knowledge_id")} AS missing_knowledge
FROM each_competency LEFT JOIN lacks_knowledge USING (employee_id, competency_id) GROUP BY ALL
"""

POSITION_GAPS = f"""
WITH {_EDITED}
SELECT employee_id, position_id, count(competency_id) = 0 AS qualifies,
       {_ids("competency_id")} AS missing_competencies
FROM each_position LEFT JOIN lacks_competency USING (employee_id, position_id) GROUP BY ALL
"""

KNOWLEDGE_MAP = f"""
WITH {_PLAIN}
SELECT employee_id, {_FULL_NAME}, count(knowledge_id)::INTEGER AS knowledge_count,
       {_KNOWLEDGE_NAMES}
FROM people LEFT JOIN knows USING (employee_id) LEFT JOIN knowledge USING (knowledge_id)
GROUP BY ALL
"""

COMPETENCY_REQUIREMENTS = f"""
WITH {_PLAIN}
SELECT competency_id, competency_name, {_ids("knowledge_id")} AS knowledge_ids, {_KNOWLEDGE_NAMES}
FROM competencies LEFT JOIN competency_needs USING (competency_id)
LEFT JOIN knowledge USING (knowledge_id) GROUP BY ALL
"""

POSITION_REQUIREMENTS = f"""
WITH {_EDITED}
SELECT position_id, position_name, {_ids("competency_id")} AS competency_ids, {_COMPETENCY_NAMES}
FROM job_positions LEFT JOIN position_needs USING (position_id)
LEFT JOIN competencies USING (competency_id) GROUP BY ALL
"""

EMPLOYEE_KNOWLEDGE_LISTS = f"""
SELECT employee_id, full_name,
       coalesce(list_sort(list(knowledge_id) FILTER (knowledge_id IS NOT NULL)), [])
           AS knowledge_list,
       {_ids("knowledge_id")} AS knowledge_set
FROM employees WHERE employee_id IS NOT NULL AND full_name IS NOT NULL GROUP BY ALL
"""

NEAREST_POSITION_PLAN = f"""
WITH {_PLAIN}
SELECT employee_id, position_id, count(*)::INTEGER AS missing_count,
       {_ids("knowledge_id")} AS missing_knowledge
FROM lacks_for_position GROUP BY employee_id, position_id
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY missing_count, position_id) = 1
"""

ASSIGNMENT_TRAINING_PLAN = f"""
WITH {_EDITED}
SELECT employee_id, position_id, {_ids("knowledge_id")} AS missing_knowledge
FROM lacks_for_position SEMI JOIN position_assignments USING (employee_id, position_id) GROUP BY ALL
"""

KNOWLEDGE_FOR_ALL_POSITIONS = f"""
WITH {_PLAIN}
SELECT employee_id,
       (SELECT count(*)::INTEGER FROM can_hold WHERE employee_id = people.employee_id)
           AS positions_open,
       (SELECT {_ids("knowledge_id")} FROM lacks_for_position
        WHERE employee_id = people.employee_id) AS missing_knowledge
FROM people
"""

POSITION_SUPPLY = f"""
WITH {_PLAIN},
standing AS (
    SELECT employee_id, position_id, count(competency_id) AS lacking
    FROM each_position LEFT JOIN lacks_competency USING (employee_id, position_id) GROUP BY ALL
),
given AS (SELECT DISTINCT *, true AS is_assigned FROM position_assignments)
SELECT position_id, position_name, count(*) FILTER (lacking = 0) AS qualified,
       count(*) FILTER (lacking = 1) AS one_short, count(is_assigned) AS assigned,
       count(*) FILTER (lacking = 0 AND is_assigned IS NULL) AS reserve
FROM job_positions LEFT JOIN standing USING (position_id)
LEFT JOIN given USING (employee_id, position_id) GROUP BY ALL
"""

KNOWLEDGE_UNLOCK_VALUE = f"""
WITH {_PLAIN},
uses AS (
    SELECT knowledge_id, 'known' AS use FROM knows
    UNION ALL SELECT min(knowledge_id), 'competency' FROM lacks_knowledge
    GROUP BY employee_id, competency_id HAVING count(*) = 1
    UNION ALL SELECT min(knowledge_id), 'position' FROM lacks_for_position
    GROUP BY employee_id, position_id HAVING count(*) = 1
)
SELECT knowledge_id, count(*) FILTER (use = 'known') AS known_by,
       count(*) FILTER (use = 'competency') AS competencies_unlocked,
       count(*) FILTER (use = 'position') AS positions_unlocked
FROM knowledge LEFT JOIN uses USING (knowledge_id) GROUP BY knowledge_id
"""

KNOWLEDGE_ASSOCIATION_RULES = f"""
WITH {_PLAIN},
premises AS (
    SELECT *, count(*) OVER (PARTITION BY premise) AS with_premise FROM (
        SELECT employee_id, [knowledge_id] AS premise FROM knows
        UNION ALL SELECT employee_id, [a.knowledge_id, b.knowledge_id]
        FROM knows AS a JOIN knows AS b USING (employee_id) WHERE a.knowledge_id < b.knowledge_id
    )
),
conclusions AS (
    SELECT employee_id, knowledge_id AS conclusion, count(DISTINCT employee_id) OVER () AS everyone,
           count(*) OVER (PARTITION BY knowledge_id) AS with_conclusion
    FROM knows
)
SELECT premise, conclusion, count(*) AS employees, count(*) / with_premise AS confidence,
       confidence / (with_conclusion / everyone) AS lift
FROM premises JOIN conclusions USING (employee_id)
WHERE NOT list_contains(premise, conclusion) AND 50 * with_premise >= everyone
GROUP BY premise, conclusion, with_premise, with_conclusion, everyone
HAVING 50 * count(*) >= everyone AND 5 * count(*) >= 3 * with_premise
"""

STORED_POSITION_CHECK = f"""
WITH first_run AS (WITH {_PLAIN} FROM can_hold), {_EDITED},
stored AS (SELECT *, 1 AS run FROM first_run UNION ALL SELECT *, 2 FROM can_hold)
SELECT employee_id, position_id, min(run) AS stored_by_run, count(competency_id) = 0 AS founded,
       {_ids("competency_id")} AS missing_competencies
FROM stored LEFT JOIN lacks_competency USING (employee_id, position_id)
GROUP BY employee_id, position_id
"""


def _count_per_employee_sql(link_table: str) -> str:
    return f"(SELECT count(*) FROM {link_table} WHERE employee_id = people.employee_id)::INTEGER"


SKILL_REVIEW_REPORT = f"""
WITH before AS (WITH {_PLAIN} SELECT employee_id, {_count_per_employee_sql("knows")} AS known_before FROM people),
{_EDITED}
SELECT employee_id, known_before, {_count_per_employee_sql("knows")} AS known, {_count_per_employee_sql("has")} AS competencies,
       {_count_per_employee_sql("can_hold")} AS positions, {_count_per_employee_sql("lacks_knowledge")} AS knowledge_gaps,
       {_count_per_employee_sql("lacks_competency")} AS competency_gaps
FROM people LEFT JOIN before USING (employee_id)
"""

SKILL_ONTOLOGY_EXPORT = f"""
WITH {_PLAIN},
individuals (subject, class, title, name) AS (
    SELECT 'знание_' || knowledge_id, 'Знание', 'название', knowledge_name FROM knowledge
    UNION ALL SELECT 'компетенция_' || competency_id, 'Компетенция', 'название', competency_name
    FROM competencies
    UNION ALL SELECT 'должность_' || position_id, 'Должность', 'название', position_name
    FROM job_positions
    UNION ALL SELECT 'сотрудник_' || employee_id, 'Специалист', 'имя_сотрудника', full_name
    FROM people
),
links AS (
    SELECT 'компетенция_' || competency_id, 'требует_знание', 'знание_' || knowledge_id
    FROM competency_needs
    UNION ALL
    SELECT 'должность_' || position_id, 'требует_компетенцию', 'компетенция_' || competency_id
    FROM position_needs
    UNION ALL
    SELECT 'сотрудник_' || employee_id, 'обладает_знанием', 'знание_' || knowledge_id FROM knows
    UNION ALL
    SELECT 'сотрудник_' || employee_id, 'обладает_компетенцией', 'компетенция_' || competency_id
    FROM has
    UNION ALL
    SELECT 'сотрудник_' || employee_id, 'может_занимать_должность', 'должность_' || position_id
    FROM can_hold
)
SELECT subject, 'type' AS predicate, class AS object, false AS is_literal FROM individuals
UNION ALL SELECT subject, title, name, true FROM individuals WHERE name IS NOT NULL
UNION ALL SELECT *, false FROM links
"""

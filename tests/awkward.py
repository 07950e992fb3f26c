"""Small input tables covering the edge cases their schemas allow.

All data is synthetic, including the malformed export lines. Values are drawn from short lists so
that ties, duplicates and conflicts are common.
"""

import random
from datetime import datetime

from semestra.sources.schemas import (
    COUNTER_COLUMNS,
    LOG_EXPORT_SCHEMA,
    RUNNING_MEAN_COLUMNS,
)

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
BIGINT_MAX = 2**63 - 1

TEXTS = [
    *("", " ", "a", "A", " a ", "я", "Я", "й", "й", "～", "😀", "😀" * 255, "ы" * 256),
    *('"', '""', '"a"', 'a,"b"', ",", "\\", 'a\\"', "\\N", "null", "#a", "\t"),
    *("a\nb", "a\r\nb", "a\rb", "\n"),
]
GRADES = [
    *"2345" * 8,
    " 4",
    "5 ",
    "03",
    "+3",
    "4,0",
    "0",
    "54",
    "-1",
    "",
    "x",
    "4\n",
    "\t4",
    "٤",
]
MEANS = [
    *(
        "0",
        "1",
        "2",
        "1,5",
        "2.5",
        "-0,5",
        "+2,01",
        " 1,99 ",
        "0,33",
        "2,010000000000000001",
    ),
    *(
        "999999999,5",
        "0,499999999999999999",
        "1234567890",
        "1,",
        ",5",
        "3,1,4",
        "1e3",
        "",
        "1\n",
    ),
]
DATES = [
    *(
        "07.06.2025",
        " 01.01.2025 ",
        "2025-12-31",
        "2025-03-09",
        "31.06.2025",
        "29.02.2025",
    ),
    *(
        "7.6.2025",
        "30.12.2024",
        "00.00.0000",
        "10.10.1582",
        "07.06.2025 " + "x" * 300,
        "",
    ),
]
CODES = ["1", "1", "2", "2", "3", " 1", "бюджет", "", None]
ARRIVAL_TIMES = [
    datetime(2024, 12, 31),
    datetime(2025, 2, 10, 1, 59, 59, 999999),
    datetime(2025, 2, 10, 2),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 15),
    datetime(2025, 4, 1, 2),
    datetime(2025, 5, 1, 1, 59),
    datetime(2025, 5, 1, 2),
    datetime(2025, 8, 31),
]


def generate_edge_case_tables(seed):
    """Generate records for each input table, keyed by table name."""
    rng = random.Random(seed)
    logs = [_generate_log_row(rng) for _ in range(2500)]
    logs += [_generate_log_row(rng) | {"userid": userid} for userid in range(100, 160)]
    departments = [
        {"id": dept_id, "name": name} for dept_id, name in enumerate(TEXTS + ["a"], 10)
    ]
    departments += [
        {"id": 1, "name": "😀"},
        {"id": 2, "name": "～"},
        {"id": 3, "name": "😀"},
    ]
    return {
        "user_logs": logs + rng.choices(logs, k=300),
        "log_csv_lines": _generate_export_lines(rng),
        "departments": departments,
        **_generate_skill_tables(rng),
        "followup_csv_lines": _generate_export_lines(rng),
    }


def export_line(record):
    """Format a log record as a CSV export line."""

    def format_field(value):
        if isinstance(value, str) and (not value or set(value) & set(',"\r\n')):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(format_field(record.get(name)) for name in LOG_EXPORT_SCHEMA.names)


def _random_value(rng, common_values, rare_values=()):
    return rng.choice(
        [None, *rare_values] if rng.random() < 0.08 else list(common_values)
    )


def _generate_log_row(rng):
    return {
        "courseid": _random_value(
            rng, range(1, 7), [-5, 0, BIGINT_MAX, *range(20, 50)]
        ),
        "userid": _random_value(rng, range(1, 22), [-10, 0, BIGINT_MAX]),
        "num_week": _random_value(
            rng, [*range(6, 13), *range(29, 34)], [-1, 0, 53, 99, INT_MIN, INT_MAX]
        ),
        **{
            name: _random_value(rng, [0, 0, 0, 1, 2, 4], [-1, 90, INT_MIN, INT_MAX])
            for name in COUNTER_COLUMNS
        },
        **{name: _random_value(rng, MEANS) for name in RUNNING_MEAN_COLUMNS},
        "namer_level": rng.choice([None, rng.choice(GRADES)]),
        "name_vatt": _random_value(rng, TEXTS),
        "depart": _random_value(rng, [1, 1, 2, 3], [12, 999, -1, BIGINT_MAX]),
        **{
            name: rng.choice(CODES)
            for name in ("name_osno", "name_formopril", "leveled")
        },
        "num_sem": _random_value(rng, [1, 2], [INT_MAX]),
        "kurs": _random_value(rng, [1, 2], [INT_MIN]),
        "date_vatt": _random_value(rng, DATES, TEXTS),
        "loaded_at": rng.choice(ARRIVAL_TIMES),
    }


def _generate_export_lines(rng):
    def make_valid_line():
        return export_line(
            _generate_log_row(rng) | {"name_vatt": 'a,"b"', "date_vatt": "😀" * 255}
        )

    def make_fuzzed_line():
        integers = [
            " +7 ",
            "0" * 30 + "7",
            "",
            " ",
            "7,0",
            "7.0",
            "x",
            "\t7",
            INT_MAX + 1,
            2**63,
        ]
        column = rng.choice(["userid", "s_all", "depart", "kurs"])
        line = make_valid_line()
        offset = rng.randrange(80)
        return rng.choice(
            [
                export_line(_generate_log_row(rng)),
                export_line(_generate_log_row(rng) | {column: rng.choice(integers)}),
                line[:offset] + rng.choice(['"', ",", " "]) + line[offset:],
                rng.choice(
                    ["", " ", "," * 21, line[:offset], line + ",", line + '"', header]
                ),
            ]
        )

    header = ",".join(LOG_EXPORT_SCHEMA.names)
    files = {
        "header only.csv": [header],
        "sound+100%.csv": [header, *[make_valid_line() for _ in range(20)] * 2],
        "_без заголовка.csv": ['"', make_valid_line()],
        **{
            f"week/{n}.csv": [header, *(make_fuzzed_line() for _ in range(150))]
            for n in range(4)
        },
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _generate_skill_tables(rng):
    ids = {
        "knowledge_id": [-3, 0, *range(1, 12), BIGINT_MAX],
        "competency_id": [-1, 0, *range(1, 13)],
        "position_id": range(8),
        "employee_id": [-13, 0, *range(1, 80), BIGINT_MAX],
    }

    def make_links(count, *columns):
        return [
            {c: _random_value(rng, ids[c], [500, 501]) for c in columns}
            for _ in range(count)
        ]

    def make_catalogue(kind):
        entries = [*ids[f"{kind}_id"], 99]
        return [
            {f"{kind}_id": entry, f"{kind}_name": _random_value(rng, TEXTS)}
            for entry in entries
        ]

    edit_kinds = (
        ["add_knowledge"] * 40
        + ["add_employee"] * 4
        + ["add_requirement", "ADD_KNOWLEDGE"]
    )
    edits = make_links(300, *ids)
    edits += [edit | {"employee_id": rng.randrange(200, 210)} for edit in edits[:80]]
    edits = [edit | {"edit_kind": rng.choice(edit_kinds)} for edit in edits]
    employee_rows = make_links(480, "employee_id", "knowledge_id")
    same_knowledge_rows = [
        {"employee_id": e, "knowledge_id": k} for e in (90, 91, 92) for k in (1, 2, 99)
    ]
    return {
        "knowledge": make_catalogue("knowledge"),
        "competencies": make_catalogue("competency"),
        "job_positions": make_catalogue("position"),
        "competency_knowledge": make_links(45, "competency_id", "knowledge_id"),
        "position_competency": make_links(18, "position_id", "competency_id"),
        "position_assignments": make_links(150, "employee_id", "position_id"),
        "employees": [
            *(row | {"full_name": _random_value(rng, TEXTS)} for row in employee_rows),
            *same_knowledge_rows,
            {"employee_id": 95},
        ],
        "skill_edits": [
            dict(
                edit,
                edit_id=n,
                edited_at=rng.choice(ARRIVAL_TIMES),
                full_name=_random_value(rng, TEXTS),
            )
            for n, edit in enumerate(edits + rng.choices(edits, k=80))
        ],
    }

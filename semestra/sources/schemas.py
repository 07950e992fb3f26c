"""Explicit schemas for the input tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
LOCAL_TIME = TimestampNTZType()

# Maximum length of a string field in a log export.
MAX_TEXT_LENGTH = 255


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The columns of the portal's weekly export, in file order.
LOG_EXPORT_SCHEMA = build_schema(
    courseid=BIGINT,
    userid=BIGINT,
    num_week=INT,
    s_all=INT,
    s_all_avg=TEXT,
    s_course_viewed=INT,
    s_course_viewed_avg=TEXT,
    s_q_attempt_viewed=INT,
    s_q_attempt_viewed_avg=TEXT,
    s_a_course_module_viewed=INT,
    s_a_course_module_viewed_avg=TEXT,
    s_a_submission_status_viewed=INT,
    s_a_submission_status_viewed_avg=TEXT,
    namer_level=TEXT,
    name_vatt=TEXT,
    depart=BIGINT,
    name_osno=TEXT,
    name_formopril=TEXT,
    leveled=TEXT,
    num_sem=INT,
    kurs=INT,
    date_vatt=TEXT,
)

# Each weekly counter is followed by its running mean as reported by the portal.
RUNNING_MEAN_COLUMNS = tuple(
    name for name in LOG_EXPORT_SCHEMA.names if name.endswith("_avg")
)
COUNTER_COLUMNS = tuple(name.removesuffix("_avg") for name in RUNNING_MEAN_COLUMNS)

_EXPORT_LINES_SCHEMA = build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT)

TABLE_SCHEMAS = {
    "user_logs": StructType([*LOG_EXPORT_SCHEMA, StructField("loaded_at", LOCAL_TIME)]),
    "log_csv_lines": _EXPORT_LINES_SCHEMA,
    "followup_csv_lines": _EXPORT_LINES_SCHEMA,
    "portal_events": build_schema(
        event_id=BIGINT, ts=LOCAL_TIME, userid=BIGINT, courseid=BIGINT, action=TEXT
    ),
    "departments": build_schema(id=BIGINT, name=TEXT),
    "knowledge": build_schema(knowledge_id=BIGINT, knowledge_name=TEXT),
    "competencies": build_schema(competency_id=BIGINT, competency_name=TEXT),
    "job_positions": build_schema(position_id=BIGINT, position_name=TEXT),
    "competency_knowledge": build_schema(competency_id=BIGINT, knowledge_id=BIGINT),
    "position_competency": build_schema(position_id=BIGINT, competency_id=BIGINT),
    "employees": build_schema(employee_id=BIGINT, full_name=TEXT, knowledge_id=BIGINT),
    "position_assignments": build_schema(employee_id=BIGINT, position_id=BIGINT),
    "skill_edits": build_schema(
        edit_id=BIGINT,
        edited_at=LOCAL_TIME,
        edit_kind=TEXT,
        employee_id=BIGINT,
        full_name=TEXT,
        knowledge_id=BIGINT,
        position_id=BIGINT,
        competency_id=BIGINT,
    ),
}

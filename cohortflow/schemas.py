"""Declared schemas of the course tables.

Sources are read with these schemas rather than inferred ones, so a job sees the
same column types whichever format or store the data comes from.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, B, TS = StringType(), LongType(), BooleanType(), TimestampNTZType()

LEARNER_ACCOUNTS = _schema(
    ("user_id", S), ("first_name", S), ("last_name", S), ("preferred_name", S),
    ("email", S), ("slack_id", S), ("bio", S),
)
ENROLMENTS = _schema(
    ("user_id", S), ("status", S), ("start_date_iso", TS), ("start_date", S), ("active_pathway", S),
)
PROJECT_ENROLMENTS = _schema(("user_id", S), ("project_id", L), ("active", B))
TASK_ASSIGNMENTS = _schema(
    ("user_id", S), ("task_id", L), ("project_name", S), ("milestone", S), ("task", S),
    ("milestone_idx", L), ("task_idx", L),
)
TASK_COMPLETIONS = _schema(("user_id", S), ("task_id", L), ("timestamp_completed", TS), ("verified", B))
QUIZ_ATTEMPTS = _schema(
    ("user_id", S), ("quiz_id", L), ("score", DoubleType()),
    ("landed_at", TS), ("submitted_at", TS), ("attempt_idx", L),
)
REACTION = StructType([StructField("name", S, True), StructField("count", L, True)])
CHAT_MESSAGES = _schema(
    ("channel", S), ("ts", S), ("user", S), ("bot_id", S), ("text", S),
    ("reactions", ArrayType(REACTION, True)), ("latest_reply", S), ("reply_count", L),
)
COURSE_PROJECTS = _schema(("id", L), ("name", S))
COURSE_MILESTONES = _schema(("id", L), ("project_id", L), ("name", S), ("idx", L), ("duration", L))
COURSE_TASKS = _schema(("id", L), ("milestone_id", L), ("name", S), ("idx", L))
COURSE_LESSONS = _schema(("id", L), ("quiz_id", L), ("name", S), ("idx", L))
CALENDAR_ENTRIES = _schema(
    ("sheet", S), ("date", S), ("starts", S), ("ends", S), ("name", S), ("host", S),
    ("description", S), ("difficulty", S), ("project", S),
)

MESSAGE_SUPPRESSIONS = _schema(("entry_id", L), ("slack_id", S), ("note", S))

# Large tables whose only text is a learner's key, so no value of theirs holds a line break.
ONE_LINE_ROWS = frozenset({"project_enrolments", "task_completions", "quiz_attempts"})

TABLES: dict[str, StructType] = {
    "learner_accounts": LEARNER_ACCOUNTS,
    "enrolments": ENROLMENTS,
    "project_enrolments": PROJECT_ENROLMENTS,
    "task_assignments": TASK_ASSIGNMENTS,
    "task_completions": TASK_COMPLETIONS,
    "quiz_attempts": QUIZ_ATTEMPTS,
    "chat_messages": CHAT_MESSAGES,
    "course_projects": COURSE_PROJECTS,
    "course_milestones": COURSE_MILESTONES,
    "course_tasks": COURSE_TASKS,
    "course_lessons": COURSE_LESSONS,
    "calendar_entries": CALENDAR_ENTRIES,
    "message_suppressions": MESSAGE_SUPPRESSIONS,
}

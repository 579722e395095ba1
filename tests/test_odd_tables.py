"""The roster, rooms, agenda and support jobs on the small tables full of nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from cohortflow import jobs
from cohortflow.plans import activity_sql, agenda_sql, coaching_sql, messages_sql, reports_sql, roster_sql, support_sql
from compare import assert_same, data_root, duck_for

ODD_CASES = [
    ("learner_roster", roster_sql.LEARNER_ROSTER_SQL),
    ("roster_exclusions", roster_sql.ROSTER_EXCLUSIONS_SQL),
    ("suppressed_routes", roster_sql.SUPPRESSED_ROUTES_SQL),
    ("latest_quiz", roster_sql.LATEST_QUIZ_SQL),
    ("furthest_task", roster_sql.FURTHEST_TASK_SQL),
    ("dedupe_keep_last", roster_sql.DEDUPE_KEEP_LAST_SQL),
    ("rooms_by_project", roster_sql.ROOMS_BY_PROJECT_SQL),
    ("rooms_by_cohort", messages_sql.ROOMS_BY_COHORT_SQL),
    ("checklist_spans", messages_sql.CHECKLIST_SPANS_SQL),
    ("personal_messages", messages_sql.PERSONAL_MESSAGES_SQL),
    ("agenda_intro", agenda_sql.AGENDA_INTRO_SQL),
    ("milestone_pace_report", reports_sql.MILESTONE_PACE_REPORT_SQL),
    ("quiz_difficulty_report", reports_sql.QUIZ_DIFFICULTY_REPORT_SQL),
    ("agenda_text", agenda_sql.AGENDA_TEXT_SQL),
    ("support_summary", support_sql.SUPPORT_SUMMARY_SQL),
    ("study_sessions", activity_sql.STUDY_SESSIONS_SQL),
    ("quiet_learners", coaching_sql.QUIET_LEARNERS_SQL),
]


@pytest.fixture(scope="module")
def odd_dir():
    path = data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd tables next to the scale folders")
    return str(path)


@pytest.mark.parametrize("name,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_odd_tables(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), duck_for(odd_dir), sql)

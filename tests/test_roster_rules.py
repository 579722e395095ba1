"""Hand-written cases for the roster rules: filters that keep nulls, the latest attempt, ranks, labels, folding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortflow.config import CourseParams, Fold
from cohortflow.plans import roster as R
from cohortflow.plans import rooms as M
from cohortflow.schemas import TABLES
from cohortflow.sources.tables import CourseTables

T = dt.datetime


def tables(spark, **rows) -> CourseTables:
    """Course tables from small lists of tuples; tables not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in TABLES.items()}
    return CourseTables(spark, None, frames)


# A tiny made-up course: two projects with one milestone of two tasks each, and one unranked project.
CATALOG = dict(
    course_projects=[(1, "Word Guess Console Game"), (2, "Hand Gesture Vision Game"), (3, "Zeta Side Project")],
    course_milestones=[(10, 1, "Basics", 0, 7), (20, 2, "Vision", 0, 7), (21, 2, "Polish", 1, 7), (30, 3, "Side", 0, 7)],
    course_tasks=[(100, 10, "Set up", 0), (101, 10, "Finish basics", 1), (200, 20, "Camera", 0),
                  (201, 20, "Gestures", 1), (210, 21, "Ship it", 0), (300, 30, "Side task", 0)],
    course_lessons=[(1, 7, "Lesson A", 2), (2, 7, "Lesson B", 1), (3, 8, "Lesson C", 0)],
)


def account(uid, last="Doe", pref=None):
    return (uid, "first", last, pref, f"{uid}@example.com", "U" + uid, None)


def enrol(uid, start=T(2025, 9, 1), label="September 25", status="enrolled"):
    return (uid, status, start, label, "1")


def assign(uid, task_id, project, milestone, task, m_idx, t_idx):
    return (uid, task_id, project, milestone, task, m_idx, t_idx)


def test_placeholder_filter_keeps_nulls_and_other_case(spark):
    t = tables(
        spark,
        learner_accounts=[account("1", last=None), account("2", last="Student"), account("3", last="student")],
        enrolments=[enrol("1", label=None), enrol("2"), enrol("3"), enrol("3", label="None")],
    )
    got = sorted((r.user_id, r.start_date) for r in R.placeholder_filter(t, CourseParams()).collect())
    assert got == [("1", None), ("3", "September 25")]


def test_started_filter_is_strict_at_midnight(spark):
    p = CourseParams(as_of=dt.date(2026, 1, 13))
    t = tables(
        spark,
        learner_accounts=[account("1"), account("2"), account("3")],
        enrolments=[enrol("1", start=T(2026, 1, 13)), enrol("2", start=T(2026, 1, 12, 23, 59)), enrol("3", start=None)],
    )
    assert [r.user_id for r in R.started_filter(t, p).collect()] == ["2"]


def test_unsubmitted_attempt_is_latest(spark):
    t = tables(
        spark,
        quiz_attempts=[("1", 7, 0.5, T(2025, 1, 1), T(2025, 12, 1), 1), ("1", 8, None, T(2025, 1, 2), None, 1),
                       ("2", 7, 0.1, T(2025, 1, 1), T(2025, 1, 5), 1), ("2", 8, 0.2, T(2025, 1, 1), T(2025, 1, 5), 2)],
    )
    got = {r.user_id: r.quiz_id for r in R.latest_quiz(t).collect()}
    assert got == {"1": 8, "2": 8}


def test_latest_quiz_without_lesson_gives_no_lesson(spark):
    t = tables(spark, quiz_attempts=[("1", 9, 1.0, T(2025, 1, 1), T(2025, 1, 9), 1), ("1", 7, 1.0, T(2025, 1, 1), T(2025, 1, 1), 1)], **CATALOG)
    assert R.latest_lesson(t).count() == 0


def test_unranked_projects_follow_in_name_order(spark):
    t = tables(spark, task_assignments=[assign("1", 1, "Alpha Extra", "m", "t", 0, 0)], **CATALOG)
    got = {r.project_name: (r.project_idx, r.ranked) for r in R.project_rank(t, CourseParams()).collect()}
    assert got["Word Guess Console Game"] == (0, True)
    assert got["Hand Gesture Vision Game"] == (1, True)
    assert got["Alpha Extra"] == (5, False)
    assert got["Zeta Side Project"] == (6, False)


def _labelled_course(spark):
    learners = ["1", "2", "3", "4", "5"]
    assignments = [
        assign("1", 101, "Word Guess Console Game", "Basics", "Finish basics", 0, 1),
        assign("2", 200, "Hand Gesture Vision Game", "Vision", "Camera", 0, 0),
        assign("2", 100, "Word Guess Console Game", "Basics", "Set up", 0, 0),
        assign("3", 210, "Hand Gesture Vision Game", "Polish", "Ship it", 1, 0),
        assign("4", 200, "Hand Gesture Vision Game", "Vision", "Camera", 0, 0),
        assign("5", 201, "Hand Gesture Vision Game", "Vision", "Gestures", 0, 1),
    ]
    completions = [(a[0], a[1], T(2025, 10, 1), True) for a in assignments]
    return tables(
        spark,
        learner_accounts=[account(u) for u in learners],
        enrolments=[enrol(u) for u in learners],
        project_enrolments=[("1", 1, True), ("2", 2, True), ("3", 1, True), ("4", 2, True), ("5", 2, None),
                            ("5", 1, True)],
        task_assignments=assignments,
        task_completions=completions + [("9", 999, None, None)],
        **CATALOG,
    )


def test_progress_labels(spark):
    t = _labelled_course(spark)
    got = {r.user_id: r.status for r in R.learner_roster(t, CourseParams()).collect()}
    assert got == {
        "1": "Milestone Finished",
        "2": "Second Project",
        "3": "Not Ticked",
        "4": "First Project, First Milestone",
        "5": "First Project, First Milestone",
    }


def test_status_label_starts_today(spark):
    p = CourseParams(as_of=dt.date(2026, 1, 13))
    df = spark.createDataFrame([(T(2026, 1, 13), None)], "start_date_iso timestamp_ntz, furthest_task_id long")
    df = df.withColumn("ends_milestone", F.lit(False)).withColumn("milestone_idx", F.lit(None).cast("long"))
    df = df.withColumn("n_projects", F.lit(None).cast("long")).withColumn("in_active_project", F.lit(False))
    assert df.select(R.status_label(p)).first()[0] == "Starts Today"


def test_fold_moves_a_small_first_group(spark):
    t = _labelled_course(spark)
    roster = R.learner_roster(t, CourseParams())
    groups = {r.user_id: (r.project_name, r.group_name) for r in roster.collect()}
    assert groups["1"] == ("Word Guess Console Game", "Hand Gesture Vision Game")
    no_fold = R.learner_roster(t, CourseParams(fold=Fold(threshold=1)))
    assert {r.user_id: r.group_name for r in no_fold.collect()}["1"] == "Word Guess Console Game"


def test_roster_order_puts_no_progress_last_and_report_first(spark):
    t = _labelled_course(spark)
    extra = tables(spark, learner_accounts=[account("6")], enrolments=[enrol("6")], project_enrolments=[("6", 2, True)])
    frames = {n: t.table(n).unionByName(extra.table(n)) for n in TABLES}
    both = CourseTables(spark, None, frames)
    roster = R.learner_roster(both, CourseParams())
    order = {r.user_id: r.position for r in R.roster_order(roster).collect()}
    report = {r.user_id: r.position for r in R.progress_order(roster).collect()}
    assert order["6"] == max(order.values())
    vision = [u for u, g in ((r.user_id, r.project_name) for r in roster.collect()) if g == "Hand Gesture Vision Game"]
    assert min(report[u] for u in vision) == report["6"]


def test_every_learner_gets_one_room(spark):
    t = _labelled_course(spark)
    roster = R.learner_roster(t, CourseParams())
    seated = M.seat_learners(roster, CourseParams()).collect()
    assert sorted(r.user_id for r in seated) == ["1", "2", "3", "4", "5"]
    assert sorted({r.room for r in seated}) == list(range(4, 4 + len({r.room for r in seated})))


def test_invalid_grouping_fails_before_reading(spark):
    import pytest

    with pytest.raises(ValueError):
        CourseParams(by="weekday").validate()

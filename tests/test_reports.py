"""The milestone and quiz reports on rows the tests build, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

from cohortflow.plans import reports
from cohortflow.schemas import TABLES
from cohortflow.sources.tables import CourseTables


def tables(spark, **rows) -> CourseTables:
    return CourseTables(spark, frames={name: spark.createDataFrame(r, TABLES[name]) for name, r in rows.items()})


def test_milestone_pace(spark):
    def done(user, task, day, hour=0):
        return user, task, dt.datetime(2026, 1, day, hour) if day else None, True

    completed = [
        done("a", 1, 1), done("a", 1, 9), done("a", 2, 3),  # 2 days: the earliest completion counts
        done("b", 1, 1), done("b", 2, 4, 12),  # 3.5 days, over the plan of 3
        done("c", 1, 5),  # not finished
        done("d", 1, None), done("d", 2, 2),  # finished, but without all times
        done("e", 2, 7),  # never assigned
    ]
    assigned = [(u, t, "P", "M", f"t{t}", 0, t) for u in "abcd" for t in (1, 2)]
    t = tables(
        spark, task_completions=completed, task_assignments=assigned + assigned[:1], course_projects=[(1, "P")],
        course_milestones=[(10, 1, "M", 0, 3), (11, 1, "N", 1, 5)],
        course_tasks=[(1, 10, "t1", 0), (2, 10, "t2", 1), (3, 11, "t3", 0)],
    )
    got = {tuple(r) for r in reports.milestone_pace_report(t).collect()}
    assert got == {(10, "P", "M", 0, 3, 4, 3, 2, 2.75, 1), (11, "P", "N", 1, 5, 0, 0, 0, None, 0)}


def test_quiz_difficulty(spark):
    day = dt.datetime(2026, 1, 1)
    attempts = [
        ("a", 1, 0.5, day, day, 1), ("a", 1, 0.5, day, day, 1),  # a repeated row
        ("a", 1, 1.0, day, None, 2), ("b", 1, math.nan, day, day, 1), ("b", 1, 0.0, day, day, 2),
        ("c", 1, 1.5, day, day, 1), ("c", 2, None, day, None, 1),
    ]
    lessons = [(7, 1, "late", 2), (9, 1, "early", 1), (8, 1, "early", 1), (5, 3, "untried", 0)]
    t = tables(spark, quiz_attempts=attempts, course_lessons=lessons)
    got = {r.quiz_id: tuple(r)[1:] for r in reports.quiz_difficulty_report(t).collect()}
    assert got == {1: (["early", "early", "late"], 3, 5, 1, 0.5, 0.5), 2: ([], 1, 1, 1, None, None)}

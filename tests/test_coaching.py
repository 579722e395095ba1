"""Mentors, quiet learners and the task forecast: hand-written cases, laws and measured error."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.config import CourseParams
from cohortflow.plans import coaching, forecast
from cohortflow.plans import roster as R
from cohortflow.sources.tables import CourseTables
from test_roster_rules import CATALOG, account, assign, enrol, tables

T = dt.datetime
GUESS, VISION = "Word Guess Console Game", "Hand Gesture Vision Game"
TASKS = {100: (GUESS, "Basics", "Set up", 0, 0), 101: (GUESS, "Basics", "Finish basics", 0, 1), 200: (VISION, "Vision", "Camera", 0, 0)}


def course(spark, done: dict[str, list[int]], **rows) -> CourseTables:
    """Made-up learners of the first project and the tasks each has done."""
    return tables(spark, **CATALOG | dict(
        learner_accounts=[account(u) for u in done], enrolments=[enrol(u) for u in done],
        project_enrolments=[(u, 1, True) for u in done],
        task_assignments=[assign(u, task, *TASKS[task]) for u, own in done.items() for task in own],
        task_completions=[(u, task, T(2026, 1, 2), True) for u, own in done.items() for task in own],
    ) | rows)


def test_mentors_are_shared_out_and_none_is_left_idle(spark):
    # Nobody can help the five who begin but the ten who are past it; one learner has finished.
    done = {f"new{i}": [] for i in range(5)} | {f"mid{i}": [100] for i in range(9)} | {"top": [100, 101]}
    pairs = {r.user_id: (r.task_id, r.mentor_id) for r in coaching.peer_mentors(course(spark, done), CourseParams()).collect()}
    assert pairs.keys() == done.keys() - {"top"}
    mentors = {u: mentor for u, (_, mentor) in pairs.items()}
    assert {task for u, (task, _) in pairs.items() if u.startswith("new")} == {100}
    assert all(100 in done[mentors[f"new{i}"]] for i in range(5))
    helped = [u for u in pairs if u.startswith("mid") and mentors[u]]
    assert Counter(mentors.values())["top"] == 3 and {mentors[u] for u in helped} <= {"top"}


def test_without_any_finished_task_nobody_has_a_mentor(spark):
    rows = coaching.peer_mentors(course(spark, {"1": [], "2": []}), CourseParams()).collect()
    assert sorted(map(tuple, rows)) == [("1", 100, "Set up", None), ("2", 100, "Set up", None)]
    assert coaching.peer_mentors(tables(spark), CourseParams()).collect() == []


def test_mentor_laws_on_the_course_tables(spark, sf_medium):
    t, p = CourseTables(spark, sf_medium), CourseParams()
    members = {r.user_id: r.project_name for r in R.roster_members(t, p).collect()}
    done, able, plans = defaultdict(set), defaultdict(set), defaultdict(list)
    for r in R.completed_tasks(t).select("user_id", "task_id").distinct().collect():
        done[r.user_id].add(r.task_id)
        if r.user_id in members:
            able[r.task_id].add(r.user_id)
    for r in R.task_catalog(t).collect():
        plans[r.project_name].append((r.milestone_idx, r.task_idx, r.task_id))
    ahead = {u: [task for *_, task in sorted(plans[project]) if task not in done[u]] for u, project in members.items()}

    rows = jobs.peer_mentors(spark, sf_medium).collect()
    assert len(rows) == len({r.user_id for r in rows})
    assert {r.user_id: r.task_id for r in rows} == {u: tasks[0] for u, tasks in ahead.items() if tasks}
    load = Counter(r.mentor_id for r in rows if r.mentor_id)
    assert max(load.values()) <= 3
    for r in rows:
        if r.mentor_id:
            assert r.mentor_id in able[r.task_id]
        else:
            assert all(load[mentor] == 3 for mentor in able[r.task_id])
    twice = t.with_frames(task_completions=t.task_completions.union(t.task_completions).repartition(5))
    assert sorted(coaching.peer_mentors(twice, p).collect()) == sorted(rows)


def test_quiet_days_count_from_the_last_sign_of_any_kind(spark):
    done = {u: [] for u in ("chat", "edge", "late", "none", "quiz", "tick")}
    epoch = lambda *day: str(T(*day, tzinfo=dt.timezone.utc).timestamp())
    t = course(
        spark, done,
        chat_messages=[("help", epoch(2026, 1, 10), "Uchat", None, "hi", None, None, 0), ("help", "soon", "Unone", None, "hi", None, None, 0)],
        quiz_attempts=[("quiz", 1, 0.5, T(2025, 11, 1), T(2025, 12, 20, 12), 1), ("edge", 1, None, T(2025, 12, 30), None, 1)],
        task_completions=[("tick", 999, T(2025, 12, 30, 0, 0, 1), True), ("late", 100, T(2026, 1, 13), True), ("none", 100, None, True)],
    )
    found = {r.user_id: (r.last_seen, r.quiet_days) for r in coaching.quiet_learners(t, CourseParams()).collect()}
    since_start = (T(2026, 1, 13) - T(2025, 9, 1)).days
    assert found == {
        "quiz": (T(2025, 12, 20, 12), 23), "edge": (T(2025, 12, 30), 14), "late": (None, since_start), "none": (None, since_start),
    }


def test_forecast_beats_the_last_four_weeks_and_ignores_later_ones(spark, sf_medium):
    t, p = CourseTables(spark, sf_medium), CourseParams()
    found = {r.user_id: r for r in jobs.task_forecast(spark, sf_medium).collect()}
    assert found.keys() == {r.user_id for r in R.roster_members(t, p).collect()}
    assert all(r.expected_tasks >= 0 for r in found.values())
    finished = R.completed_tasks(t).groupBy("user_id", "task_id").agg(F.min("timestamp_completed").alias("at"))
    in_days = lambda first, last: Counter(r.user_id for r in finished.where(F.col("at").between(first, last)).collect())
    recent, truth = (in_days(first, first + dt.timedelta(days=28, microseconds=-1)) for first in (T(2025, 12, 16), T(2026, 1, 13)))
    assert all(r.recent_tasks == recent[u] for u, r in found.items())
    error = lambda guess: sum((truth[u] - guess(r)) ** 2 for u, r in found.items())
    assert error(lambda r: r.expected_tasks) <= 0.5 * error(lambda r: r.recent_tasks)

    # Without later rows, with repeats, and with other assignments the forecast stays the same.
    known = t.task_completions.where(F.col("timestamp_completed") < F.lit(T(2026, 1, 13)))
    tries = t.quiz_attempts.where(F.col("landed_at") < F.lit(T(2026, 1, 13)))
    changed = t.with_frames(
        task_completions=known.union(known).repartition(5), quiz_attempts=tries.union(tries), task_assignments=t.task_assignments.limit(0)
    )
    again = {r.user_id: r.expected_tasks for r in forecast.task_forecast(changed, p).collect()}
    assert again == {u: r.expected_tasks for u, r in found.items()}


def test_forecast_without_history_is_that_things_go_on(spark):
    t = course(spark, {"1": [100, 101], "2": []}, enrolments=[enrol("1", T(2026, 1, 1)), enrol("2", T(2026, 1, 12))])
    assert sorted(map(tuple, forecast.task_forecast(t, CourseParams()).collect())) == [("1", 2, 2.0), ("2", 0, 0.0)]

"""Past days, study sessions and active learners against plain recomputation."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from cohortflow import jobs
from cohortflow.config import CourseParams
from cohortflow.plans import activity, history
from cohortflow.plans import roster as R
from cohortflow.schemas import TABLES
from cohortflow.sources.tables import CourseTables

START = dt.datetime(2026, 1, 5, 9)


def test_each_past_day_equals_that_days_own_progress(spark, sf_small):
    p = CourseParams()
    t = CourseTables(spark, sf_small)
    past = jobs.roster_history(spark, sf_small).cache()
    starts = {r.user_id: r.start_date_iso.date() for r in R.roster_members(t, p).collect()}
    covered = defaultdict(list)
    for r in past.collect():
        covered[r.user_id].append((r.from_day, r.to_day, r.task_id))
    assert covered.keys() == starts.keys()
    for user, runs in covered.items():
        runs.sort()
        assert runs[0][0] == starts[user] and runs[-1][1] == p.as_of - dt.timedelta(days=1)
        for (_, end, task), (begin, _, after) in zip(runs, runs[1:]):
            assert begin == end + dt.timedelta(days=1) and task != after
    for day in (dt.date(2025, 9, 30), dt.date(2025, 12, 1), dt.date(2026, 1, 12)):
        ticks = t.task_completions.where(F.col("timestamp_completed") < F.lit(day + dt.timedelta(days=1)))
        own = {r.user_id: r.task_id for r in R.furthest_task(t.with_frames(task_completions=ticks), p).collect()}
        found = {r.user_id: r.task_id for r in history.progress_on(past, day).collect()}
        assert found == {u: own.get(u) for u, start in starts.items() if start <= day}


def tables(spark, attempts: list[tuple], ticks: list[tuple]) -> CourseTables:
    """Tables of (user, quiz, landed, submitted) and (user, task, ticked), made up for the test."""
    quiz = [(u, q, None, landed, submitted, 1) for u, q, landed, submitted in attempts]
    done = [(u, task, at, True) for u, task, at in ticks]
    frames = {
        "quiz_attempts": spark.createDataFrame(quiz, TABLES["quiz_attempts"]),
        "task_completions": spark.createDataFrame(done, TABLES["task_completions"]),
    }
    return CourseTables(spark, None, frames)


def by_gaps(attempts: list[tuple], ticks: list[tuple]) -> set[tuple]:
    moments = defaultdict(set)
    for user, quiz, *times in attempts:
        moments[user] |= {(at, "quiz", quiz) for at in times if at}
    for user, task, at in ticks:
        moments[user] |= {(at, "task", task)} if at else set()
    found = set()
    for user, own in moments.items():
        runs = []
        for moment in sorted(own):
            if runs and moment[0] - runs[-1][-1][0] <= dt.timedelta(minutes=30):
                runs[-1].append(moment)
            else:
                runs.append([moment])
        for run in runs:
            numbers = [len({n for _, kind, n in run if kind == which}) for which in ("quiz", "task")]
            found.add((user, run[0][0], run[-1][0], *numbers))
    return found


def test_sessions_equal_a_grouping_by_gaps(spark):
    rng = random.Random(6)
    minute = lambda: START + dt.timedelta(minutes=rng.randrange(20_000), seconds=rng.choice([0, 0, 0, 1]))
    attempts = [(rng.choice("abc"), rng.randrange(9), minute(), rng.choice([None, minute()])) for _ in range(300)]
    attempts += [("busy", rng.randrange(9), minute(), None) for _ in range(4000)]
    half = dt.timedelta(minutes=30)
    attempts += [("edge", 1, START, START + half), ("edge", 2, START + 2 * half, START + 3 * half + dt.timedelta(microseconds=1))]
    attempts += [("midnight", 1, dt.datetime(2026, 1, 5, 23, 50), dt.datetime(2026, 1, 6, 0, 10))] * 3
    ticks = [(rng.choice("abcd"), rng.randrange(9), rng.choice([None, minute()])) for _ in range(300)]
    found = activity.study_sessions(tables(spark, attempts, ticks)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == by_gaps(attempts, ticks)


def test_active_learners_are_within_five_percent(spark):
    rng = random.Random(7)
    attempts = [(f"u{rng.randrange(60_000)}", 1, START + dt.timedelta(days=rng.randrange(28)), None) for _ in range(60_000)]
    attempts += [("late", 1, START + dt.timedelta(days=70), None)]
    ticks = [(f"u{rng.randrange(60_000)}", 1, START + dt.timedelta(days=7 * rng.randrange(3), hours=14)) for _ in range(9000)]
    weeks = defaultdict(set)
    for user, at in [(a[0], a[2]) for a in attempts] + [(x[0], x[2]) for x in ticks]:
        weeks[at.date() - dt.timedelta(days=at.weekday())].add(user)
    t = tables(spark, attempts, [*ticks, ("nobody", 1, None)])
    found = {tuple(r)[:2]: r.learners for r in activity.learners_by_range(activity.weekly_learners(t)).collect()}
    exact = {
        (a, b): len(set().union(*(users for week, users in weeks.items() if a <= week <= b)))
        for a in weeks for b in weeks if a <= b
    }
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
    again = t.with_frames(quiz_attempts=t.quiz_attempts.union(t.quiz_attempts).repartition(7))
    assert {tuple(r)[:2]: r.learners for r in activity.learners_by_range(activity.weekly_learners(again)).collect()} == found

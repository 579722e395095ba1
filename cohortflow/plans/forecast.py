"""How many tasks each learner will finish in the next four weeks, learnt from the last four.

The forecast is a linear rule over a learner's recent weeks. It is fitted to everyone who had started
four weeks ago: what their weeks looked like then, against what they have finished since. All inputs
are whole numbers, so the sums behind the fit are exact and a rerun gives the same forecast.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.config import CourseParams
from cohortflow.functions.dates import midnight
from cohortflow.plans.roster import completed_tasks, roster_members
from cohortflow.session import materialize
from cohortflow.sources.tables import CourseTables

WEEKS = 4
# Weight of the starting assumption, that the next weeks go like the last ones, in learners.
PRIOR = 5.0


def _weeks_ago(at: str, day: dt.date) -> Column:
    """Full weeks between ``at`` and the start of ``day``: 0 for the seven days before it."""
    return F.floor(F.datediff(F.lit(day - dt.timedelta(days=1)), F.to_date(at)) / 7)


def weekly_activity(t: CourseTables, p: CourseParams) -> DataFrame:
    """One row per learner who has started: ``tasks`` finished and ``quizzes`` tried in each week.

    Both arrays go back from ``as_of``. ``start`` and ``earlier_start`` are the latest start before
    ``as_of`` and before the day four weeks earlier.
    """
    now, then = midnight(p.as_of), midnight(p.as_of - dt.timedelta(weeks=WEEKS))
    ticks = t.task_completions.groupBy("user_id", "task_id").agg(F.min("timestamp_completed").alias("at"))
    ticks = ticks.where(F.col("at") < now).select("user_id", _weeks_ago("at", p.as_of).alias("week"), F.lit(True).alias("task"))
    tries = t.quiz_attempts.where(F.col("landed_at") < now)
    tries = tries.select("user_id", "quiz_id", _weeks_ago("landed_at", p.as_of).alias("week")).distinct()
    moments = ticks.unionAll(tries.select("user_id", "week", F.lit(False)))
    counts = lambda kind, weeks: F.array(*[F.count_if(kind & (F.col("week") == week)) for week in range(weeks)])
    active = moments.groupBy("user_id").agg(
        counts(F.col("task"), 3 * WEEKS).alias("tasks"), counts(~F.col("task"), 2 * WEEKS).alias("quizzes")
    )
    began = F.col("start_date_iso")
    starts = t.enrolments.where(began < now).groupBy("user_id").agg(
        F.max(began).alias("start"), F.max(F.when(began < then, began)).alias("earlier_start")
    )
    none = lambda weeks: F.array_repeat(F.lit(0).cast("bigint"), weeks)
    return starts.join(active, "user_id", "left").select(
        "user_id", "start", "earlier_start",
        F.coalesce("tasks", none(3 * WEEKS)).alias("tasks"), F.coalesce("quizzes", none(2 * WEEKS)).alias("quizzes"),
    )


def _signs(start: str, day: dt.date, skip: int) -> list[Column]:
    """What the forecast looks at on ``day``, ``skip`` weeks before the arrays begin; whole numbers.

    The first three are the tasks of the last four weeks: one week, the week before, and the other two.
    """
    total = lambda name, first, end: sum((F.col(name)[skip + week] for week in range(first, end)), F.lit(0))
    flag = lambda condition: condition.cast("int")
    last, before, rest = total("tasks", 0, 1), total("tasks", 1, 2), total("tasks", 2, 4)
    weeks = F.greatest(_weeks_ago(start, day), F.lit(0))
    recent = last + before + rest
    return [
        last, before, rest, total("tasks", 4, 8), total("quizzes", 0, 1), total("quizzes", 1, 4),
        F.lit(1), flag(recent > 0), flag(last > 0), flag(weeks < 2), flag(weeks < 4),
        F.least(weeks, F.lit(28)), F.when(weeks < 4, recent).otherwise(0), F.when(weeks < 8, last + before).otherwise(0),
    ]


def fit(activity: DataFrame, p: CourseParams) -> list[float]:
    """The weight of each sign, by least squares over everyone who had started four weeks ago.

    Only the sums of products reach this process: one row, however many learners there are.
    """
    then = p.as_of - dt.timedelta(weeks=WEEKS)
    signs = _signs("earlier_start", then, WEEKS)
    since = sum((F.col("tasks")[week] for week in range(WEEKS)), F.lit(0))
    size = len(signs)
    names = [f"s{i}" for i in range(size)]
    rows = activity.where(F.col("earlier_start").isNotNull()).select(
        *[sign.cast("bigint").alias(name) for sign, name in zip(signs, names)], since.alias("since")
    )
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.agg(
        *[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs], *[F.sum(F.col(name) * F.col("since")) for name in names]
    ).first()
    products = np.zeros((size, size))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value or 0
    target = np.array([value or 0 for value in sums[len(pairs):]], dtype=float)
    as_before = np.array([1.0] * 3 + [0.0] * (size - 3))
    return np.linalg.solve(products + PRIOR * np.eye(size), target + PRIOR * as_before).tolist()


def task_forecast(t: CourseTables, p: CourseParams) -> DataFrame:
    """Per roster learner: tasks finished in the last four weeks, and the number expected in the next four.

    ``expected_tasks`` rests on start dates and on what happened before ``as_of``, not on assignments or
    projects, which carry no date. Without any history it equals the tasks of the last four weeks.
    """
    activity = materialize(weekly_activity(t, p))
    weights = fit(activity, p)
    score = sum((F.lit(weight) * sign for weight, sign in zip(weights, _signs("start", p.as_of, 0))), F.lit(0.0))
    expected = activity.select("user_id", F.greatest(F.lit(0.0), score).alias("expected_tasks"))
    finished = completed_tasks(t).groupBy("user_id", "task_id").agg(F.min("timestamp_completed").alias("at"))
    since = midnight(p.as_of - dt.timedelta(weeks=WEEKS))
    recent = finished.where((F.col("at") >= since) & (F.col("at") < midnight(p.as_of))).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("recent_tasks")
    )
    return (
        roster_members(t, p).select("user_id").join(expected, "user_id", "left").join(recent, "user_id", "left")
        .select("user_id", F.coalesce("recent_tasks", F.lit(0).cast("bigint")).alias("recent_tasks"), "expected_tasks")
    )

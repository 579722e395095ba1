"""How far each learner had got on every past day, as runs of days with the same furthest task.

A learner's furthest task changes only on days when they finish one, and the curriculum bounds how
many there are. So the history is kept as intervals, a few rows for each learner, and any day is
looked up by asking which interval it falls into.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.config import CourseParams
from cohortflow.functions.dates import midnight
from cohortflow.operators.ranking import broadcast_if_small
from cohortflow.plans import roster as R
from cohortflow.sources.tables import CourseTables

# Curriculum order, as in ``roster.furthest_task``; nulls come first.
ORDER = ["project_idx", "milestone_idx", "task_idx", "task_id"]


def finished_tasks(t: CourseTables, p: CourseParams) -> DataFrame:
    """Each task that a learner had finished before ``as_of``, and when they first ticked it."""
    done = R.completed_tasks(t).where(F.col("timestamp_completed").isNotNull())
    first = done.groupBy("user_id", "task_id", *R.TASK_FIELDS).agg(F.min("timestamp_completed").alias("finished_at"))
    return first.where(F.col("finished_at") < midnight(p.as_of))


def roster_history(t: CourseTables, p: CourseParams) -> DataFrame:
    """One row per roster learner and longest run of days with the same furthest task.

    Covers the days from the learner's start to the day before ``as_of``; ``from_day`` and ``to_day``
    are both included. The task's columns are null for days before the first finished task. Tasks
    finished before the start count from the start on; ticks without a time never count.
    """
    last = F.lit(p.as_of - dt.timedelta(days=1))
    learners = R.roster_members(t, p).select("user_id", F.to_date("start_date_iso").alias("start"))
    ranks = R.project_rank(t, p).select("project_name", "project_idx")
    done = finished_tasks(t, p).join(broadcast_if_small(ranks), "project_name", "left")
    task = F.struct(*ORDER, "project_name", "milestone", "task")
    furthest = done.groupBy("user_id", F.to_date("finished_at").alias("day")).agg(F.max(task).alias("best"))

    # The start is a day without a finished task, so every learner has at least one row.
    known = learners.join(furthest, "user_id").select("user_id", F.greatest("day", "start").alias("day"), "best")
    starts = learners.select("user_id", F.col("start").alias("day"), F.lit(None).cast(known.schema["best"].dataType).alias("best"))
    days = known.unionAll(starts).groupBy("user_id", "day").agg(F.max("best").alias("best"))

    by_day = Window.partitionBy("user_id").orderBy("day")
    so_far = F.max("best").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("best")
    reached = days.select("user_id", "day", so_far)
    same = F.col("best").eqNullSafe(F.lag("best").over(by_day)) & (F.row_number().over(by_day) > 1)
    runs = reached.withColumn("same", same).where(~F.col("same"))
    to_day = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last)
    return runs.select(
        "user_id", F.col("day").alias("from_day"), to_day.alias("to_day"),
        "best.task_id", "best.project_name", "best.milestone", "best.task",
    )


def progress_on(history: DataFrame, day: dt.date) -> DataFrame:
    """Each learner's furthest task at the end of ``day``, for those who had started by then."""
    return history.where(F.lit(day).between(F.col("from_day"), F.col("to_day"))).drop("from_day", "to_day")

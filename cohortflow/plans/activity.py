"""When learners study, and how many of them do, from their quiz attempts and task completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.sources.tables import CourseTables

BREAK_MINUTES = 30
# Each weekly summary keeps 2 ** 14 counters (16 KB): a standard error of 0.8 %.
SKETCH_BITS = 14


def _moments(t: CourseTables) -> DataFrame:
    """Every time a learner did something: ``user_id``, ``at``, and the ``quiz_id`` or ``task_id`` it was."""
    attempts = t.quiz_attempts.select(
        "user_id", F.explode(F.array("landed_at", "submitted_at")).alias("at"), "quiz_id", F.lit(None).cast("bigint").alias("task_id")
    )
    ticks = t.task_completions.select(
        "user_id", F.col("timestamp_completed").alias("at"), F.lit(None).cast("bigint").alias("quiz_id"), "task_id"
    )
    return attempts.unionAll(ticks).where(F.col("user_id").isNotNull() & F.col("at").isNotNull())


def study_sessions(t: CourseTables, break_minutes: int = BREAK_MINUTES) -> DataFrame:
    """Each learner's stretches of activity without a break of more than ``break_minutes``.

    Returns ``user_id, started_at, ended_at`` and the number of different ``quizzes`` and ``tasks``.
    Repeated rows change nothing.

    Moments within one slot of the clock as long as the break belong together anyway. They are
    merged first, in the tasks that read them, so a learner with any number of rows has at most one
    row for each slot of the calendar when sessions are formed.
    """
    slot = F.window("at", f"{break_minutes} minutes").start
    slots = _moments(t).groupBy("user_id", slot.alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"),
        # Both are limited by the number of quizzes and tasks of the course.
        F.collect_set("quiz_id").alias("quizzes"), F.collect_set("task_id").alias("tasks"),
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first"))
    begins = F.coalesce(pause > break_minutes * 60_000_000, F.lit(True)).cast("int")
    numbered = slots.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_order))
    different = lambda sets: F.size(F.array_distinct(F.flatten(F.collect_list(sets)))).cast("bigint").alias(sets)
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), different("quizzes"), different("tasks")
    )
    return sessions.drop("session")


def weekly_learners(t: CourseTables, bits: int = SKETCH_BITS) -> DataFrame:
    """One row per week (its Monday) with ``learners``, a mergeable sketch of who was active.

    A week's sketch is always merged from two halves. Merged sketches are estimated from their
    counters alone, so the numbers don't depend on the order in which rows arrive.
    """
    active = t.quiz_attempts.select("user_id", F.col("landed_at").alias("at")).unionAll(
        t.task_completions.select("user_id", F.col("timestamp_completed").alias("at"))
    ).where(F.col("user_id").isNotNull() & F.col("at").isNotNull())
    week = F.date_sub(F.next_day(F.to_date("at"), "Mon"), 7).alias("week")
    halves = active.groupBy(week, F.pmod(F.xxhash64("user_id"), F.lit(2)).alias("half"))
    sketches = halves.agg(F.hll_sketch_agg("user_id", bits).alias("learners"))
    return sketches.groupBy("week").agg(F.hll_union_agg("learners").alias("learners"))


def learners_by_range(weeks: DataFrame) -> DataFrame:
    """The number of different learners in every range of ``weeks`` (see ``weekly_learners``).

    Returns ``first_week, last_week, learners``. Ranges with the same first week grow by one week
    after another, so each merge adds a single stored sketch.
    """
    firsts = weeks.select(F.col("week").alias("first_week"))
    reached = firsts.join(F.broadcast(weeks), F.col("week") >= F.col("first_week"))  # few rows: one per week
    growing = Window.partitionBy("first_week").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    merged = reached.select("first_week", F.col("week").alias("last_week"), F.hll_union_agg("learners").over(growing).alias("learners"))
    return merged.select("first_week", "last_week", _estimate("learners").alias("learners"))


def _estimate(sketch: str) -> Column:
    return F.hll_sketch_estimate(sketch).cast("double")

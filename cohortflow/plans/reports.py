"""Reports over everyone's work: how long milestones take, and how hard quizzes are.

Both cover all learners who ever worked on the course, not only today's roster, so that
instructors can compare the plan with what happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.ranking import ordered_position
from cohortflow.plans.roster import completed_tasks, task_catalog
from cohortflow.session import materialize
from cohortflow.sources.tables import CourseTables


def milestone_pace_report(t: CourseTables) -> DataFrame:
    """Per milestone: learners who started, finished and can be timed, and their median days.

    A learner's days run from the first to the last of the milestone's tasks, each at its
    earliest completion. Milestones that nobody began are listed too. The median is exact: most
    learners share a few early milestones, so it is read from ranks that many tasks work out
    instead of gathering a milestone's times in one.
    """
    catalog = task_catalog(t)
    plan = catalog.groupBy(
        "milestone_id", "project_name", "milestone", "milestone_idx", F.col("duration").alias("planned_days")
    ).agg(F.count(F.lit(1)).alias("_tasks"))

    done = completed_tasks(t).groupBy("user_id", "task_id").agg(F.min("timestamp_completed").alias("_at"))
    per_learner = (
        done.join(F.broadcast(catalog.select("task_id", "milestone_id")), "task_id")
        .groupBy("milestone_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("_done"), F.count("_at").alias("_timed"),
            F.min("_at").alias("_first"), F.max("_at").alias("_last"),
        )
        .join(F.broadcast(plan.select("milestone_id", "planned_days", "_tasks")), "milestone_id")
    )
    seconds = (F.col("_last") - F.col("_first")).cast("interval second").cast("decimal(18,6)").cast("double")
    learners = materialize(
        per_learner.select(
            "milestone_id", "user_id", "planned_days", (F.col("_done") == F.col("_tasks")).alias("_finished"),
            F.when(F.col("_timed") == F.col("_tasks"), seconds / 86400).alias("days"),
        )
    )
    counts = learners.groupBy("milestone_id").agg(
        F.count(F.lit(1)).alias("started"), F.count_if("_finished").alias("finished"), F.count("days").alias("timed"),
        F.count_if(F.col("days") > F.col("planned_days")).alias("over_plan"),
    )
    ranked = ordered_position(
        learners.where("days is not null").select("milestone_id", "user_id", "days"),
        [F.col("days").asc(), F.col("user_id").asc()], by=["milestone_id"], size_name="_timed",
    )
    middle = ranked.where((2 * F.col("position")).between(F.col("_timed"), F.col("_timed") + 2))
    medians = middle.groupBy("milestone_id").agg(F.avg("days").alias("median_days"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return plan.join(counts, "milestone_id", "left").join(medians, "milestone_id", "left").select(
        "milestone_id", "project_name", "milestone", "milestone_idx", "planned_days",
        number("started"), number("finished"), number("timed"), "median_days", number("over_plan"),
    )


def quiz_difficulty_report(t: CourseTables) -> DataFrame:
    """Per quiz: learners, attempts, and the mean first and best scores.

    Repeated rows count once. Scores outside 0 to 1 are no scores, but their rows are attempts.
    """
    # Spread by learner and quiz, so that one shuffle serves both the repeats and the sums.
    attempts = t.quiz_attempts.repartition("quiz_id", "user_id").distinct()
    score = F.when(F.col("score").between(0, 1), F.col("score"))
    first = F.when(F.col("attempt_idx") == 1, score)
    per_learner = attempts.groupBy("quiz_id", "user_id").agg(
        F.count(F.lit(1)).alias("_attempts"), F.count_if(F.col("submitted_at").isNull()).alias("_open"),
        F.sum(first).alias("_first"), F.count(first).alias("_firsts"), F.max(score).alias("_best"),
    )
    quizzes = per_learner.groupBy("quiz_id").agg(
        F.count("user_id").alias("learners"), F.sum("_attempts").alias("attempts"), F.sum("_open").alias("unsubmitted"),
        F.try_divide(F.sum("_first"), F.sum("_firsts")).alias("first_score"), F.avg("_best").alias("best_score"),
    )
    listed = F.array_sort(F.collect_list(F.struct("idx", "id", "name")))
    lessons = t.course_lessons.groupBy("quiz_id").agg(F.transform(listed, lambda x: x["name"]).alias("lessons"))
    return quizzes.join(F.broadcast(lessons), "quiz_id", "left").select(
        "quiz_id", F.coalesce("lessons", F.array().cast("array<string>")).alias("lessons"), "learners", "attempts",
        "unsubmitted", "first_score", "best_score",
    )

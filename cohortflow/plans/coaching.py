"""Who needs a hand: learners who have gone quiet, and a peer who can help with the next task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.config import CourseParams
from cohortflow.functions.dates import epoch_to_ntz, midnight
from cohortflow.functions.text import display_name
from cohortflow.operators.ranking import ordered_position
from cohortflow.plans.roster import completed_tasks, roster_members, task_catalog
from cohortflow.session import materialize
from cohortflow.sources.tables import CourseTables

QUIET_DAYS = 14
LEARNERS_PER_MENTOR = 3


# ---------------------------------------------------------------- quiet learners


def quiet_learners(t: CourseTables, p: CourseParams, days: int = QUIET_DAYS) -> DataFrame:
    """Roster learners without a quiz, a ticked task or a chat message for ``days`` days or more.

    The days count from the last sign of activity or the learner's start, whichever is later, to
    ``as_of``. Later and undated signs are ignored. Each table is reduced to one row per person
    before it is joined, so it doesn't matter how much one of them writes.
    """
    now = midnight(p.as_of)
    members = materialize(roster_members(t, p))

    def last(rows: DataFrame, key: str, at: str) -> DataFrame:
        return rows.where(F.col(at) < now).groupBy(key).agg(F.max(at).alias("at"))

    chats = last(t.chat_messages.select(F.col("user").alias("slack_id"), epoch_to_ntz("ts").alias("at")), "slack_id", "at")
    signs = [
        last(t.quiz_attempts, "user_id", "landed_at"),
        last(t.quiz_attempts, "user_id", "submitted_at"),
        last(t.task_completions, "user_id", "timestamp_completed"),
        members.select("user_id", "slack_id").join(chats, "slack_id").select("user_id", "at"),
    ]
    seen = reduce(DataFrame.unionAll, signs).groupBy("user_id").agg(F.max("at").alias("last_seen"))
    quiet_for = now - F.greatest("last_seen", "start_date_iso")
    return (
        members.join(seen, "user_id", "left")
        .withColumn("quiet_days", F.extract(F.lit("DAY"), quiet_for).cast("bigint"))
        .where(F.col("quiet_days") >= days)
        .select("user_id", display_name().alias("name"), "email", "slack_id", "project_name", "last_seen", "quiet_days")
    )


# ---------------------------------------------------------------- mentors


def next_tasks(t: CourseTables, p: CourseParams) -> DataFrame:
    """Per roster learner the ``done`` task ids and the first task of their project still to do.

    ``task_id`` and ``task`` are null for those who have done them all. The curriculum bounds the
    length of ``done``.
    """
    in_order = F.sort_array(F.collect_list(F.struct("milestone_idx", "task_idx", "task_id", "task")))
    plans = task_catalog(t).groupBy("project_name").agg(in_order.alias("plan"))
    done = completed_tasks(t).groupBy("user_id").agg(F.collect_set("task_id").alias("done"))
    people = roster_members(t, p).select("user_id", "project_name").join(done, "user_id", "left")
    people = people.withColumn("done", F.coalesce("done", F.array().cast("array<bigint>")))
    ahead = F.filter("plan", lambda step: ~F.array_contains("done", step["task_id"]))
    step = F.try_element_at(ahead, F.lit(1))
    return people.join(F.broadcast(plans), "project_name", "left").select(
        "user_id", "done", step["task_id"].alias("task_id"), step["task"].alias("task")
    )


def peer_mentors(t: CourseTables, p: CourseParams, most: int = LEARNERS_PER_MENTOR) -> DataFrame:
    """Give each learner a mentor: someone on the roster who has done the task they face next.

    Nobody mentors more than ``most`` learners. ``mentor_id`` is null only where everyone who has done
    the task is taken up. Returns ``user_id, task_id, task, mentor_id``, without learners who have
    nothing left to do.

    Most learners may wait for the same few tasks, so nothing gathers a task's learners in one place.
    Learners are numbered for each task. In each round every mentor with places left picks one task
    that still lacks mentors, and their places get the numbers after those already served. A round
    ends with every mentor of a task full or the task served, so there are at most as many rounds as
    tasks, and picking tasks in proportion to the learners who wait keeps them to a few.
    """
    people = materialize(next_tasks(t, p))
    waiting = people.where(F.col("task_id").isNotNull()).select("user_id", "task_id", "task")
    learners = ordered_position(waiting, [F.col("user_id").asc()], by=["task_id"])

    # One row per task of the curriculum that somebody faces next.
    lacking = materialize(waiting.groupBy("task_id").agg(F.count(F.lit(1)).alias("wanted")).withColumn("served", F.lit(0).cast("bigint")))
    able = people.select(F.col("user_id").alias("mentor_id"), F.explode("done").alias("task_id"))
    able = materialize(able.join(F.broadcast(lacking.select("task_id")), "task_id").withColumn("places", F.lit(most)))
    served = []
    while not able.isEmpty():
        places = materialize(_offered_places(able, lacking, most, len(served)))
        served.append(places)
        given = places.groupBy("task_id").agg(F.count(F.lit(1)).alias("given"))
        lacking = lacking.join(F.broadcast(given), "task_id", "left").select(
            "task_id", "wanted", (F.col("served") + F.coalesce("given", F.lit(0))).alias("served")
        )
        lacking = materialize(lacking.where("served < wanted"))
        busy = places.groupBy("mentor_id").agg(F.count(F.lit(1)).cast("int").alias("given"))
        left = able.join(F.broadcast(lacking.select("task_id")), "task_id", "left_semi").join(busy, "mentor_id", "left")
        left = left.withColumn("places", F.col("places") - F.coalesce("given", F.lit(0))).drop("given")
        able = materialize(left.where("places > 0"))
    if not served:
        return learners.select("user_id", "task_id", "task", F.lit(None).cast("string").alias("mentor_id"))
    pairs = reduce(DataFrame.unionAll, served)
    return learners.join(pairs, ["task_id", "position"], "left").select("user_id", "task_id", "task", "mentor_id")


def _offered_places(able: DataFrame, lacking: DataFrame, most: int, turn: int) -> DataFrame:
    """The places of one round as ``task_id, position, mentor_id``, up to the learners who wait.

    Everyone who picked a task gets a first learner before anyone gets a second.
    """
    # The smallest of these draws falls on a task in proportion to how many learners wait for it.
    chance = (F.pmod(F.xxhash64("mentor_id", "task_id", F.lit(turn)), F.lit(1 << 32)) + 1) / float((1 << 32) + 1)
    draw = -F.log(chance) / (F.col("wanted") - F.col("served"))
    options = able.join(F.broadcast(lacking), "task_id")
    picked = options.groupBy("mentor_id").agg(
        F.min_by(F.struct("task_id", "places", "wanted", "served"), F.struct(draw, "task_id")).alias("pick")
    )
    turns = F.sequence(most - F.col("pick.places") + 1, F.lit(most))
    places = picked.select("mentor_id", "pick.task_id", "pick.wanted", "pick.served", F.explode(turns).alias("nth"))
    numbered = ordered_position(places, [F.col("nth").asc(), F.col("mentor_id").asc()], by=["task_id"])
    return numbered.withColumn("position", F.col("position") + F.col("served")).where("position <= wanted").select(
        "task_id", "position", "mentor_id"
    )

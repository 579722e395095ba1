"""Breakout rooms for several sessions in which learners keep meeting new people at a similar stage.

Every session keeps the rooms of its own seating plan: their numbers, sizes and groups. Only who
sits where changes, and only among neighbours: the rooms are taken in blocks of consecutive ones,
and each block's learners are dealt anew so that as few as possible sit with someone they have
already met. A block has a fixed size, so any group, however large, is many small pieces of work.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from random import Random

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.config import CourseParams
from cohortflow.plans import rooms as M
from cohortflow.plans import roster as R
from cohortflow.session import materialize, ship_package
from cohortflow.sources.tables import CourseTables

# Learners of one room are less than this many places apart in the seating plan.
REACH = 200
# What a seating plan needs to know of a learner.
SEATING_COLUMNS = ["user_id", "group_name", "project_idx", "milestone_idx", "task_idx", "lesson_idx"]
SEATED = "user_id string, group_name string, room long, repeats long, mates array<string>"


def session_days(last: dt.date, count: int = 5) -> list[dt.date]:
    """The last ``count`` weekdays up to ``last``, oldest first."""
    days = (last - dt.timedelta(days=n) for n in range(2 * count + 2))
    return sorted([day for day in days if day.weekday() < 5][:count])


def deal_anew(learners: list[str], sizes: list[int], met: dict[str, set[str]], seed: str) -> list[list[str]]:
    """Put ``learners`` into rooms of ``sizes`` so that few of them sit with someone in ``met``.

    The same arguments give the same rooms.
    """
    left = sorted(learners)
    Random(seed).shuffle(left)
    known = lambda one, others: sum(other in met.get(one, ()) for other in others)
    rooms: list[list[str]] = []
    for size in sizes:
        room: list[str] = []
        for _ in range(size):
            best = min(range(len(left)), key=lambda i: (known(left[i], room), i))
            room.append(left.pop(best))
        rooms.append(room)
    # The last rooms took who was left; swap those who have met as long as that helps.
    for room in rooms:
        for seat, one in enumerate(room):
            rest = room[:seat] + room[seat + 1 :]
            if not known(one, rest):
                continue
            swaps = (
                (known(other, rest) + known(one, there[:at] + there[at + 1 :])
                 - known(one, rest) - known(other, there[:at] + there[at + 1 :]), i, at)
                for i, there in enumerate(rooms) if there is not room
                for at, other in enumerate(there)
            )
            gain, i, at = min(swaps, default=(0, 0, 0))
            if gain < 0:
                room[seat], rooms[i][at] = rooms[i][at], one
    return rooms


def _block(rows: pd.DataFrame, day: str) -> pd.DataFrame:
    """One block's learners in their new rooms."""
    met = {user: set(mates) for user, mates in zip(rows["user_id"], rows["met"]) if mates is not None}
    sizes = rows.groupby("room").size().sort_index()
    dealt = deal_anew(rows["user_id"].tolist(), sizes.tolist(), met, f"{day}/{sizes.index[0]}")
    found = [
        (user, rows["group_name"].iloc[0], room, sum(other in met.get(user, ()) for other in members),
         [other for other in members if other != user])
        for room, members in zip(sizes.index, dealt)
        for user in members
    ]
    return pd.DataFrame(found, columns=["user_id", "group_name", "room", "repeats", "mates"])


def rotating_rooms(t: CourseTables, p: CourseParams, days: Sequence[dt.date]) -> DataFrame:
    """One row per day and roster learner of that day: ``day, user_id, group_name, room, repeats``.

    ``repeats`` counts the others in the room whom the learner met on an earlier one of ``days``.
    """
    ship_package(t.spark)
    # Blocks have this many rooms or more, but fewer than twice as many; the last room may be larger.
    least = max(1, (REACH - p.group_size) // (2 * p.group_size))
    progress = R.stored_progress(t, p)
    done: list[DataFrame] = []
    for day in sorted(days):
        today = replace(p, as_of=day)
        roster = M.grouped(R.learner_roster(t, today, progress), today).select(*SEATING_COLUMNS)
        seated = materialize(M.seating(materialize(roster), today).select("user_id", "group_name", "room", "local_room"))
        rooms = seated.groupBy("group_name").agg((F.max("local_room") + 1).alias("rooms")).withColumnRenamed("group_name", "_group")
        block = F.least(F.floor(F.col("local_room") / least), F.greatest(F.floor(F.col("rooms") / least), F.lit(1)) - 1)
        blocks = seated.join(rooms, F.col("group_name").eqNullSafe(F.col("_group"))).select(
            "user_id", "group_name", "room", block.alias("block")
        )
        if done:
            earlier = reduce(DataFrame.unionAll, done).select("user_id", "mates")
            met = earlier.groupBy("user_id").agg(F.flatten(F.collect_list("mates")).alias("met"))  # a few for each day
            blocks = blocks.join(met, "user_id", "left")
        else:
            blocks = blocks.withColumn("met", F.lit(None).cast("array<string>"))
        dealt = blocks.groupBy("group_name", "block").applyInPandas(lambda rows: _block(rows, str(day)), SEATED)
        done.append(materialize(dealt.select(F.lit(day).alias("day"), "*")))
    return reduce(DataFrame.unionAll, done).drop("mates")

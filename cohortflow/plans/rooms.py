"""Breakout rooms: cut each group's ordered learners into fixed-size rooms and number them.

Groups are few and can be very uneven, so positions come from ``ordered_position``
(range-partitioned, never one task per group) and room arithmetic is per row. The
only tables that are ordered as a whole are one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.config import CourseParams
from cohortflow.functions.text import capitalize_first, display_name
from cohortflow.operators.grouping import chunk_with_tail_merge, group_offsets, number_rooms
from cohortflow.operators.ranking import broadcast_if_small, null_safe_join, ordered_position
from cohortflow.plans.roster import roster_sort


def cohort_label(start_date: F.Column, p: CourseParams) -> F.Column:
    """A cohort start label's alias, or the label itself when it has none."""
    if not p.cohort_aliases:
        return start_date
    aliases = F.create_map(*[x for k, v in p.cohort_aliases.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(aliases, start_date), start_date)


def with_cohort_group(roster: DataFrame, p: CourseParams) -> DataFrame:
    """The roster with ``group_name`` replaced by the learner's cohort (no fold)."""
    return roster.withColumn("group_name", cohort_label(F.col("start_date"), p))


def grouped(roster: DataFrame, p: CourseParams) -> DataFrame:
    """The roster with the room groups that ``p.by`` asks for: folded projects or cohorts."""
    return with_cohort_group(roster, p) if p.by == "cohort" else roster


def chunked(roster: DataFrame, p: CourseParams, keep: Sequence[str] = ()) -> DataFrame:
    """Zero-based position in roster order within each group, local room and seat.

    The roster's columns in ``keep`` come along, which spares joining them again.
    """
    cols = roster.select("user_id", "group_name", "project_idx", "milestone_idx", "task_idx", "lesson_idx", *keep)
    positioned = ordered_position(cols, roster_sort(), by=["group_name"], start=0, size_name="_group_n")
    return chunk_with_tail_merge(positioned, "position", "_group_n", p.group_size).select(
        "user_id", "group_name", "position", "local_room", "seat", *keep
    )


def room_numbers(chunks: DataFrame, p: CourseParams) -> DataFrame:
    """Global room number and size per (group, local room)."""
    return number_rooms(chunks, "group_name", p.first_room, nulls_last=True).select(
        "group_name", "local_room", "room", "size"
    )


def seating(roster: DataFrame, p: CourseParams, keep: Sequence[str] = ()) -> DataFrame:
    """Room and seat per roster learner, with the local room and the learners of earlier groups.

    Every room but the last of a group is full, so the learners before a room are
    ``group_start + local_room * group_size``; report rows need no further sort.
    """
    chunks = chunked(roster, p, keep)
    per_room = chunks.groupBy("group_name", "local_room").agg(F.count(F.lit(1)).alias("size"))
    groups = group_offsets(per_room, "group_name", p.first_room, nulls_last=True)
    seated = null_safe_join(chunks, broadcast_if_small(groups), ["group_name"])
    seated = seated.withColumn("room", (F.col("_base") + F.col("local_room")).cast("bigint"))
    return seated.select(
        "user_id", "group_name", "room", "seat", "position", "local_room", F.col("group_start").cast("bigint"),
        *keep,
    )


def seat_learners(roster: DataFrame, p: CourseParams) -> DataFrame:
    """Room and seat per roster learner: user_id, group_name, room, seat, position."""
    return seating(roster, p).select("user_id", "group_name", "room", "seat", "position")


def rooms_by_cohort(roster: DataFrame, p: CourseParams) -> DataFrame:
    """Rooms formed by cohort; a learner without a cohort label joins the last group."""
    seated = seating(with_cohort_group(roster, p), p, ["project_name"])
    return seated.select("user_id", "group_name", "project_name", "room", "seat", "position")


def extra_room(roster: DataFrame, rooms: DataFrame, p: CourseParams) -> DataFrame:
    """Learner count, the Thursday extra room, and the first room number not in use."""
    # Two one-row aggregates stacked and folded into one row (no cross join needed).
    counts = roster.agg(F.count(F.lit(1)).alias("learners"))
    top = rooms.agg(F.max("room").alias("_max"))
    both = counts.unionByName(top, allowMissingColumns=True).agg(
        F.max("learners").alias("learners"), F.max("_max").alias("_max")
    )
    return both.select(
        F.col("learners").cast("bigint").alias("learners"),
        (F.floor(F.col("learners") / F.lit(p.group_size)) + 1).cast("bigint").alias("extra_room"),
        F.coalesce(F.col("_max") + 1, F.lit(p.first_room)).cast("bigint").alias("first_free_room"),
    )


def member_cards(seated: DataFrame, roster: DataFrame) -> DataFrame:
    """Member fields used in messages and checklists, names capitalized."""
    r = roster.select(
        "user_id", "first_name", "last_name", "preferred_name", "email", "slack_id", "lesson", "milestone", "task",
        "project_name",
    )
    joined = seated.select("user_id", "room", "seat", "group_name").join(r, "user_id")
    return joined.select(
        "user_id", "room", "seat",
        capitalize_first("first_name").alias("name"),
        capitalize_first("last_name").alias("last_name"),
        capitalize_first("preferred_name").alias("preferred_name"),
        "email", "slack_id", "lesson", "milestone", "task", "project_name", "group_name",
    )


def room_mix(seated: DataFrame, roster: DataFrame) -> DataFrame:
    """Per room: distinct projects, and when mixed the size of the last-named project."""
    per = seated.select("user_id", "room").join(roster.select("user_id", "project_name"), "user_id")
    counts = per.groupBy("room", "project_name").agg(F.count(F.lit(1)).alias("n"))
    rooms = counts.groupBy("room").agg(
        F.count("project_name").alias("n_projects"),
        F.max_by("n", "project_name").alias("_last_n"),
    )
    return rooms.select(
        F.col("room").cast("bigint"),
        F.col("n_projects").cast("bigint"),
        F.when(F.col("n_projects") > 1, F.col("_last_n")).otherwise(F.lit(0)).cast("bigint").alias("last_project_size"),
    )


def room_member_order(seated: DataFrame, roster: DataFrame) -> DataFrame:
    """Member order in each room: mixed rooms by project descending, others by preferred name.

    Keeps the columns of both tables; the group is that of the seating.
    """
    per = seated.join(roster.drop("group_name"), "user_id")
    room_w = Window.partitionBy("room")
    mixed = F.size(F.collect_set("project_name").over(room_w)) > 1
    per = per.withColumn("mixed", mixed)
    order = Window.partitionBy("room").orderBy(
        F.when(F.col("mixed"), F.col("project_name")).desc_nulls_last(),
        F.when(~F.col("mixed"), capitalize_first("preferred_name")).asc_nulls_first(),
        F.col("seat").asc(),
    )
    return per.withColumn("member_pos", F.row_number().over(order).cast("bigint"))


def named_members(seated: DataFrame, roster: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every seated learner with the name to use and the roster's columns in ``keep``."""
    return seated.select("user_id", "group_name", "room", "seat").join(
        roster.select("user_id", display_name().alias("display_name"), *keep), "user_id"
    )


def with_roommates(people: DataFrame) -> DataFrame:
    """Add ``roommate_ids`` and ``roommate_names``, the others in the room in seat order."""
    # A room holds at most group_size + group_size // 2 learners, so the window is small.
    in_room = Window.partitionBy("room").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    joined = people.withColumn(
        "_members", F.array_sort(F.collect_list(F.struct("seat", "user_id", "display_name")).over(in_room))
    )
    others = F.filter("_members", lambda m: m["user_id"] != F.col("user_id"))
    return joined.withColumns(
        {
            "roommate_ids": F.transform(others, lambda m: m["user_id"]),
            "roommate_names": F.transform(others, lambda m: m["display_name"]),
        }
    ).drop("_members")


def roommates(seated: DataFrame, roster: DataFrame) -> DataFrame:
    """For each learner, the other members of the room in seat order (ids and names)."""
    return with_roommates(named_members(seated, roster)).select(
        "user_id", F.col("room").cast("bigint"), "roommate_ids", "roommate_names"
    )

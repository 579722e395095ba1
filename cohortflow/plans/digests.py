"""Digests: one text per group listing its rooms, and the week's agenda per chat channel.

A group digest would grow with the group, so it is paged: each page covers at most
``digest_rooms_per_page`` rooms, and a room holds at most ``group_size + group_size // 2``
members, so every collected list is bounded. The channel digest renders the week's
agenda once and joins it to every channel on the week's first day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.config import CourseParams
from cohortflow.functions.text import dashes_if_null, display_name, pick, stable_index
from cohortflow.plans import agenda as A


def group_digest(
    seated: DataFrame, roster: DataFrame, calendar: DataFrame, p: CourseParams, staff: bool = False
) -> DataFrame:
    """Per group and page of rooms: a greeting, the day's agenda, then one line per room.

    ``seated`` is ``rooms.seating``. Members are listed by display name in seat order;
    the staff variant adds each member's lesson. Columns: group_name, page, first_room,
    last_room, n_rooms, text.
    """
    w = p.wording
    people = seated.select("user_id", "group_name", "room", "seat", "local_room").join(
        roster.select("user_id", display_name().alias("_name"), "lesson"), "user_id"
    )
    entry = F.concat(F.col("_name"), F.lit(" ("), dashes_if_null("lesson"), F.lit(")")) if staff else F.col("_name")
    rooms = people.groupBy("group_name", "room", "local_room").agg(
        F.array_sort(F.collect_list(F.struct("seat", entry.alias("e")))).alias("_m")
    )
    line = F.replace(
        F.replace(F.lit(w.room_line), F.lit("{room}"), F.col("room").cast("string")),
        F.lit("{names}"),
        F.array_join(F.transform("_m", lambda m: m["e"]), ", "),
    )
    rooms = rooms.withColumn("page", F.floor(F.col("local_room") / F.lit(p.digest_rooms_per_page)).cast("bigint"))
    pages = rooms.groupBy("group_name", "page").agg(
        F.array_sort(F.collect_list(F.struct("room", line.alias("line")))).alias("_l"),
        F.min("room").alias("first_room"),
        F.max("room").alias("last_room"),
        F.count(F.lit(1)).alias("n_rooms"),
    )
    agenda = A.agenda_text(calendar, p).select("as_of", F.col("text").alias("_agenda"))
    group_day = F.concat(F.coalesce("group_name", F.lit("")), F.lit("|" + p.as_of.isoformat()))
    greeting = F.replace(
        pick(w.group_greetings, stable_index(group_day, len(w.group_greetings))),
        F.lit("{group}"),
        F.coalesce("group_name", F.lit("---")),
    )
    text = F.concat(
        greeting, F.lit("\n"), F.col("_agenda"), F.array_join(F.transform("_l", lambda x: x["line"]), "\n")
    )
    joined = pages.withColumn("as_of", F.lit(p.as_of)).join(F.broadcast(agenda), "as_of", "left")
    return joined.select(
        "group_name", "page", F.col("first_room").cast("bigint"), F.col("last_room").cast("bigint"),
        F.col("n_rooms").cast("bigint"), text.alias("text"),
    )


def week_of(day: dt.date) -> list[dt.date]:
    """Monday to Sunday of the week containing ``day``."""
    monday = day - dt.timedelta(days=day.weekday())
    return [monday + dt.timedelta(days=i) for i in range(7)]


def channel_digest(chat: DataFrame, calendar: DataFrame, p: CourseParams, freq: str = "weekly") -> DataFrame:
    """Per chat channel: the agenda of ``as_of`` (daily) or of its Monday-to-Sunday week (weekly).

    Each day is one section: a heading with the weekday and date, then that day's
    agenda. Columns: channel, week_start, n_days, text.
    """
    if freq not in ("daily", "weekly"):
        raise ValueError(f"freq must be 'daily' or 'weekly', not {freq!r}")
    days = week_of(p.as_of) if freq == "weekly" else [p.as_of]
    heading = F.replace(F.lit(p.wording.week_day_heading), F.lit("{day}"), F.date_format("as_of", "EEEE d MMMM yyyy"))
    per_day = A.agenda_text(calendar, p, days).select("as_of", F.concat(heading, F.lit("\n"), "text").alias("section"))
    week = per_day.withColumn("week_start", F.lit(days[0])).groupBy("week_start").agg(
        F.array_sort(F.collect_list(F.struct("as_of", "section"))).alias("_s")
    )
    week = week.select(
        "week_start",
        F.size("_s").cast("bigint").alias("n_days"),
        F.array_join(F.transform("_s", lambda x: x["section"]), "\n").alias("text"),
    )
    channels = chat.select("channel").distinct().withColumn("week_start", F.lit(days[0]))
    return channels.join(F.broadcast(week), "week_start").select("channel", "week_start", "n_days", "text")

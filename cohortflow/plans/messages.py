"""Personal agenda messages, their delivery routes, and the attendance checklist.

Rooms hold at most ``group_size + group_size // 2`` learners, so collecting a room's
members into an array is bounded. The day's agenda is one row per date and joins
to learners on the date; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.config import CourseParams
from cohortflow.functions.text import capitalize_first, dashes_if_null, display_name, name_list, pick, stable_index
from cohortflow.operators.grouping import run_spans
from cohortflow.plans.rooms import named_members, with_roommates


def delivery_routing(roster: DataFrame, p: CourseParams) -> DataFrame:
    """Route per learner: 'suppressed' if listed, 'send' to a 'U' chat ID, else 'manual'."""
    return _routes(roster, _suppressed(p))


def _suppressed(p: CourseParams) -> F.Column:
    return F.col("slack_id").isin(sorted(set(p.suppressed))) if p.suppressed else F.lit(False)


def suppressed_routes(roster: DataFrame, suppressions: DataFrame) -> DataFrame:
    """``delivery_routing`` with the chat IDs that get no message taken from a table.

    IDs are compared as written, so case and spaces count; nulls in the table match nobody.
    """
    listed = suppressions.select("slack_id").distinct().withColumn("_listed", F.lit(True))
    return _routes(roster.join(listed, "slack_id", "left"), F.coalesce("_listed", F.lit(False)))


def _routes(roster: DataFrame, listed: F.Column) -> DataFrame:
    return _with_route(roster, listed).select("user_id", "slack_id", "route", "channel")


def _with_route(people: DataFrame, listed: F.Column) -> DataFrame:
    """``people`` with ``route``, and ``channel`` where the message is sent."""
    route = F.when(listed, "suppressed").when(F.col("slack_id").startswith("U"), "send").otherwise("manual")
    return people.withColumn("route", route).withColumn(
        "channel", F.when(F.col("route") == "send", F.col("slack_id"))
    )


def greeting_index(p: CourseParams) -> F.Column:
    """Which greeting a learner gets today."""
    key = F.concat(F.col("user_id"), F.lit("|" + p.as_of.isoformat()))
    return stable_index(key, len(p.wording.greetings))


def _greeting(name: str, p: CourseParams) -> F.Column:
    """The greeting numbered ``greeting_idx``, addressed to the column ``name``."""
    return F.replace(pick(p.wording.greetings, F.col("greeting_idx")), F.lit("{name}"), F.col(name))


def greeting_choice(roster: DataFrame, p: CourseParams) -> DataFrame:
    """The greeting index and the greeting filled with the learner's display name."""
    chosen = roster.select("user_id", greeting_index(p).alias("greeting_idx"), display_name().alias("_name"))
    return chosen.select("user_id", "greeting_idx", _greeting("_name", p).alias("greeting"))


def weekday_notice(extra: DataFrame, p: CourseParams) -> DataFrame:
    """One row for ``as_of``: weekday (Monday 0), notice kind, Thursday room and sentence."""
    w = p.wording
    weekday = p.as_of.weekday()
    kind = {1: "office_hours", 3: "coding_room"}.get(weekday)
    room = F.col("extra_room") if kind == "coding_room" else F.lit(None).cast("bigint")
    if kind == "office_hours":
        notice = F.lit(w.office_hours_notice)
    elif kind == "coding_room":
        notice = F.replace(F.lit(w.coding_room_notice), F.lit("{room}"), F.col("extra_room").cast("string"))
    else:
        notice = F.lit(None).cast("string")
    return extra.select(
        F.lit(p.as_of).alias("as_of"),
        F.lit(weekday).cast("bigint").alias("weekday"),
        F.lit(kind).cast("string").alias("kind"),
        room.cast("bigint").alias("room"),
        notice.alias("notice"),
    )


def names_text(mates: DataFrame) -> DataFrame:
    """Roommates' names as one phrase: 'A', 'A and B', 'A, B, and C'; null when alone."""
    return mates.select("user_id", name_list("roommate_names").alias("names_text"))


def personal_messages(
    seated: DataFrame, roster: DataFrame, agenda: DataFrame, notice: DataFrame, p: CourseParams
) -> DataFrame:
    """One message per seated learner: greeting, room, roommates, agenda, notice, footer.

    Also names the learner's group and project. The roster is joined once; everything else about
    a learner follows from that row and from the others in the room.
    """
    w = p.wording
    people = with_roommates(named_members(seated, roster, ["slack_id", "project_name"]))
    people = (
        _with_route(people, _suppressed(p))
        .withColumn("greeting_idx", greeting_index(p))
        .withColumn("names_text", name_list("roommate_names"))
        .withColumn("as_of", F.lit(p.as_of))
    )
    day = agenda.select("as_of", F.col("text").alias("_agenda")).join(
        notice.select("as_of", "notice"), "as_of", "left"
    )
    # One row per day: broadcast, never a shuffle of all learners onto the date key.
    joined = people.join(F.broadcast(day), "as_of", "left")
    room_sentence = F.replace(F.lit(w.room_sentence), F.lit("{room}"), F.col("room").cast("string"))
    mates_sentence = F.when(
        F.col("names_text").isNotNull(), F.replace(F.lit(w.roommates_sentence), F.lit("{names}"), F.col("names_text"))
    )
    text = F.concat_ws(
        "\n",
        F.concat_ws(" ", _greeting("display_name", p), room_sentence, mates_sentence),
        F.col("_agenda"),
        F.col("notice"),
        F.lit(w.footer),
    )
    return joined.select(
        F.col("as_of").cast("date"), "user_id", F.col("room").cast("bigint"), "greeting_idx", "route", "channel",
        text.alias("text"), "group_name", "project_name",
    )


def checklist(member_order: DataFrame, p: CourseParams) -> DataFrame:
    """The attendance checklist: one row per learner by room, then member order.

    ``member_order`` is ``rooms.room_member_order`` over ``rooms.seating``. ``row_no``
    starts at ``first_row``; the three ticks start false and the comment empty.
    """
    before = F.col("group_start") + F.col("local_room") * F.lit(p.group_size)
    numbered = member_order.withColumn("row_no", (F.lit(p.first_row) + before + F.col("member_pos") - 1).cast("bigint"))
    return numbered.select(
        "row_no",
        "user_id",
        "group_name",
        F.col("project_name").alias("project"),
        F.col("room").cast("bigint"),
        dashes_if_null("lesson").alias("lesson"),
        dashes_if_null("milestone").alias("milestone"),
        dashes_if_null("task").alias("task"),
        dashes_if_null(capitalize_first("preferred_name")).alias("name"),
        dashes_if_null(capitalize_first("last_name")).alias("last_name"),
        dashes_if_null("email").alias("email"),
        F.lit(False).alias("present"),
        F.lit(False).alias("seen_instructor"),
        F.lit(False).alias("updated_tasks"),
        F.lit(None).cast("string").alias("comment"),
    )


def checklist_spans(sheet: DataFrame) -> DataFrame:
    """First and last row of each room, and of each run of one project within a group."""
    rooms = sheet.groupBy("group_name", "room").agg(
        F.min("row_no").cast("bigint").alias("first_row"), F.max("row_no").cast("bigint").alias("last_row")
    )
    rooms = rooms.select(
        F.lit("room").alias("kind"), "group_name", F.col("room").cast("bigint"), F.lit(None).cast("string").alias("project"),
        "first_row", "last_row",
    )
    runs = run_spans(sheet.select("group_name", "project", "row_no"), ["group_name"], "project", "row_no")
    runs = runs.select(
        F.lit("project").alias("kind"), "group_name", F.lit(None).cast("bigint").alias("room"), "project", "first_row", "last_row"
    )
    return rooms.unionByName(runs)

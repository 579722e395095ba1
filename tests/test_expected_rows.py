"""Hand-written cases for support summaries, the agenda, mixed rooms, and who is left out of the roster."""

from __future__ import annotations

import datetime as dt

from cohortflow.config import CourseParams
from cohortflow.plans import agenda as A
from cohortflow.plans import rooms as M
from cohortflow.plans import roster as R
from cohortflow.plans import support as S
from cohortflow.schemas import CALENDAR_ENTRIES, CHAT_MESSAGES
from test_roster_rules import CATALOG, T, account, assign, enrol, tables

TODAY = CourseParams(as_of=dt.date(2026, 1, 13))


def test_support_summary_counts_each_request_once(spark):
    bot = TODAY.support_bot_id
    at = lambda day, hour: str(T(2026, 1, day, hour, tzinfo=dt.timezone.utc).timestamp())
    # Made-up chat messages: channel, time, bot, text, reactions, latest reply.
    messages = [
        ("help", at(12, 0), bot, "Ann Lee (ann@example.com) asks", None, None),
        ("help", at(13, 9), bot, " Bo (bo@example.com) asks", None, None),
        ("help", at(13, 9), bot, " Bo (bo@example.com) asks", None, None),
        ("help", at(13, 8), bot, "Cy (cy@example.com) asks", [], None),
        ("help", at(13, 7), bot, "Di (di@example.com) asks", None, at(13, 8)),
        ("help", at(13, 6), None, "Ed (ed@example.com) writes himself", None, None),
        ("help", at(11, 23), bot, "Flo (flo@example.com) asked too early", None, None),
        ("help", at(14, 0), bot, "Gus (gus@example.com) asked too late", None, None),
        ("quiet", at(1, 0), None, "nothing", None, None),
    ]
    chat = spark.createDataFrame(
        [(c, ts, "U1", b, text, reactions, reply, 0) for c, ts, b, text, reactions, reply in messages], CHAT_MESSAGES
    )
    rows = {r.channel: r for r in S.support_summary(chat, TODAY).collect()}
    busy, quiet = rows["help"], rows["quiet"]
    assert (busy.total, busy.answered, busy.waiting, busy.waiting_names) == (4, 2, 2, ["Bo", "Ann Lee"])
    assert busy.summary == (
        "From 4 support requests: \n2 were answered,\n2 were not answered\n\nBo, Ann Lee are waiting for a reply"
    )
    assert (quiet.total, quiet.answered, quiet.waiting, quiet.waiting_names) == (0, 0, 0, [])


def test_agenda_lists_the_days_items_by_time(spark):
    event = lambda sheet, date, starts, name, **more: {
        "sheet": sheet, "date": date, "starts": starts, "ends": "2000", "name": name, "host": "Kim", "description": "maps"
    } | more
    entries = [
        event("Q&A", "1/13/2026", "1930", "Ask", project="Any"),
        event("Demos", "1/13/2026", "1800", "Sorting", difficulty=None),
        event("Presentations", "1/14/2026", "1700", "Another day"),
        event("Presentations", None, "1700", "No day"),
    ]
    rows = [tuple(e.get(f.name) for f in CALENDAR_ENTRIES.fields) for e in entries]
    row = A.agenda_text(spark.createDataFrame(rows, CALENDAR_ENTRIES), TODAY).first()
    first, second = (name for name, *_ in TODAY.recurring_items)
    lines = [
        "- 1800-2000: Kim hosts a demo, Sorting: Kim walks through maps in room 3 (level: ---)",
        f"- 1830-1930: {first}",
        "- 1930-2000: Q&A with Kim: ask Kim anything about maps, in room 3",
        f"- 1930-2130: {second}",
    ]
    assert (row.as_of, row.n_items, row.lines) == (TODAY.as_of, 4, lines)
    intro, *rest = row.text.split("\n")
    assert intro in TODAY.wording.agenda_intros and rest == [*lines, "", ""]


def test_mixed_rooms_list_members_by_project(spark):
    # Room 4 holds two projects, room 5 one, room 6 one and a learner without any.
    people = [
        ("1", 4, 1, "Alpha", "zoe"), ("2", 4, 2, "Beta", "yan"), ("3", 4, 3, "Beta", "abe"),
        ("4", 5, 1, "Beta", "max"), ("5", 5, 2, "Beta", "Lea"), ("6", 5, 3, "Beta", None),
        ("7", 6, 1, None, "ula"), ("8", 6, 2, "Alpha", "tom"),
    ]
    seated = spark.createDataFrame([(u, "g", room, seat) for u, room, seat, *_ in people],
                                   "user_id string, group_name string, room long, seat long")
    roster = spark.createDataFrame([(u, "g", project, name) for u, _, _, project, name in people],
                                   "user_id string, group_name string, project_name string, preferred_name string")
    mix = {r.room: (r.n_projects, r.last_project_size) for r in M.room_mix(seated, roster).collect()}
    assert mix == {4: (2, 2), 5: (1, 0), 6: (1, 0)}
    rows = sorted(M.room_member_order(seated, roster).collect(), key=lambda r: (r.room, r.member_pos))
    assert [r.user_id for r in rows] == ["2", "3", "1", "6", "5", "4", "8", "7"]


def test_everyone_outside_the_roster_has_one_reason(spark):
    t = tables(
        spark,
        learner_accounts=[account(u) for u in ("in", "none", "left", "undated", "later", "idle")] + [account("fake", last="Student")],
        enrolments=[
            enrol("in"), enrol("in", status="withdrawn"), enrol("left", status="withdrawn"), enrol("undated", start=None),
            enrol("later", start=T(2026, 1, 13)), enrol("fake"), enrol("idle"), enrol("ghost"),
        ],
        task_assignments=[assign("in", 100, "Word Guess Console Game", "Basics", "Set up", 0, 0)],
        project_enrolments=[("in", 1, True), ("idle", 1, False)],
        **CATALOG,
    )
    got = {r.user_id: r.reason for r in R.roster_exclusions(t, TODAY).collect()}
    assert got == {
        "none": "no enrolment", "left": "not enrolled", "undated": "no start date", "later": "not started",
        "fake": "placeholder", "idle": "no active project", "ghost": "no account",
    }

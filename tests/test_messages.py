"""Routes, weekday notices and message text on rows the tests build."""

from __future__ import annotations

import datetime as dt

from cohortflow.config import CourseParams
from cohortflow.plans import messages as MS


def test_routes_with_a_suppressed_list(spark):
    # Made-up chat IDs.
    roster = spark.createDataFrame(
        [("1", "U1"), ("2", "U2"), ("3", "W3"), ("4", None), ("5", "u5")], "user_id string, slack_id string"
    )
    p = CourseParams(suppressed=("U2", "U2", "W3"))
    got = {r.user_id: (r.route, r.channel) for r in MS.delivery_routing(roster, p).collect()}
    assert got == {
        "1": ("send", "U1"), "2": ("suppressed", None), "3": ("suppressed", None), "4": ("manual", None),
        "5": ("manual", None),
    }


def test_weekday_notices(spark):
    extra = spark.createDataFrame([(40, 11)], "learners long, extra_room long")
    tuesday = MS.weekday_notice(extra, CourseParams(as_of=dt.date(2026, 1, 13))).first()
    assert (tuesday.weekday, tuesday.kind, tuesday.room) == (1, "office_hours", None)
    thursday = MS.weekday_notice(extra, CourseParams(as_of=dt.date(2026, 1, 15))).first()
    assert (thursday.weekday, thursday.kind, thursday.room) == (3, "coding_room", 11)
    assert "11" in thursday.notice
    friday = MS.weekday_notice(extra, CourseParams(as_of=dt.date(2026, 1, 16))).first()
    assert (friday.kind, friday.room, friday.notice) == (None, None, None)


def test_message_parts_in_order(spark):
    p = CourseParams(as_of=dt.date(2026, 1, 15))
    seated = spark.createDataFrame([("1", "g", 7, 1), ("2", "g", 7, 2)], "user_id string, group_name string, room long, seat long")
    roster = spark.createDataFrame(
        [("1", "ann", None, "U1", "x"), ("2", "bo", "Bobby", None, "x")],
        "user_id string, first_name string, preferred_name string, slack_id string, project_name string",
    )
    agenda = spark.createDataFrame([(p.as_of, "AGENDA\n")], "as_of date, text string")
    notice = MS.weekday_notice(spark.createDataFrame([(2, 1)], "learners long, extra_room long"), p)
    rows = {r.user_id: r for r in MS.personal_messages(seated, roster, agenda, notice, p).collect()}
    text = rows["1"].text
    order = [text.index(x) for x in ("Ann", "room 7", "Bobby", "AGENDA", "room 1", p.wording.footer)]
    assert order == sorted(order)
    assert rows["1"].route == "send" and rows["2"].route == "manual" and rows["2"].channel is None

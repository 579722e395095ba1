"""Rooms that avoid earlier roommates: sizes and places as in the seating plan, few repeated pairs."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from dataclasses import replace

from cohortflow import jobs
from cohortflow.config import CourseParams
from cohortflow.plans import roster as R
from cohortflow.plans.rotation import REACH, deal_anew, rotating_rooms, session_days
from cohortflow.sources.tables import CourseTables


def test_sessions_are_weekdays():
    assert [d.day for d in session_days(dt.date(2026, 1, 13))] == [7, 8, 9, 12, 13]


def test_learners_who_met_are_kept_apart():
    people = [f"p{i}" for i in range(96)]
    met: dict[str, set[str]] = defaultdict(set)
    for day in range(8):
        rooms = deal_anew(people, [4] * 24, met, str(day))
        assert [len(r) for r in rooms] == [4] * 24 and sorted(sum(rooms, [])) == sorted(people)
        assert not any(b in met[a] for room in rooms for a in room for b in room)
        for room in rooms:
            for one in room:
                met[one] |= set(room) - {one}
    assert sorted(deal_anew(["a", "b"], [2], {"a": {"b"}, "b": {"a"}}, "x")[0]) == ["a", "b"]


def test_days_share_what_learners_have_done(spark, sf_small, monkeypatch):
    reads, original = [], R.task_progress
    monkeypatch.setattr(R, "task_progress", lambda *args: reads.append(1) or original(*args))
    t, days = CourseTables(spark, sf_small), session_days(CourseParams().as_of, 2)
    assert rotating_rooms(t, CourseParams(), days).select("day").distinct().count() == 2
    assert len(reads) == 1


def test_rotation_keeps_the_plan_of_each_day(spark, sf_medium):
    found, days = defaultdict(dict), session_days(CourseParams().as_of, 3)
    for r in rotating_rooms(CourseTables(spark, sf_medium), CourseParams(), days).collect():
        assert r.user_id not in found[r.day]
        found[r.day][r.user_id] = r
    met, repeats, pairs = defaultdict(set), Counter(), Counter()
    for day in days:
        rows = found[day]
        plan = {r.user_id: r for r in jobs.rooms_by_project(spark, sf_medium, replace(CourseParams(), as_of=day)).collect()}
        assert {u: r.group_name for u, r in rows.items()} == {u: r.group_name for u, r in plan.items()}
        assert Counter(r.room for r in rows.values()) == Counter(r.room for r in plan.values())
        groups = {r.room: r.group_name for r in plan.values()}
        size = Counter(r.group_name for r in plan.values())
        rooms = defaultdict(list)
        for user, r in rows.items():
            assert r.group_name == groups[r.room]
            rooms[r.room].append(user)
        for room, members in rooms.items():
            places = [plan[u].position for u in members]
            assert max(places) - min(places) < REACH
            for one in members:
                again = len(met[one] & set(members))
                assert rows[one].repeats == again
                if size[groups[room]] >= 100:
                    repeats[day, groups[room]] += again
                    pairs[day, groups[room]] += len(members) - 1
        for members in rooms.values():
            for one in members:
                met[one] |= set(members) - {one}
    assert pairs and all(50 * repeats[k] <= n for k, n in pairs.items())

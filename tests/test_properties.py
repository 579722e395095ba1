"""Laws of the room jobs on the small tables: one room each, no gaps, sizes, symmetric roommates, reruns."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from cohortflow import jobs


def test_rooms_laws(spark, sf_small):
    roster = {r.user_id for r in jobs.learner_roster(spark, sf_small).select("user_id").collect()}
    seated = jobs.rooms_by_project(spark, sf_small).collect()
    assert Counter(r.user_id for r in seated) == Counter(roster)
    rooms = defaultdict(list)
    for r in seated:
        rooms[r.room].append(r)
    assert sorted(rooms) == list(range(4, 4 + len(rooms)))
    groups = defaultdict(set)
    for room, members in rooms.items():
        assert len({m.group_name for m in members}) == 1
        assert sorted(m.seat for m in members) == list(range(1, len(members) + 1))
        groups[members[0].group_name].add(room)
    for group, numbers in groups.items():
        n = sum(len(rooms[r]) for r in numbers)
        sizes = [len(rooms[r]) for r in sorted(numbers)]
        assert all(3 <= s <= 6 for s in sizes) or (len(sizes) == 1 and n <= 2), (group, sizes)
        assert sorted(numbers) == list(range(min(numbers), max(numbers) + 1))


def test_roommates_are_symmetric(spark, sf_small):
    mates = {r.user_id: (r.room, set(r.roommate_ids)) for r in jobs.roommates(spark, sf_small).collect()}
    sizes = Counter(room for room, _ in mates.values())
    for user, (room, others) in mates.items():
        assert user not in others
        assert len(others) == sizes[room] - 1
        for other in others:
            assert user in mates[other][1]


def test_rooms_do_not_depend_on_partitioning(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in jobs.rooms_by_project(spark, sf_small).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(tuple(r) for r in jobs.rooms_by_project(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b

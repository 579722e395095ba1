"""Ranking, chunking and run operators against brute-force versions on rows the tests build."""

from __future__ import annotations

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortflow.operators.grouping import chunk_with_tail_merge, number_rooms, room_count, run_spans
from cohortflow.operators.ranking import first_per_key, ordered_position


def _rows(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # One hot group holds about a third of the rows; some groups and keys are null.
        group = "hot" if rng.random() < 0.34 else rng.choice(["a", "b", "c", None])
        key = rng.choice([None, 0, 1, 2, 3])
        out.append((f"u{i:05d}", group, key))
    return out


def test_ordered_position_matches_brute_force(spark):
    rows = _rows(2000, 7)
    df = spark.createDataFrame(rows, "uid string, grp string, k int")
    got = ordered_position(df, [F.col("k").desc_nulls_last(), F.col("uid").asc()], by=["grp"], start=0, size_name="n")
    got = {r.uid: (r.position, r.n) for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["uid", "grp", "k"])
    pdf["grp"] = pdf["grp"].fillna("<null>")
    pdf["kk"] = pdf["k"].fillna(-1)
    pdf = pdf.sort_values(["grp", "kk", "uid"], ascending=[True, False, True])
    pdf["pos"] = pdf.groupby("grp").cumcount()
    pdf["n"] = pdf.groupby("grp")["uid"].transform("count")
    expected = {r.uid: (r.pos, r.n) for r in pdf.itertuples()}
    assert got == expected


def test_ordered_position_survives_repartitioning(spark):
    rows = _rows(500, 3)
    df = spark.createDataFrame(rows, "uid string, grp string, k int")
    order = [F.col("k").asc_nulls_first(), F.col("uid").asc()]
    a = {r.uid: r.position for r in ordered_position(df, order, by=["grp"], slices=3).collect()}
    b = {r.uid: r.position for r in ordered_position(df.repartition(11), order, by=["grp"], slices=17).collect()}
    assert a == b


def test_first_per_key(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 5), ("b", 3, 1), ("b", 3, 2)], "k string, x int, y int")
    got = first_per_key(df, ["k"], [F.col("y").desc_nulls_first(), F.col("x").desc()])
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1, None), ("b", 3, 2)]


def _chunk_brute(n: int, g: int) -> list[int]:
    """Reference rule: full rooms in order; a tail over half a room stays, a shorter one joins the last room."""
    sizes = [g] * (n // g)
    tail = n % g
    if tail:
        if tail > g // 2 or not sizes:
            sizes.append(tail)
        else:
            sizes[-1] += tail
    return sizes


@settings(max_examples=25, deadline=None)
@given(sizes=st.lists(st.integers(min_value=1, max_value=30), min_size=1, max_size=4), g=st.integers(2, 6))
def test_rooms_follow_the_chunk_rule(spark, sizes, g):
    rows = [(f"g{j}", i) for j, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "grp string, position long").withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("grp"))
    )
    chunked = chunk_with_tail_merge(df, "position", "n", g)
    got = {}
    for r in chunked.collect():
        got.setdefault(r.grp, {}).setdefault(r.local_room, []).append(r.seat)
    for j, n in enumerate(sizes):
        rooms = got[f"g{j}"]
        assert [len(rooms[k]) for k in sorted(rooms)] == _chunk_brute(n, g)
        for seats in rooms.values():
            assert sorted(seats) == list(range(1, len(seats) + 1))
            assert len(seats) <= g + g // 2
    numbered = number_rooms(chunked.withColumnRenamed("grp", "group_name"), "group_name", 4).collect()
    assert sorted(r.room for r in numbered) == list(range(4, 4 + len(numbered)))


def test_room_count_examples(spark):
    got = spark.range(1, 12).select(room_count(F.col("id"), 4).alias("r")).collect()
    assert [r.r for r in got] == [1, 1, 1, 1, 1, 1, 2, 2, 2, 2, 3]


def test_run_spans_matches_brute_force(spark):
    rng = random.Random(5)
    rows, row = [], 2
    for grp in ["x", "y"]:
        for _ in range(60):
            rows.append((grp, rng.choice(["p", "q", "r"]), row))
            row += 1
    df = spark.createDataFrame(rows, "grp string, project string, row_no long")
    got = sorted(tuple(r) for r in run_spans(df, ["grp"], "project", "row_no").collect())
    expected, start = [], 0
    for i in range(1, len(rows) + 1):
        if i == len(rows) or rows[i][:2] != rows[start][:2]:
            expected.append((rows[start][0], rows[start][1], rows[start][2], rows[i - 1][2]))
            start = i
    assert got == sorted(expected)

"""Column expressions: name casing, name lists, requesters, calendar dates, chat times, greetings."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.config import CourseParams
from cohortflow.functions.dates import archive_day_label, epoch_micros, epoch_to_ntz, parse_calendar_date
from cohortflow.functions.text import capitalize_first, display_name, name_list, requester_name
from cohortflow.plans.messages import greeting_index


def _one(spark, expr, schema, *values):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_capitalize_first(spark):
    got = _one(spark, capitalize_first("x"), "x string", "aB cD-eF", "ÉLODIE", "  Leo", None, "", "x")
    assert got == ["Ab cd-ef", "Élodie", "  leo", None, "", "X"]
    twice = _one(spark, capitalize_first(capitalize_first("x")), "x string", "aB cD-eF", "ÉLODIE")
    assert twice == ["Ab cd-ef", "Élodie"]


def test_display_name_uses_empty_preferred_name(spark):
    df = spark.createDataFrame([("", "ann"), (None, "bOB"), ("cY", "z")], "preferred_name string, first_name string")
    assert [r[0] for r in df.select(display_name()).collect()] == ["", "Bob", "Cy"]


def test_name_list(spark):
    df = spark.createDataFrame(
        [([],), (["Ann"],), (["Ann", "Bo"],), (["Ann", "Bo", "Mary Jo"],), (None,)], "names array<string>"
    )
    assert [r[0] for r in df.select(name_list("names")).collect()] == [
        None, "Ann", "Ann and Bo", "Ann, Bo, and Mary Jo", None,
    ]


def test_requester_name(spark):
    # Made-up support messages with edge white space.
    got = _one(spark, requester_name("t"), "t string", "\tAda (x) (y)", " no paren here \n", " Kofi (ticket #1)", None)
    assert got == ["Ada", "no paren here", "Kofi", None]


def test_parse_calendar_date(spark):
    got = _one(
        spark, parse_calendar_date("d"), "d string",
        "01/13/2026", "1/3/2026", " 2026-01-13 ", "2026-02-30", "soon", "", None, "13/01/2026", "2026-1-3",
    )
    assert got == [dt.date(2026, 1, 13), dt.date(2026, 1, 3), dt.date(2026, 1, 13), None, None, None, None, None, None]


def test_parse_calendar_date_strict_raises(spark):
    df = spark.createDataFrame([("soon",)], "d string")
    with pytest.raises(Exception):
        df.select(parse_calendar_date("d", strict=True)).collect()
    ok = spark.createDataFrame([("",), ("1/2/2026",)], "d string").select(parse_calendar_date("d", strict=True))
    assert [r[0] for r in ok.collect()] == [None, dt.date(2026, 1, 2)]


def test_epoch_to_ntz_keeps_microseconds(spark):
    got = _one(spark, epoch_to_ntz("t"), "t string", "1768262400.000001", " 0.5 ", "abc")
    assert got == [dt.datetime(2026, 1, 13, 0, 0, 0, 1), dt.datetime(1970, 1, 1, 0, 0, 0, 500000), None]


def test_archive_day_label():
    assert archive_day_label(dt.date(2026, 1, 13)) == "12-1-2026"
    assert archive_day_label(dt.date(2024, 1, 1)) == "31-12-2023"


def test_greeting_index_is_the_md5_rule(spark):
    import hashlib

    p = CourseParams()
    ids = ["10000001", "42", "x"]
    df = spark.createDataFrame([(u,) for u in ids], "user_id string")
    got = [r[0] for r in df.select(greeting_index(p)).collect()]
    expected = [int(hashlib.md5(f"{u}|2026-01-13".encode()).hexdigest()[:8], 16) % 8 for u in ids]
    assert got == expected


LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZéÉüÜøØłŁçÇ -'"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=LETTERS, max_size=12), min_size=1, max_size=6))
def test_capitalize_first_matches_python(spark, words):
    got = _one(spark, capitalize_first("x"), "x string", *words)
    assert got == [w[:1].upper() + w[1:].lower() for w in words]


def _phrase(names: list[str]) -> str | None:
    if not names:
        return None
    if len(names) == 1:
        return names[0]
    if len(names) == 2:
        return f"{names[0]} and {names[1]}"
    return ", ".join(names[:-1]) + ", and " + names[-1]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.text(alphabet=LETTERS, min_size=1, max_size=8), max_size=6), min_size=1, max_size=5))
def test_name_list_matches_python(spark, lists):
    df = spark.createDataFrame([(names,) for names in lists], "names array<string>")
    assert [r[0] for r in df.select(name_list("names")).collect()] == [_phrase(n) for n in lists]


def test_oversized_epoch_is_null(spark):
    texts = spark.createDataFrame([("1768262400.000100",), ("9" * 16,), ("no",)], "ts string")
    assert [r[0] is None for r in texts.select(epoch_micros("ts")).collect()] == [False, True, True]

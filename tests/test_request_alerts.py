"""Alerts for unanswered requests: once each, in any order of arrival, across stops."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from cohortflow.schemas import CHAT_MESSAGES
from cohortflow.streaming import request_alerts as RA

EPOCH = dt.datetime(1970, 1, 1)
BOT = "B0HELPDSK1"


def row(at: dt.datetime, text: str = "", channel: str = "C1", bot: str | None = BOT, reactions=None, reply=None):
    """A chat message, made up for the test."""
    return (channel, f"{(at - EPOCH).total_seconds():.6f}", None, bot, text, reactions, reply, None)


def expected(rows: list[tuple]) -> set[tuple]:
    at = lambda r: EPOCH + dt.timedelta(microseconds=int(r[1].replace(".", "")))
    clock, found = max(map(at, rows)), {}
    for r in rows:
        if r[3] == BOT:
            found.setdefault((r[0], at(r)), []).append(r)
    day = dt.timedelta(days=1)
    return {
        (channel, when, min(r[4].split("(")[0].strip() for r in own), when + day)
        for (channel, when), own in found.items()
        if when + day <= clock and all(r[5] is None and r[6] is None for r in own)
    }


def messages() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for n in range(60):
        at = dt.datetime(2026, 1, 5) + dt.timedelta(minutes=rng.randrange(8000))
        asked = row(at, f"Name {n} (ticket #{n})", rng.choice(["C1", "C2"]))
        rows.append(asked)
        if n % 3 == 0:  # answered, as a later export shows
            rows.append((*asked[:5], [], None, None) if n % 2 else (*asked[:6], "1.0", None))
        if n % 5 == 0:  # exported again under another name
            rows.append((*asked[:4], f"Another {n} (ticket #{n})", *asked[5:]))
        rows.append(row(at + dt.timedelta(hours=3), "chatter", bot=None))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_final_alerts_do_not_depend_on_arrival(spark, tmp_path, seed):
    rows = messages()
    random.Random(seed).shuffle(rows)
    landing, out, progress = (str(tmp_path / d) for d in ("landing", "out", "progress"))
    for at in range(0, len(rows), 50):
        spark.createDataFrame(rows[at : at + 50], CHAT_MESSAGES).coalesce(1).write.mode("append").parquet(landing)
        # A new stream takes up where the last one stopped, one file at a time.
        RA.start_request_alerts(spark, landing, out, progress, bytes_per_trigger=1).awaitTermination()
        assert {tuple(r) for r in RA.current_alerts(spark, out).collect()} == expected(rows[: at + 50])
    changes = Counter((r.channel, r["at"], r.change) for r in RA.alert_changes(spark, out).collect())
    assert all(n == 1 for (*_, change), n in changes.items() if change != "corrected")
    assert any(change == "withdrawn" for *_, change in changes)


def test_batch_that_is_run_again_changes_nothing(spark, tmp_path):
    out, wait = str(tmp_path), dt.timedelta(days=1)
    at = dt.datetime(2026, 1, 5, 10)
    first = spark.createDataFrame([row(at, "Ann (t1)"), row(at + wait, "", bot=None)], CHAT_MESSAGES)
    later = spark.createDataFrame([row(at + dt.timedelta(hours=1), "Bo (t2)"), row(at + 2 * wait, "", bot=None)], CHAT_MESSAGES)
    none = spark.createDataFrame([], CHAT_MESSAGES)
    for number, batch in ((0, none), (1, first), (1, first), (2, later), (2, later)):
        RA._take_in(batch, number, out, BOT, wait)
    changes = sorted((r.requester, r.change, r.batch) for r in RA.alert_changes(spark, out).collect())
    assert changes == [("Ann", "raised", 1), ("Bo", "raised", 2)]


def test_no_requests(spark, tmp_path):
    assert RA.current_alerts(spark, str(tmp_path / "none")).collect() == []

"""The streaming support counts: rows days or weeks late, repeats, and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt

from cohortflow.schemas import CHAT_MESSAGES
from cohortflow.streaming import support_stream as ST

EPOCH = dt.datetime(1970, 1, 1)


def ts(day: int, hour: int) -> str:
    return f"{(dt.datetime(2026, 1, day, hour) - EPOCH).total_seconds():.6f}"


def msg(channel, when, text, reactions=None, reply=None, bot="B0HELPDSK1"):
    return (channel, when, None, bot, text, reactions, reply, None)


def test_counts_survive_restart_and_late_rows(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / d) for d in ("landing", "out", "ckpt"))
    # Made-up support requests; the last file carries a row two days late and a repeat.
    files = [
        [msg("C1", ts(10, 9), "Ann (t1)"), msg("C1", ts(10, 10), "Bo (t2)", reactions=[]), msg("C2", ts(10, 11), "Cy")],
        [msg("C1", ts(11, 9), "Di (t3)", reply="1.0"), msg("C1", ts(11, 9), "Di (t3)", reply="1.0"),
         msg("C1", ts(11, 12), "noise", bot="B0OTHER")],
        [msg("C1", ts(13, 9), "Ed"), msg("C1", ts(10, 23), "Late (t9)"), msg("C2", ts(10, 11), "Cy")],
        # Weeks after the day it belongs to, and a repeat of a row counted long before.
        [msg("C1", ts(2, 8), "Very late (t10)", reply="2.0"), msg("C1", ts(10, 9), "Ann (t1)")],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, CHAT_MESSAGES).coalesce(1).write.mode("append").parquet(landing)
        if i in (1, 3):
            ST.start_support_counts(spark, landing, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in ST.current_support_counts(spark, out).collect())
    assert got == [
        ("C1", dt.date(2026, 1, 2), 1, 1, 0),
        ("C1", dt.date(2026, 1, 10), 3, 1, 2),
        ("C1", dt.date(2026, 1, 11), 1, 1, 0),
        ("C1", dt.date(2026, 1, 13), 1, 0, 1),
        ("C2", dt.date(2026, 1, 10), 1, 0, 1),
    ]


def test_many_small_files_take_few_batches(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / d) for d in ("landing", "out", "ckpt"))
    # Made-up support requests, one for each file.
    rows = [msg(f"C{i % 3}", ts(10 + i % 2, 9), f"Ann (t{i})") for i in range(40)]
    spark.createDataFrame(rows, CHAT_MESSAGES).repartition(40).write.parquet(landing)
    query = ST.start_support_counts(spark, landing, out, ckpt)
    query.awaitTermination()
    assert sum(p.numInputRows > 0 for p in query.recentProgress) == 1
    by_file = str(tmp_path / "by_file")
    few = ST.start_support_counts(spark, landing, by_file, str(tmp_path / "ckpt2"), bytes_per_trigger=40_000)
    few.awaitTermination()
    assert sum(p.numInputRows > 0 for p in few.recentProgress) > 1
    counts = [sorted(tuple(r) for r in ST.current_support_counts(spark, o).collect()) for o in (out, by_file)]
    assert counts[0] == counts[1] and sum(r[2] for r in counts[0]) == 40

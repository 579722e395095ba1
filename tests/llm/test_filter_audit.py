"""The filter audit against a loop over documents, with files that arrive in several batches."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from cohortflow.llm.filter_audit import audit_filters
from cohortflow.session import scratch_dir

SCHEMA = "doc_id long, text string, source string, cell string, quality int, fails int"
LABELS = "doc_id long, quality int, toxic int, part string"


def failed(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A"} if len(words) < 50 else set()
    found |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
    found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
    return found | ({"D"} if re.search("[#$%&*|]", text) else set())


def by_loops(docs: list[tuple], labels: dict) -> set[tuple]:
    """All rows of the report, counted document by document."""
    masks = []
    for doc_id, text, source in docs:
        copy = any(other[1] == text and other[0] < doc_id for other in docs)
        masks.append((source, failed(text) | ({"E"} if copy else set()), *labels.get(doc_id, (0, 0))))
    rows = []
    for part in {m[0] for m in masks}:
        own = [m[1:] for m in masks if m[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                redundant = sum(name in m[0] for m in own) - len(removed)
                alone = sum(m[0] == {name} for m in own)
                lost = [sum(m[i] == 1 for m in removed) for i in (1, 2)]
                rows.append((part, "".join(order), step, len(left), len(removed), redundant, alone, *lost))
    total = {}
    for row in rows:
        key = row[0], row[1][row[2] - 1]
        total[key] = total.get(key, 0) + row[4]
    return {(*row, total[row[0], row[1][row[2] - 1]]) for row in rows}


def made_up(rng: random.Random) -> list[tuple]:
    texts = ["", "one", "Very LOUD", "a | b", "é " * 60, " ".join(map(str, range(70))), " ".join(map(str, range(70))) + " #1"]
    texts += [" ".join(rng.choice(["Up", "low", "mid", str(i)]) for i in range(rng.randrange(90))) for _ in range(12)]
    return [(i, rng.choice(texts), rng.choice(["web", "books", ""])) for i in range(150)]


def test_counts_hold_whatever_arrives_first(spark):
    rng = random.Random(8)
    docs = made_up(rng)
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 150, 2)}
    known = spark.createDataFrame([(i, *v, "x") for i, v in labels.items()] + [(None, 1, 1, "x")], LABELS)
    expected = by_loops(docs, labels)
    folder = scratch_dir(spark, "documents")
    # Larger ids come first, so that most texts' first document changes from batch to batch.
    rows = [(i, t or None, s or None, "x", 7, 7) for i, t, s in docs]
    table = spark.createDataFrame(rows, SCHEMA)
    for at in (100, 50, 0):
        table.where(F.col("doc_id").between(at, at + 49)).coalesce(1).write.mode("append").parquet(folder)
    found = audit_filters(spark, folder, known, batches=3)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == 3 * 600


def test_goes_on_where_it_stopped(spark):
    docs = made_up(random.Random(9))
    source, state = scratch_dir(spark, "documents"), scratch_dir(spark, "audit")
    table = spark.createDataFrame([(*d, "x", 7, 7) for d in docs], SCHEMA)
    none = spark.createDataFrame([], LABELS)
    for late in (True, False):
        table.where((F.col("doc_id") >= 75) == late).write.mode("append").parquet(source)
        found = audit_filters(spark, source, none, folder=state).collect()
        taken = [d for d in docs if not late or d[0] >= 75]
        assert {tuple(r) for r in found} == by_loops(taken, {})


def test_equal_and_missing_ids_and_empty_tables(spark):
    source = scratch_dir(spark, "documents")
    rows = [(3, "same", "web", "", 0, 0)] * 2 + [(None, "same", "web", "", 0, 0)] * 3 + [(None, "other", "web", "", 0, 0)] * 2
    spark.createDataFrame(rows, SCHEMA).write.parquet(source)
    none = spark.createDataFrame([], LABELS)
    last = audit_filters(spark, source, none).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.part, r.removed, r.kept) for r in last] == [("web", 3, 4)]
    empty = scratch_dir(spark, "documents")
    spark.createDataFrame([], SCHEMA).write.parquet(empty)
    assert audit_filters(spark, empty, none).collect() == []

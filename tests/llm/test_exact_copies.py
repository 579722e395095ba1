"""Exact copies against a dictionary of normalised texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from cohortflow.llm.exact_copies import exact_copies

SCHEMA = "doc_id long, text string, part long, next string, mark string"


def grouped(rows: list[tuple]) -> set[tuple]:
    """What each row should get, by comparing whole texts."""
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return {(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g}


def test_groups_equal_those_of_whole_texts(spark):
    rng = random.Random(3)
    long = " ".join(str(rng.random()) for _ in range(60_000))  # over a megabyte
    texts = [None, "", " ", "\n\t", "a", " a", "a ", "a\n", "é", "e", "a b", "a b", "a\x0b\x0cb", "a\x1fb"]
    texts += [long, long.replace(" ", "\n"), long[:-1] + "x", "x" + long[1:], long + " "]
    texts += ["copy of a text"] * 3000
    for size in (63, 64, 65, 1087, 1088, 1089, 3000):
        text = "".join(rng.choice("ab ") for _ in range(size)) + "c"
        texts += [text, text, text[:-1] + "d", "d" + text[1:]]
    rows = [(i, t, 1, "x", f"m{i}") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = exact_copies(docs, keep=["mark"]).collect()
    assert len(found) == len(rows)
    assert {tuple(r)[:4] for r in found} == grouped(rows)
    assert all(r.mark == f"m{r.doc_id}" for r in found)
    small = exact_copies(docs, first_bytes=2, growth=40).collect()
    assert {tuple(r) for r in small} == {tuple(r)[:4] for r in found}


def test_repeated_rows_and_missing_ids(spark):
    rows = [(5, "same", 1, None, None)] * 4 + [(None, "same", 1, None, None)] * 2 + [(None, "other", 1, None, None)] * 2
    found = exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    same = [r for r in found if r.group_size == 6]
    other = [r for r in found if r.group_size == 2]
    assert len(same) == 6 and len(other) == 2
    assert {r.keep_id for r in same} == {5} and {r.keep_id for r in other} == {None}
    assert [r.doc_id for r in same if r.kept] == [5] and sum(r.kept for r in other) == 1


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).collect() == []

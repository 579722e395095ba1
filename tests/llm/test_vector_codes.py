"""Vector codes against plain loops over all entries."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortflow.llm.vector_codes import decode_vectors, encode_vectors, fit_codebooks, nearest_entries, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string, v long, row long"


def by_loops(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codebooks, codes and errors, comparing every part with every entry."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]

    def near(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = {i: near(cut[i][p], book)[1] for i in cut}
            for n in range(len(book)):
                own = [cut[i][p] for i in cut if chosen[i] == n]
                if own:
                    book[n] = [sum(c) // len(own) for c in zip(*own)]
    found = {i: [near(cut[i][p], books[p]) for p in range(parts)] for i in cut}
    return books, {i: ([n for _, n in f], sum(d for d, _ in f)) for i, f in found.items()}


def test_nearest_entry_is_exact_and_ties_go_to_the_first():
    rng = np.random.default_rng(2)
    for spread in (2, 40, 5000):
        entries = rng.integers(-spread, spread, (64, 4))
        points = np.concatenate([rng.integers(-2 * spread, 2 * spread, (3000, 4)), entries])
        distance = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        chosen, least = nearest_entries(points, entries)
        assert (chosen == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


@pytest.mark.parametrize("entries", [7, 64])
def test_codes_equal_those_of_plain_loops(spark, entries):
    rng = np.random.default_rng(4)
    good = {i: [float(np.float32(x)) for x in rng.normal(size=8)] for i in range(300)}
    good |= {i: good[i - 300] for i in range(300, 320)}
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [1.0] * 7 + [float("inf")]), (904, [])]
    rows = [(i, v, i % 3 or None, "x", "y", 1, 2) for i, v in [*good.items(), *odd]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    books = fit_codebooks(table, parts=4, entries=entries)
    expected_books, expected = by_loops(good, 4, entries, 2)
    assert books.tolist() == expected_books
    coded = encode_vectors(table, books, keep=["label"])
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected

    sums = {}
    for i, (_, error) in expected.items():
        sums[i % 3 or None] = sums.get(i % 3 or None, 0) + error
    assert {r.vec_id: r.label_error for r in with_label_errors(coded).collect()} == {i: sums[i % 3 or None] for i in expected}
    for r in decode_vectors(coded, books).collect():
        assert sum((math.floor(256 * x) - y) ** 2 for x, y in zip(good[r.vec_id], r.v, strict=True)) == r.error


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.5, 0.25, 0.0], None, "", "", 1, 1)] * 3
    table = spark.createDataFrame(rows, SCHEMA)
    found = encode_vectors(table, fit_codebooks(table, parts=2)).collect()
    assert [tuple(r) for r in found] == [(1, [0, 0], 0)] * 3
    none = table.where("false")
    assert encode_vectors(none, fit_codebooks(none)).collect() == []
    with pytest.raises(ValueError):
        fit_codebooks(table, entries=65)

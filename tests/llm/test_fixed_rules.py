"""Fixed patterns and counts against plain versions, and what the learnt parts add on notations they never saw."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from cohortflow.llm import personal_data
from cohortflow.llm.quality_rules import quality_rules

WORD = r"[^\x20\x09-\x0D]+"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
NUMBERS = {
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    for kind, pattern in NUMBERS.items():
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            twice = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(number[::-1])]
            fits = {
                "ip": all(int(part) <= 255 for part in m[0].split(".") if kind == "ip"),
                "card": 13 <= len(number) <= 19 and sum(d // 10 + d % 10 for d in twice) % 10 == 0,
                "phone": 9 <= len(number) <= 15,
            }
            found += [(kind, *m.span())] if fits[kind] else []
    return found


def test_fixed_patterns_equal_plain_ones(spark):
    rng = random.Random(21)
    # Made-up pieces that form addresses and numbers, and break them.
    pieces = ["4111 1111 1111 1111", "+1 555 010 0199", "192.0.2.17", "a.b@c.example", "@", ".", "-", " ", "+", "(", "7", "255", "0", "é", "x_y", "\n"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(14))) for _ in range(3000)]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for r in personal_data.personal_data(table, personal_data.SpanModel()).collect():
        spans = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(personal_data.written(spans).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, *_ in spans) for kind in personal_data.KINDS]


# Made-up numbers, in notations of several countries, and other numbers that resemble them.
PHONES = [
    "020 7946 0018", "0049 30 1234567", "(030) 123 45 67", "0161 496 0123", "01 99 00 12 34", "0044 20 7946 0958", "(212) 555-0147",
    "07700 900123", "06-12345678", "089/1234567", "0033.1.99.00.12.34", "555-010-0199",
]
OTHERS = [
    "1998-1999 2001", "2001-2005", "1984 1985 1986", "12 500 000", "2023-11-05 14:22:10", "978-0-306-40615-7", "10.1000/182", "123-145",
    "3.1415 2.7182", "51.5074 0.1278", "1,250,000", "20231105", "1066-1087 1154", "4.10.2021-8.10.2021", "12:30-14:45", "65536 131072",
]


@pytest.mark.parametrize("seed", [42, 43])
def test_other_notations_are_told_from_years_and_amounts(seed):
    model = personal_data.train([], seed=seed)
    whole = [text for text in PHONES if model.spans(f"call {text} now") == [("phone", 5, 5 + len(text))]]
    alarms = [text for text in OTHERS if model.spans(f"in {text} it")]
    assert len(whole) >= 0.9 * len(PHONES) and len(alarms) <= 0.07 * len(OTHERS), (set(PHONES) - set(whole), alarms)


def test_counts_equal_plain_ones(spark):
    rng = random.Random(22)
    pieces = ["a", "b", "é#", "C$d", "\n", "\n\n", " ", "\t", "\r\n", "x y z", "<|>", " "]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randrange(90))) for _ in range(500)]
    table = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for r in quality_rules(table).collect():
        text = texts[r.doc_id]
        words = re.findall(WORD, text)
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + step for i, window in enumerate(windows) if often[window] > 1 for step in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_one_more_document_hardly_moves_a_distance(spark):
    rng = random.Random(23)
    words = ["alder", "birch", "cedar", "hazel", "juniper"]
    page = lambda n, mark="": " ".join(rng.choice(words) + str(rng.randrange(300)) + mark for _ in range(n))
    many = [(i, page(150), "en", "large") for i in range(300)]
    own = [(1000 + i, page(150, "-" if i % 2 else "."), "en", "small") for i in range(60)]

    def distance(members: int) -> float:
        table = spark.createDataFrame(many + own[:members], "doc_id long, text string, lang string, source string")
        return next(r.distance for r in quality_rules(table).collect() if r.doc_id == 1000)

    before, after = distance(49), distance(50)
    assert abs(after - before) < 0.2 * before

"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

Addresses, card and phone numbers that follow the fixed patterns are always reported. The model
finds those in other notations. It scores whole candidate spans, by their shape, digits, check
digit and surroundings, and dynamic programming over spans of bounded length chooses boundaries and
kinds together, so that "4716... (555) 010-..." becomes a card and a phone, not one long number.

Personal data of these kinds holds a digit or an at sign. All other words can only be outside a
span, so they separate a text into short stretches that are solved on their own; the result is the
same as for the whole text at once.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.words import byte_set, slices
from cohortflow.session import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

SAMPLE = 400
EPOCHS = 20
# Tokens (runs of letters or digits, or single marks) of the longest span that the model may add.
MAX_TOKENS = 16

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|.", re.DOTALL)

_MARKED = byte_set(b"0123456789@")
_JOINING = byte_set(b"+().-")

# Made-up examples of every kind, so that a model can be fitted where a corpus has none.
EXAMPLES = (
    "ann.lee@mail.example.com", "j_99@example.org", "192.0.2.17", "198.51.100.4", "4111 1111 1111 1111",
    "5500-0000-0000-0004", "4111111111111111", "+1 (555) 010-0199", "+44 20 7946 0018", "+49 30 1234567",
)
# Made-up numbers that are none of these.
COUNTER_EXAMPLES = (
    "2024-01-12", "2024-01-12 10:30", "12.01.2024", "1 234 567", "12,345,678.90", "10000000", "3.14159265", "v2.10.3",
    "1998 1999 2000", "2019-2024", "978-3-16-148410", "100 200 300 400", "20240112", "1234567890", "0.5 0.25 0.125",
)


# How many digits stand together in phone numbers, after any country code; made up like the examples.
PHONE_GROUPS = ((3, 4, 4), (2, 4, 4), (3, 3, 4), (4, 3, 3), (2, 7), (3, 7), (4, 6), (2, 8), (5, 6), (3, 3, 2, 2), (2, 2, 2, 2, 2))
GENERATED = 150


def generated_phones(rng: random.Random, count: int) -> list[str]:
    """Made-up phone numbers: international with 00 or +, or national with a leading zero or a bracket."""
    found = []
    for turn in range(count):
        groups = ["".join(rng.choice("123456789") for _ in range(size)) for size in rng.choice(PHONE_GROUPS)]
        mark, country = rng.choice(" -."), str(rng.randrange(1, 99))
        if turn % 3 == 0:
            groups.insert(0, rng.choice(["00", "+"]) + country)
        else:
            groups[0] = "0" + groups[0][1:]
        if turn % 6 == 5:
            groups = [f"({groups[0]}) {groups[1]}", *groups[2:]]
        found.append(mark.join(groups))
    return found


def generated_cards(rng: random.Random, count: int) -> list[str]:
    """Made-up card numbers with a right check digit."""
    found = []
    for turn in range(count):
        number = str(rng.randrange(3 * 10**14, 6 * 10**14))
        number += next(d for d in "0123456789" if luhn(number + d))
        found.append(" -."[turn % 3].join(number[i : i + 4] for i in range(0, 16, 4)) if turn % 4 else number)
    return found


def generated_others(rng: random.Random, count: int) -> list[str]:
    """Made-up years, dates, times, amounts, decimals and book numbers."""
    year = lambda: str(rng.randrange(1000, 2100))
    day = lambda: f"{rng.randrange(1, 29):02}"
    month = lambda: f"{rng.randrange(1, 13):02}"
    decimal = lambda: f"{rng.choice([0, rng.randrange(200)])}.{rng.randrange(10 ** rng.randrange(1, 8))}"
    thousands = lambda mark: mark.join([str(rng.randrange(1, 999)), *(f"{rng.randrange(1000):03}" for _ in range(rng.randrange(1, 4)))])
    kinds = [
        lambda: rng.choice(" -").join(year() for _ in range(rng.randrange(2, 5))),
        lambda: f"{year()}-{year()} {year()}",
        lambda: f"{year()}-{month()}-{day()} {day()}:{month()}:{day()}",
        lambda: f"{day()}.{month()}.{year()}" + rng.choice(["", f"-{day()}.{month()}.{year()}"]),
        lambda: " ".join(decimal() for _ in range(rng.randrange(1, 4))),
        lambda: thousands(rng.choice(" ,.")),
        lambda: f"978-{rng.randrange(10)}-{rng.randrange(100, 9999)}-{rng.randrange(1000, 99999)}-{rng.randrange(10)}",
        lambda: " ".join(str(rng.randrange(1, 10 ** rng.randrange(2, 7))) for _ in range(rng.randrange(2, 5))),
        lambda: f"10.{rng.randrange(1000, 9999)}/{rng.randrange(100, 99999)}",
    ]
    return [kinds[turn % len(kinds)]() for turn in range(count)]


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The fixed patterns' spans, by kind and start."""
    spans, after = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            after = domain.end()
            spans.append(("email", start, after))
        at = text.find("@", at + 1)
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.group().split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if 13 <= len(number := digits(match.group())) <= 19 and luhn(number):
            spans.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(digits(match.group())) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def possible(span: str) -> list[str]:
    """The kinds that a candidate span can be at all."""
    number = digits(span)
    if any(c.isalpha() or c == "@" for c in span):
        return ["email"] if "@" in span and not any(c.isspace() for c in span) else []
    kinds = ["phone"] if 7 <= len(number) <= 15 else []
    if 13 <= len(number) <= 19 and luhn(number):
        kinds.append("card")
    return [*kinds, "ip"] if span.count(".") == 3 and len(number) + 3 == len(span) else kinds


def features(kind: str, text: str, start: int, end: int) -> list[str]:
    """What the model knows of a candidate span as a whole."""
    span = text[start:end]
    number = digits(span)
    shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", lambda m: str(min(len(m.group()), 9)), span))
    before = text[start - 1] if start else " "
    after = text[end] if end < len(text) else " "
    side = lambda c: "a" if c.isalpha() else "9" if c.isdigit() else "_" if c.isspace() else c
    found = ["", "shape " + shape, f"digits {len(number)}", "first " + side(span[0])]
    found += ["before " + side(before), "after " + side(after), "marks " + re.sub("[a0-9]", "", shape)]
    groups = re.findall("[0-9]+", span)
    found += ["sizes " + "".join(str(min(len(g), 9)) for g in groups), f"groups {len(groups)}"]
    found += ["lead " + re.sub("[1-9]", "9", number[:2]) + ("+" if span[0] == "+" else "")]
    if any(len(g) == 4 and g[0] in "12" for g in groups):
        found.append("years" if all(len(g) <= 4 for g in groups) and len(groups[0]) == 4 else "year")
    return [f"{kind} {f}" for f in found]


@dataclass
class Lattice:
    """All candidate spans of a stretch, by the token at which they end; kind "" is outside."""

    ends: list[list[tuple[int, str]]]
    named: list[list[list[str]]]
    offsets: list[int]


def token_offsets(text: str) -> list[int]:
    """Where each token starts, and the end of the text."""
    return [m.start() for m in _TOKEN.finditer(text)] + [len(text)]


def candidates(text: str, offsets: list[int]) -> Iterator[list[tuple[int, str]]]:
    """For each token, the spans that end with it: first token and kind.

    The token alone can be outside; others begin and end in a letter, digit, plus or bracket.
    """
    marked = np.cumsum([0] + [text[a] in "0123456789@" for a in offsets[:-1]]).tolist()
    after_letter = after_at = 0
    for end in range(1, len(offsets)):
        first = text[offsets[end - 1]]
        if first.isalpha():
            after_letter = end
        elif first == "@":
            after_at = end
        spans = [(end - 1, "")]
        if text[offsets[end] - 1].isalnum():
            low = max(0, end - MAX_TOKENS)
            if after_at <= low:  # only email addresses hold letters
                low = max(low, after_letter)
            for start in range(low, end):
                if marked[end] > marked[start] and (text[offsets[start]].isalnum() or text[offsets[start]] in "+("):
                    spans += [(start, kind) for kind in possible(text[offsets[start] : offsets[end]])]
        yield spans


def lattice(text: str) -> Lattice:
    """Every candidate of a short text with its features."""
    offsets = token_offsets(text)
    ends = [[], *candidates(text, offsets)]
    named = [[features(kind, text, offsets[a], offsets[b]) for a, kind in spans] for b, spans in enumerate(ends)]
    return Lattice(ends, named, offsets)


def _sum_exp(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


@dataclass
class SpanModel:
    """Feature weights of the random field."""

    weights: dict[str, float] = field(default_factory=dict)

    def score(self, names: list[str]) -> float:
        return sum(self.weights.get(f, 0.0) for f in names)

    def spans(self, text: str) -> list[Span]:
        """The best division of a stretch into spans and words outside them.

        Features are made and dropped token by token, so a very long stretch needs little memory.
        """
        offsets = token_offsets(text)
        best, back = [0.0], [(0, "")]
        for end, spans in enumerate(candidates(text, offsets), 1):
            value, start, kind = max(
                (best[start] + self.score(features(kind, text, offsets[start], offsets[end])), start, kind)
                for start, kind in spans
            )
            best.append(value)
            back.append((start, kind))
        found, end = [], len(best) - 1
        while end:
            start, kind = back[end]
            if kind:
                found.append((kind, offsets[start], offsets[end]))
            end = start
        return found[::-1]

    def learn(self, held: Lattice, gold: set[Span], rate: float) -> None:
        """One gradient step on the log-likelihood of the ``gold`` spans."""
        scores, tokens = [[self.score(names) for names in at] for at in held.named], len(held.ends) - 1
        ahead = [0.0]
        for spans, values in zip(held.ends[1:], scores[1:], strict=True):
            ahead.append(_sum_exp([ahead[start] + s for (start, _), s in zip(spans, values, strict=True)]))
        behind = [-math.inf] * tokens + [0.0]
        inside = {held.offsets.index(a): held.offsets.index(b) for _, a, b in gold}
        covered = {t for a, b in inside.items() for t in range(a, b)}
        for end in range(tokens, 0, -1):
            for (start, kind), score, names in zip(held.ends[end], scores[end], held.named[end], strict=True):
                through = behind[end] + score
                low, high = sorted((behind[start], through))
                behind[start] = high if low == -math.inf else high + math.log1p(math.exp(low - high))
                chance = math.exp(min(0.0, ahead[start] + through - ahead[tokens]))
                wanted = (kind, held.offsets[start], held.offsets[end]) in gold if kind else start not in covered
                if abs(step := rate * (wanted - chance)) > 1e-6:
                    for name in names:
                        self.weights[name] = self.weights.get(name, 0.0) + step


def apart(spans: list[Span]) -> list[Span]:
    """Of overlapping spans, the first of the longest."""
    kept: list[Span] = []  # in text order
    for span in sorted(spans, key=lambda s: (s[1] - s[2], s[1])):
        place = bisect_left(kept, span[2], key=lambda s: s[1])
        if not place or kept[place - 1][2] <= span[1]:
            kept.insert(place, span)
    return kept


def merged(spans: list[Span]) -> list[Span]:
    """Overlapping spans joined into one, of the kind of the longest; in text order."""
    joined: list[Span] = []
    longest = 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if joined and start < joined[-1][2]:
            known, first, last = joined[-1]
            joined[-1] = (kind if end - start > longest else known, first, max(last, end))
            longest = max(longest, end - start)
        else:
            joined.append((kind, start, end))
            longest = end - start
    return joined


def clear_of(spans: list[Span], taken: list[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``taken``."""
    taken = sorted(taken, key=lambda s: s[1])
    starts, reach = [a for _, a, _ in taken], list(accumulate((b for _, _, b in taken), max))
    before = [bisect_left(starts, end) for _, _, end in spans]
    return [s for s, n in zip(spans, before, strict=True) if not n or reach[n - 1] <= s[1]]


def _variants(kind: str, text: str) -> list[str]:
    """Other notations of a span that the fixed patterns may miss."""
    if kind == "phone":
        local = text.split(" ", 1)[-1]
        return [text, local, re.sub(r"[ ()-]+", ".", local).strip("."), re.sub(r"[() ]+", "-", local).strip("-")]
    if kind == "card":
        number = digits(text)
        return [text, *(mark.join(number[i : i + 4] for i in range(0, len(number), 4)) for mark in (" ", ".", "-"))]
    return [text]


def train(stretches: list[str], epochs: int = EPOCHS, seed: int = 42) -> SpanModel:
    """Fit on stretches of text, labelled by the fixed patterns, and on other notations of their spans."""
    rng = random.Random(seed)
    known = [(s, apart(pattern_spans(s))) for s in (*EXAMPLES, *COUNTER_EXAMPLES, *stretches)]
    shown = [(text, spans) for text, spans in known if len(text) < 200]
    for text, spans in list(shown):
        for kind, start, end in spans:
            for other in _variants(kind, text[start:end]):
                changed = text[:start] + other + text[end:]
                if len(spans) == 1 and len(digits(other)) >= 7 and other[0] not in "-.":
                    shown.append((changed, [(kind, start, start + len(other))]))
    made_up = [(text, [("phone", 0, len(text))]) for text in generated_phones(rng, GENERATED)]
    made_up += [(text, [("card", 0, len(text))]) for text in generated_cards(rng, GENERATED // 3)]
    made_up += [(text, []) for text in generated_others(rng, GENERATED)]
    shown += made_up
    # Numbers that follow each other show where one ends.
    for (text, spans), (after, others) in zip(rng.sample(made_up, GENERATED), rng.sample(made_up, GENERATED), strict=True):
        at = len(text) + 1
        shown.append((f"{text} {after}", spans + [(kind, at + start, at + end) for kind, start, end in others]))
    ready = []
    for text, spans in shown:
        held = lattice(text)
        possible = {(k, held.offsets[s], held.offsets[e]) for e, at in enumerate(held.ends) for s, k in at}
        if possible.issuperset(spans):
            ready.append((held, set(spans)))
    model = SpanModel()
    for epoch in range(epochs):
        rng.shuffle(ready)
        for held, gold in ready:
            model.learn(held, gold, 0.3 / (1 + epoch))
    return model


def stretches(column: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Row, first character and text of each stretch of words that may hold personal data."""
    for row, _, texts in slices(column):
        if not len(texts.starts):
            continue
        count = lambda marked: np.append(0, np.cumsum(marked[texts.data]))
        marks, joins = count(_MARKED), count(_JOINING)
        held = marks[texts.ends] > marks[texts.starts]
        joining = joins[texts.ends] - joins[texts.starts] == texts.ends - texts.starts
        taken = np.flatnonzero(held | joining)
        if not held.any():
            continue
        text = texts.text_of_word()[taken]
        new = np.append(True, (np.diff(taken) != 1) | (np.diff(text) != 0))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(taken)) - 1
        some = np.add.reduceat(held[taken].astype(np.int64), first) > 0
        characters = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
        for a, b in zip(first[some].tolist(), last[some].tolist(), strict=True):
            start, end, number = texts.starts[taken[a]], texts.ends[taken[b]], int(text[a])
            at = int(characters[start] - characters[texts.bounds[number]])
            yield row + number, at, texts.data[start:end].tobytes().decode()


def fit_spans(docs: DataFrame, sample: int = SAMPLE) -> SpanModel:
    """Fit the model on at most ``sample`` stretches of ``docs.text``, chosen by hash."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text for _, _, text in stretches(batch["text"]) if len(text) < 200]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["stretch"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "stretch string")
    chosen = found.distinct().orderBy(F.xxhash64("stretch"), "stretch").limit(sample)
    return train([row.stretch for row in chosen.collect()])


def find_spans(
    column: pa.Array, model: SpanModel, overlapping: bool = False
) -> dict[int, tuple[list[Span], list[Span]]]:
    """By row, the fixed patterns' spans, and what the model adds beside them.

    With ``overlapping``, the model's spans that overlap the patterns' are among these too.
    """
    found: dict[int, tuple[list[Span], list[Span]]] = defaultdict(lambda: ([], []))
    for row, at, text in stretches(column):
        fixed = pattern_spans(text)
        added = model.spans(text) if overlapping else clear_of(model.spans(text), fixed)
        for spans, into in zip((fixed, added), found[row], strict=True):
            into += [(kind, at + start, at + end) for kind, start, end in spans]
    return found


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, comma-joined, by kind and start."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Counts of each kind by the fixed patterns, a digest of these spans, and all ``spans``.

    Positions count characters (code points), ends excluded. ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored, a null text is empty, and a text without personal data
    has zero counts and empty ``spans``. Repeated rows are searched as often as they occur.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = find_spans(batch["text"], shared.value), []
            for row in range(batch.num_rows):
                fixed, added = found.get(row, ([], []))
                kinds = [k for k, _, _ in fixed]
                digest = hashlib.sha256(written(fixed).encode()).hexdigest()
                rows.append((*map(kinds.count, KINDS), digest, written(fixed + added)))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], names)

    schema = ", ".join(f"{n} {'string' if n in ('base_sha256', 'spans') else 'bigint'}" for n in names)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, schema)


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``<email>``; null texts stay null.

    Spans that overlap are replaced together, so that no part of any stays readable.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for row, (fixed, added) in find_spans(batch["text"], shared.value, overlapping=True).items():
                text, parts, at = texts[row], [], 0
                for kind, start, end in merged(fixed + added):
                    parts += [text[at:start], f"<{kind}>"]
                    at = end
                texts[row] = "".join([*parts, text[at:]])
            where = batch.schema.names.index("text")
            yield batch.set_column(where, batch.schema.field(where), pa.array(texts, batch.schema.field(where).type))

    return docs.mapInArrow(run, docs.schema)

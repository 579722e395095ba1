"""Licence notices in documents, found by a positional index of rare words.

A licence is reported if its mandatory phrase stands in the document, and enough of the notice's
other words around it. So each notice is looked up by the words of its phrase that are rarest in the
whole corpus, by inverse document frequency. Each says where the notice would begin if this word were
the notice's; where they agree, the phrase is compared word by word, and the rest of the notice by
the words near by. As all words of the phrase must be there, no notice is missed, however many others
a document holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.words import Texts, byte_set, slices, split_words
from cohortflow.session import ship_package

# Phrases that are reported wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, mandatory phrase and notice, as the licences' publishers word them. Without a notice of its
# own the phrase is enough.
NOTICES = [
    ("mit", "mit license", "Released under the MIT License"),
    ("mit", "mit license copyright", ""),
    ("mit", "permission is hereby granted free of charge",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the Software), to deal in the Software without restriction"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted"),
    ("apache-2.0", "apache license version 2 0", ""),
    ("gpl-3.0", "general public license version 3",
     "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "either version 3 of the license",
     "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("gpl-2.0", "general public license version 2",
     "This work is licensed under the GNU General Public License, version 2"),
    ("gpl-2.0", "either version 2 of the license",
     "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("lgpl", "gnu lesser general public license", ""),
    ("agpl-3.0", "gnu affero general public license", ""),
    ("cc-by-nc-4.0", "cc by nc 4 0", ""),
    ("cc-by-sa-4.0", "cc by sa 4 0", ""),
    ("cc-by-4.0", "cc by 4 0", ""),
    ("cc-by-4.0", "creative commons attribution 4 0", ""),
    ("cc-by-sa-4.0", "creative commons attribution sharealike 4 0", ""),
    ("cc-by-nc-4.0", "creative commons attribution noncommercial 4 0", ""),
    ("cc0-1.0", "cc0 1 0 universal", ""),
    ("bsd", "redistribution and use in source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met"),
    ("mpl-2.0", "mozilla public license v 2 0", ""),
    ("mpl-2.0", "mozilla public license version 2 0", ""),
    ("epl-2.0", "eclipse public license v 2 0", ""),
    ("bsl-1.0", "boost software license version 1 0", ""),
    ("unlicense", "free and unencumbered software released into the public domain", ""),
]
# Identifiers that follow "SPDX-License-Identifier:" in source files, and their labels.
IDENTIFIERS = {
    "MIT": "mit", "ISC": "isc", "Apache-2.0": "apache-2.0", "GPL-3.0": "gpl-3.0", "GPL-2.0": "gpl-2.0", "LGPL": "lgpl",
    "AGPL-3.0": "agpl-3.0", "BSD": "bsd", "MPL-2.0": "mpl-2.0", "EPL-2.0": "epl-2.0", "BSL-1.0": "bsl-1.0",
    "CC-BY-4.0": "cc-by-4.0", "CC-BY-SA-4.0": "cc-by-sa-4.0", "CC0-1.0": "cc0-1.0", "Unlicense": "unlicense",
}
NOTICES += [(label, f"SPDX-License-Identifier: {name}", "") for name, label in IDENTIFIERS.items()]

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = byte_set([c for c in range(128) if not chr(c).isalnum()])
# Words of each mandatory phrase that are looked up.
LOOKED_UP = 2
MIN_AGREED = 0.7
# A notice's words may stand this far from their place, as words are added, left out or changed.
SLACK = 6


def words_of(text: str) -> Texts:
    """One text's words, in lower case."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    return split_words(data, np.array([0, len(data)]), SEPARATORS)


@dataclass
class LicenceIndex:
    """The notices, each with its phrase's rarest words by the ``weights`` of words in the corpus."""

    weights: dict[int, float]

    def __post_init__(self) -> None:
        self.notices = []
        for label, phrase, text in NOTICES:
            words, must = words_of(text or phrase).word_hashes(), words_of(phrase).word_hashes()
            at = next(i for i in range(len(words)) if np.array_equal(words[i : i + len(must)], must))
            first = {word: at + i for i, word in reversed([*enumerate(must.tolist())])}
            rarest = sorted(first.items(), key=lambda f: (-self.weights.get(f[0], 0.0), f[0]))[:LOOKED_UP]
            self.notices.append((label, words, at, at + len(must), rarest))
        self.words = np.array(sorted({word for *_, rarest in self.notices for word, _ in rarest}), np.uint64)

    def find(self, words: np.ndarray, places: np.ndarray) -> dict[str, float]:
        """Labels of a document and the share of the notice that stands there.

        ``places`` are the positions of the document's words that are in ``self.words``.
        """
        if not len(places):
            return {}
        held = words[places]
        where = {word: places[held == word] for word in set(held.tolist())}
        found: dict[str, float] = {}
        for label, notice, must, until, rarest in self.notices:
            if not all(word in where for word, _ in rarest):
                continue
            for begin in reduce(np.intersect1d, [where[word] - position for word, position in rarest]).tolist():
                if begin + must < 0 or begin + until > len(words):
                    continue
                if not np.array_equal(words[begin + must : begin + until], notice[must:until]):
                    continue
                near = words[max(0, begin - SLACK) : begin + len(notice) + SLACK]
                agreed = float(np.isin(notice, near).mean())
                if agreed >= MIN_AGREED:
                    found[label] = max(found.get(label, 0.0), agreed)
        return found


def phrase_places(texts: Texts, words: np.ndarray) -> dict[str, np.ndarray]:
    """For each fixed phrase, the words at which it starts."""
    text, found = texts.text_of_word(), {}
    for phrase in PHRASES:
        parts = words_of(phrase).word_hashes()
        count = len(words) - len(parts) + 1
        hit = np.zeros(max(count, 0), bool)
        if count > 0:
            hit = text[:count] == text[len(parts) - 1 :]
            for i, part in enumerate(parts):
                hit &= words[i : i + count] == part
        found[phrase] = np.flatnonzero(hit)
    return found


def word_weights(docs: DataFrame) -> dict[int, float]:
    """Inverse document frequency over all ``docs`` of each word of the mandatory phrases, by word hash."""
    known = np.unique(np.concatenate([words_of(phrase).word_hashes() for _, phrase, _ in NOTICES]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, total = np.zeros(len(known), np.int64), 0
        for batch in batches:
            for row, to, texts in slices(batch["text"], separators=SEPARATORS, fold=True):
                words = texts.word_hashes()
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                held = known[at] == words
                pairs = np.unique(texts.text_of_word()[held] * len(known) + at[held])
                documents += np.bincount(pairs % len(known), minlength=len(known))
                total += to - row
        words = np.append(known.view(np.int64), 0)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.append(documents, total))], ["word", "n"])

    # One row per word of the phrases.
    counts = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect()
    found = {word % (1 << 64): n for word, n in counts}
    total = found.pop(0, 0)
    return {word: float(np.log((1 + total) / (1 + n))) for word, n in found.items()}


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the fixed phrases), ``first_word`` and
    ``last_word`` (the smallest and largest of their starts, else null), ``base_labels``,
    ``labels`` (those of notices too), both sorted and comma-joined, and ``score``: the largest
    share of a notice that stands in the document, 1 for a fixed phrase, else 0. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored, a null text is empty, and repeated rows
    are scanned as often as they occur.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    weights = word_weights(source)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenceIndex(weights)
        for batch in batches:
            rows = []
            for _, _, texts in slices(batch["text"], separators=SEPARATORS, fold=True):
                rows += _scan(texts, index)
            columns = list(zip(*rows, strict=True)) if rows else [[] for _ in range(7)]
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            arrays = [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    return source.mapInArrow(scan, schema)


def _scan(texts: Texts, index: LicenceIndex) -> list[tuple]:
    words, text = texts.word_hashes(), texts.text_of_word()
    at = np.minimum(np.searchsorted(index.words, words), len(index.words) - 1)
    places = np.flatnonzero(index.words[at] == words)
    bounds = np.searchsorted(places, texts.first_word)
    starts: dict[int, list[tuple[int, str]]] = defaultdict(list)
    for phrase, found in phrase_places(texts, words).items():
        for place in found.tolist():
            starts[int(text[place])].append((place - int(texts.first_word[text[place]]), PHRASES[phrase]))
    rows = []
    for i in range(len(texts)):
        first, after = texts.first_word[i], texts.first_word[i + 1]
        base = starts.get(i, [])
        labels = index.find(words[first:after], places[bounds[i] : bounds[i + 1]] - first)
        where, fixed = [place for place, _ in base], {label for _, label in base}
        score = 1.0 if base else max(labels.values(), default=0.0)
        ends = (min(where), max(where)) if base else (None, None)
        every = ",".join(sorted(fixed | labels.keys()))
        rows.append((int(after - first), len(base), *ends, ",".join(sorted(fixed)), every, score))
    return rows

"""Surface statistics of whole texts: sizes, marks and repetition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cohortflow.llm.words import SPACES, Texts, byte_set, repeated_within, slices, window_hashes

SYMBOLS = byte_set(b"#*$%&|<>")
CAPITALS = byte_set(range(ord("A"), ord("Z") + 1))
# Other ASCII marks, digits included.
MARKS = byte_set([c for c in range(33, 127) if not chr(c).isalpha() and not SYMBOLS[c]])
WINDOW_WORDS = 3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
COUNT_SCHEMA = ", ".join(f"{name} bigint" for name in COUNTS)


def repeated_words(texts: Texts, length: int = WINDOW_WORDS) -> np.ndarray:
    """The words of each text that lie in a window of ``length`` words found twice or more in it."""
    text = texts.text_of_word()
    hashes = window_hashes(texts.word_hashes(), length)
    starts = np.flatnonzero(text[: len(hashes)] == text[length - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    repeated, _ = repeated_within(text[starts], hashes[starts])
    covered = np.zeros(len(text), bool)
    for step in range(length):
        covered[starts[repeated] + step] = True
    return covered


def repeated_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its lines that hold a word, and how many of them equal an earlier one."""
    data, bounds = texts.data, texts.bounds
    if not len(data):
        return np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.union1d(bounds[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.minimum(
        np.append(breaks, len(data))[np.searchsorted(breaks, starts)], bounds[np.searchsorted(bounds, starts, "right")]
    )
    held = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends = starts[held], ends[held]
    text = np.searchsorted(bounds, starts, "right") - 1
    _, again = repeated_within(text, texts.hashes(starts, ends))
    return np.bincount(text, minlength=len(texts)), np.bincount(text[again], minlength=len(texts))


def counts(texts: Texts) -> np.ndarray:
    """The ``COUNTS`` of every text, one column each."""
    data = texts.data
    begins = (data & 0xC0) != 0x80  # the first byte of each character
    lines, again = repeated_lines(texts)
    columns = [
        np.diff(texts.first_word),
        texts.count(begins & ~SPACES[data]),
        texts.count(SYMBOLS[data]),
        again,
        texts.count_words(repeated_words(texts)),
        lines,
        texts.count(CAPITALS[data]),
        texts.count(MARKS[data]),
    ]
    return np.stack(columns, axis=1).astype(np.int64)


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, ``text``, by its counts (for ``mapInArrow``)."""
    for batch in batches:
        found = [counts(texts) for _, _, texts in slices(batch["text"])]
        table = np.concatenate(found) if found else np.zeros((0, len(COUNTS)), np.int64)
        names = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), *map(pa.array, table.T)], [*names, *COUNTS])

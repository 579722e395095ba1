"""Words of many texts at once, as arrays of byte positions.

Word separators are ASCII, so words can be found in the UTF-8 bytes directly. An Arrow string
column already holds the texts of a batch end to end, and numpy finds and hashes all its words
in a few passes without making a Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts handled together; longer single texts are still taken whole.
SLICE_BYTES = 1 << 21


def byte_set(values: bytes | range) -> np.ndarray:
    """For every byte value, whether it is one of ``values``."""
    found = np.zeros(256, bool)
    found[list(values)] = True
    return found


SPACES = byte_set(b" \t\n\v\f\r")

_FOLDED = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Constants of the hashes: odd, so that multiplying by them loses nothing.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over all 64 bits; different values stay different."""
    values = values ^ (values >> np.uint64(30))
    values = values * _MIX[0]
    values = values ^ (values >> np.uint64(27))
    values = values * _MIX[1]
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)


def _powers(count: int, base: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2 ** 64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


@dataclass
class Texts:
    """Some texts of a batch: their bytes end to end, and where each text and word lies.

    ``first_word[i] : first_word[i + 1]`` are the words of text ``i``; a word's bytes are
    ``data[start : end]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.first_word))

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many of each text's bytes are ``marked``."""
        return np.diff(np.append(0, np.cumsum(marked))[self.bounds])

    def count_words(self, marked: np.ndarray) -> np.ndarray:
        """How many of each text's words are ``marked``."""
        return np.diff(np.append(0, np.cumsum(marked))[self.first_word])

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        return self.hashes(self.starts, self.ends)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each ``data[start : end]``; no start may lie at the end of the data."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        base = 0xD6E8FEB86659FD93
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _powers(len(self.data), base), out=sums[1:])
        shift = _powers(len(self.data), _inverse(base))[starts]
        return mixed((sums[ends] - sums[starts]) * shift)


def split_words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACES) -> Texts:
    """Find the words of the texts ``data[bounds[i] : bounds[i + 1]]``."""
    inside = ~separators[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    at = bounds[:-1][bounds[:-1] < len(data)]
    before[at] = False  # a text begins a new word
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    cut = bounds[1:-1]
    after[cut[cut > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Texts(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of its texts; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(
    column: pa.Array, size: int = SLICE_BYTES, separators: np.ndarray = SPACES, fold: bool = False
) -> Iterator[tuple[int, int, Texts]]:
    """The column's texts, split into words, a few MB at a time: ``(from row, to row, texts)``.

    With ``fold``, A-Z become lower case.
    """
    data, bounds = text_buffers(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        part = bounds[row : to + 1]
        taken = data[part[0] : part[-1]]
        yield row, to, split_words(_FOLDED[taken] if fold else taken, part - part[0], separators)
        row = to


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values of ``words``, by first position."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    base = 0xA0761D6478BD642F
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(len(words), base), out=sums[1:])
    starts = np.arange(len(words) - length + 1)
    return mixed((sums[length:] - sums[:-length]) * _powers(len(words), _inverse(base))[starts])


def repeated_within(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur twice or more in their text, and which of these are not the first there."""
    whole = mixed(hashes + mixed(texts.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(whole, kind="stable")
    same = np.diff(whole[order]) == 0
    again, repeated = np.zeros(len(whole), bool), np.zeros(len(whole), bool)
    again[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated | again, again

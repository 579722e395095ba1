"""Removal of long word passages that occur more than once, by recompression.

A passage counts as repeated if some window of ``window`` consecutive words occurs anywhere else
in the corpus. Comparing all windows with each other would need every window in one place, so
documents are first rewritten in rounds, as in recompression:

* a run of one symbol becomes a new symbol, and so does each pair of a "left" and a "right"
  symbol, a symbol's side being a bit of its name;
* a new symbol's name is a hash of what it stands for, so every task names the same run or pair
  alike, without a shared dictionary.

Whether a symbol is formed depends only on a few words around it. Those words are tracked, so for
every window the symbols that it fixes by itself are known, and equal windows fix equal symbols.
Each window travels with one of its highest symbols, the one with the smallest name. Equal
windows therefore meet where that shared symbol reveals them, next to few others, and a hash of
all the window's words verifies the repeat. Neighbouring windows mostly share their symbol and
travel as one row.

A passage that very many documents share is recognized inside a task first; the task then sends
a single witness of it instead of every occurrence. Some symbols are fixed by so many different
windows that one task would get too many of them. A sample of the corpus shows which these are, and
their windows are dealt out by their own hash as well. Only the way they travel depends on that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.words import Texts, mixed, slices, window_hashes
from cohortflow.session import materialize, ship_package

WINDOW_WORDS = 35
ROUNDS = 3
# Bytes of each window's hash that travel, besides the 8 bytes of its symbol's name.
HASH_BYTES = 6
# Text handled at once by a task, and windows compared at once.
SLICE_BYTES = 8 << 20
COMPARED_WINDOWS = 1_000_000
# Symbols with more than this share of all windows count as frequent, judged by one document in
# so many; each one's windows are dealt out to so many places.
FREQUENT = 0.001
SAMPLED = 100
SPREAD = 256
NO_SYMBOLS = np.zeros(0, np.uint64)

PACKET_SCHEMA = "symbol bigint, row_key bigint, start int, count int, known boolean, hashes binary"
RUN_SCHEMA = "row_key bigint, start int, stop int"


@dataclass
class Symbols:
    """Symbols in text order: names, and the words ``low : high`` that decide each of them."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray
    text: np.ndarray


def _neighbours(symbols: Symbols, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each symbol, ``low`` of the one before and ``high`` of the one after it.

    At the ends of a text they lie one word outside it, where no window of the text reaches.
    """
    before, after = np.empty_like(symbols.low), np.empty_like(symbols.high)
    before[1:], after[:-1] = symbols.low[:-1], symbols.high[1:]
    first = np.ones(len(before), bool)
    first[1:] = symbols.text[1:] != symbols.text[:-1]
    last = np.roll(first, -1)
    before[first] = edges[symbols.text[first]] - 1
    after[last] = edges[symbols.text[last] + 1] + 1
    return before, after


def compress_runs(symbols: Symbols, edges: np.ndarray) -> Symbols:
    """Each maximal run of one symbol becomes one symbol."""
    new = np.ones(len(symbols.names), bool)
    new[1:] = (symbols.names[1:] != symbols.names[:-1]) | (symbols.text[1:] != symbols.text[:-1])
    starts = np.flatnonzero(new)
    length = np.diff(np.append(starts, len(new)))
    before, after = _neighbours(symbols, edges)
    names = symbols.names[starts]
    runs = length > 1
    names[runs] = mixed(names[runs] + mixed(length[runs].astype(np.uint64)))
    return Symbols(names, before[starts], after[starts + length - 1], symbols.text[starts])


def compress_pairs(symbols: Symbols, edges: np.ndarray, level: int) -> Symbols:
    """Each left symbol followed by a right symbol becomes one symbol with it."""
    right = (mixed(symbols.names + np.uint64(level)) & np.uint64(1)).astype(bool)
    joined = np.zeros(len(right), bool)
    joined[:-1] = ~right[:-1] & right[1:] & (symbols.text[:-1] == symbols.text[1:])
    second = np.zeros(len(right), bool)
    second[1:] = joined[:-1]
    before, after = _neighbours(symbols, edges)
    # A left symbol stays alone because of what follows it, a right one because of what precedes.
    low, high = np.where(right, before, symbols.low), np.where(right, symbols.high, after)
    names = symbols.names.copy()
    at = np.flatnonzero(joined)
    names[at] = mixed(mixed(symbols.names[at]) + symbols.names[at + 1] * np.uint64(3))
    kept = ~second
    return Symbols(names[kept], low[kept], high[kept], symbols.text[kept])


def symbol_levels(words: np.ndarray, texts: Texts, rounds: int) -> list[Symbols]:
    """The words and their symbols after each round."""
    at = np.arange(len(words))
    levels = [Symbols(words, at, at + 1, texts.text_of_word())]
    for level in range(rounds):
        levels.append(compress_pairs(compress_runs(levels[-1], texts.first_word), texts.first_word, level))
    return levels


def _smallest(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The first position of the smallest of ``values[start : stop]``, for many non-empty ranges."""
    power = np.frexp(stop - start)[1] - 1
    table, found = np.arange(len(values)), np.empty(len(start), np.int64)
    for k in range(int(power.max(initial=-1)) + 1):
        if k:
            shift = 1 << (k - 1)
            left, right = table[:-shift], table[shift:]
            table = np.where(values[right] < values[left], right, left)
        here = power == k
        left, right = table[start[here]], table[stop[here] - (1 << k)]
        found[here] = np.where(values[right] < values[left], right, left)
    return found


def window_symbols(starts: np.ndarray, levels: list[Symbols], length: int) -> np.ndarray:
    """For each window, the smallest name among the highest symbols that the window fixes."""
    names = np.zeros(len(starts), np.uint64)
    open_ = np.arange(len(starts))
    for symbols in reversed(levels):
        first = np.searchsorted(symbols.low, starts[open_], "left")
        after = np.searchsorted(symbols.high, starts[open_] + length, "right")
        found = first < after
        order = mixed(symbols.names)
        names[open_[found]] = order[_smallest(order, first[found], after[found])]
        open_ = open_[~found]
    return names


def _runs(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the stretches of true ``flags``, cut where ``breaks`` is true."""
    begin = flags & np.append(True, ~flags[:-1] | breaks[1:])
    end = flags & np.append(~flags[1:] | breaks[1:], True)
    return np.flatnonzero(begin), np.flatnonzero(end) + 1


def _packets(
    texts: Texts, keys: np.ndarray, length: int, rounds: int, frequent: np.ndarray = NO_SYMBOLS
) -> pa.RecordBatch | None:
    """The windows of some texts: those repeated here as runs, the others to be compared elsewhere."""
    words = texts.word_hashes()
    hashes = window_hashes(words, length)
    text = texts.text_of_word()
    starts = np.flatnonzero(text[: len(hashes)] == text[length - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    if not len(starts):
        return None
    hashes, text = hashes[starts], text[starts]
    order = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[order]) == 0
    repeated, again = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    again[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    repeated |= again
    gap = np.append(True, np.diff(starts) != 1)

    symbols = window_symbols(starts, symbol_levels(words, texts, rounds), length)
    spread = np.isin(symbols, frequent)
    symbols[spread] = mixed(symbols[spread] + hashes[spread] % np.uint64(SPREAD))
    sent = np.flatnonzero(~again)  # of the windows repeated here, one witness
    known = repeated[sent]
    new = np.append(True, (np.diff(sent) != 1) | (np.diff(symbols[sent]) != 0) | (known[1:] != known[:-1]))
    new |= gap[sent]
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(sent)))
    data = np.ascontiguousarray(hashes[sent].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
    offsets = (np.append(first, len(sent)) * HASH_BYTES).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    run, stop = _runs(repeated, gap)
    local = starts - texts.first_word[text]
    row = keys[np.concatenate([text[sent[first]], text[run]])]
    # Runs found here only pass through, dealt out by their document.
    columns = [
        np.concatenate([symbols[sent[first]].view(np.int64), keys[text[run]]]),
        row,
        np.concatenate([local[sent[first]], local[run]]).astype(np.int32),
        np.concatenate([counts, stop - run]).astype(np.int32),
        np.concatenate([known[first], np.ones(len(run), bool)]),
    ]
    binary = pa.concat_arrays([packed, pa.nulls(len(run), pa.binary())])
    names = ["symbol", "row_key", "start", "count", "known", "hashes"]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), binary], names)


def _repeats(table: pa.Table) -> pa.RecordBatch:
    """The runs of repeated windows among packets that hold all packets of their symbols."""
    table = table.combine_chunks()
    key, start, count = (table[n].to_numpy() for n in ("row_key", "start", "count"))
    packets = ~table["hashes"].is_null().to_numpy()
    rows, begin, end = [key[~packets]], [start[~packets]], [(start + count)[~packets]]
    if packets.any():
        held = table.filter(pa.array(packets))
        data = b"".join(held["hashes"].to_pylist())
        hashes = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
        hashes[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
        count, key, start = count[packets], key[packets], start[packets]
        packet = np.repeat(np.arange(len(count)), count)
        symbol = held["symbol"].to_numpy().view(np.uint64)[packet]
        whole = mixed(mixed(symbol) + hashes.view(np.uint64).ravel())
        order = np.argsort(whole)
        same = np.diff(whole[order]) == 0
        found = np.zeros(len(whole), bool)
        found[order[1:][same]] = True
        found[order[:-1][same]] = True
        found &= ~held["known"].to_numpy()[packet]
        first = np.cumsum(count) - count
        run, stop = _runs(found, np.append(True, np.diff(packet) != 0))
        at = packet[run]
        rows.append(key[at])
        begin.append(start[at] + run - first[at])
        end.append(start[at] + stop - first[at])
    columns = [np.concatenate(x) for x in (rows, begin, end)]
    types = (np.int64, np.int32, np.int32)
    return pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, types)], ["row_key", "start", "stop"])


def _repeats_by_symbol(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_repeats`` of packets that arrive sorted by symbol, a bounded number of them at a time."""
    held: list[pa.RecordBatch] = []
    windows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        symbol = batch["symbol"].to_numpy()
        if windows >= COMPARED_WINDOWS and symbol[0] != symbol[-1]:
            cut = int(np.searchsorted(symbol, symbol[-1], "left"))
            yield _repeats(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held, windows, batch = [], 0, batch.slice(cut)
        held.append(batch)
        windows += int(batch["count"].to_numpy().sum())
    if held:
        yield _repeats(pa.Table.from_batches(held))


def frequent_symbols(docs: DataFrame, window: int, rounds: int, share: float = FREQUENT, every: int = SAMPLED) -> np.ndarray:
    """Symbols that more than ``share`` of the windows travel with, judged by one in ``every`` documents.

    There can't be more than ``1 / share`` of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            for row, to, texts in slices(batch["text"], SLICE_BYTES):
                if (packets := _packets(texts, keys[row:to], window, rounds)) is not None:
                    yield packets.select(["symbol", "count"])

    sample = docs.where(F.pmod("row_key", F.lit(every)) == 0).select("row_key", "text")
    counts = sample.mapInArrow(count, "symbol bigint, count int").groupBy("symbol").agg(F.sum("count").alias("n"))
    counts = materialize(counts)
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") > share * total).collect()
    return np.array([r.symbol for r in found], np.int64).view(np.uint64)


def repeated_runs(docs: DataFrame, window: int = WINDOW_WORDS, rounds: int = ROUNDS) -> DataFrame:
    """Where repeated windows start: ``row_key, start, stop`` (window starts, ``stop`` excluded).

    ``docs`` has ``row_key`` and ``text``. Runs of one document may touch, but not overlap.
    """
    ship_package(docs.sparkSession)
    frequent = frequent_symbols(docs, window, rounds)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            for row, to, texts in slices(batch["text"], SLICE_BYTES):
                if (packets := _packets(texts, keys[row:to], window, rounds, frequent)) is not None:
                    yield packets

    packets = docs.select("row_key", "text").mapInArrow(name, PACKET_SCHEMA)
    met = packets.repartition("symbol").sortWithinPartitions("symbol")
    return met.mapInArrow(_repeats_by_symbol, RUN_SCHEMA)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, rounds: int = ROUNDS) -> DataFrame:
    """Every document without the words that lie in a repeated window of ``window`` words.

    Words are what ASCII white space separates, compared as written. Windows are judged on the
    input, so all occurrences go, not all but one. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the kept words joined by single spaces. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. A null text has no words, documents
    shorter than a window keep all theirs, rows that occur twice lose every full window, and
    an empty table gives an empty result.
    """
    keyed = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("doc_id", "text").alias("row_key")
    )
    runs = repeated_runs(keyed, window, rounds)
    # A document has at most one run for every word, and few in practice. Rows that are equal in id
    # and text share their runs.
    per_row = runs.groupBy(F.col("row_key").alias("_key")).agg(F.collect_set(F.struct("start", "stop")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, runs in zip(batch["text"], batch["runs"].to_pylist(), strict=True):
                words = (text.as_py() or "").encode().split()
                covered = np.zeros(len(words), bool)
                for run in runs or ():
                    covered[run["start"] : run["stop"] + window - 1] = True
                total.append(len(words))
                removed.append(int(covered.sum()))
                left = [words[i] for i in np.flatnonzero(~covered)] if removed[-1] else words
                kept.append(b" ".join(left).decode())
            columns = [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    joined = keyed.join(per_row, F.col("row_key") == F.col("_key"), "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, text string")

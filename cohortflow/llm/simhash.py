"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared exactly, tile by tile. A tile holds the fingerprints whose eight bytes
have the same population counts. Two fingerprints within ``max_bits`` of each other can't have
population counts that differ by more than that in total, so a tile is only compared with the few
tiles around it, and of each such pair of tiles only one side travels. A task compares what meets
in a tile with exclusive-or and bit counts.

Equal fingerprints are merged before, so thousands of exact copies are one fingerprint, and every
task hands on a spanning forest of the links it finds, not the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.graph import components, forest
from cohortflow.session import materialize, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Fingerprints taken in, and pairs compared, at once.
TILE_ROWS = 250_000
PAIRS = 1 << 21


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; zero without words.

    Words are what ASCII white space separates, with A-Z in lower case. A bit is set if it is set
    in the XXH64 of over half the shingles, repeated ones included. Texts shorter than a shingle
    are one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` (the 64 bits as a bigint)."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return source.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _steps(max_bits: int) -> np.ndarray:
    """Differences of eight population counts within ``max_bits``; of each and its opposite, one."""
    around = [s for s in product(range(-max_bits, max_bits + 1), repeat=8) if sum(map(abs, s)) <= max_bits]
    return np.array([s for s in around if s >= (0,) * 8], np.int64)


def _visits(batches: Iterator[pa.RecordBatch], steps: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each fingerprint in its own tile, and as a visitor in the tiles it must be compared with."""
    places = np.int64(16) ** np.arange(8)
    for batch in batches:
        bits, doc = batch["fingerprint"].to_numpy(), batch["doc_id"].to_numpy()
        counts = np.bitwise_count(np.ascontiguousarray(bits).view(np.uint8).reshape(-1, 8)).astype(np.int64)
        for step in steps:
            there = counts + step
            real = ((there >= 0) & (there <= 8)).all(axis=1)
            home = np.full(int(real.sum()), not step.any())
            columns = [(there @ places)[real], bits[real], doc[real], home]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["tile", "fingerprint", "doc_id", "home"])


def _links(table: pa.Table, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within whole tiles; in each tile the fingerprints at home come first."""
    tile, bits, doc, home = (table[n].to_numpy() for n in ("tile", "fingerprint", "doc_id", "home"))
    ends = np.searchsorted(tile, tile, "right")
    own = np.flatnonzero(home)
    partners = ends[own] - own - 1  # everything after it in its tile
    own, partners = own[partners > 0], partners[partners > 0]
    upto = np.cumsum(partners)
    lefts, rights, at = [], [], 0
    while at < len(own):
        to = max(at + 1, int(np.searchsorted(upto, upto[at] - partners[at] + PAIRS, "right")))
        count = partners[at:to]
        left = np.repeat(own[at:to], count)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
        near = np.bitwise_count(bits[left] ^ bits[right]) <= max_bits
        a, b = forest(doc[left[near]], doc[right[near]])
        lefts.append(a)
        rights.append(b)
        at = to
    if lefts:
        a, b = forest(np.concatenate(lefts), np.concatenate(rights))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["node", "root"])


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """``_links`` of fingerprints that arrive sorted by tile, some tiles at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tile = batch["tile"].to_numpy()
        if sum(b.num_rows for b in held) >= TILE_ROWS and tile[0] != tile[-1]:
            cut = int(np.searchsorted(tile, tile[-1], "left"))
            yield from _links(pa.Table.from_batches([*held, batch.slice(0, cut)]), max_bits)
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield from _links(pa.Table.from_batches(held), max_bits)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints that differ in at most ``max_bits`` bits are linked; ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document's own included. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. Null, empty and blank texts share the
    fingerprint zero and are linked like any other. Repeated rows come back as often as they
    occur; rows with a null ``doc_id`` get the component of their fingerprint, which is null if
    only such rows have it. An empty table gives an empty result.
    """
    marked = materialize(fingerprints(docs, shingle_words))
    firsts = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    steps = _steps(max_bits)
    visits = firsts.where("doc_id is not null").mapInArrow(
        lambda b: _visits(b, steps), "tile bigint, fingerprint bigint, doc_id bigint, home boolean"
    )
    met = visits.repartition("tile").sortWithinPartitions("tile", F.col("home").desc())
    links = met.mapInArrow(lambda b: _compare(b, max_bits), "node bigint, root bigint")
    roots = firsts.join(components(links), F.col("doc_id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_bits"), F.coalesce("root", "doc_id").alias("component_id")
    )
    return marked.join(roots, F.col("fingerprint") == F.col("_bits"), "left").drop("_bits")

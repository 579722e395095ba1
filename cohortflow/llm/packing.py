"""Best-fit packing of tokenized documents into training sequences of one length.

Documents are cut only if they are longer than a sequence. Packing then works in rounds that
merge like a tree:

1. Every task tokenizes its documents and packs their pieces best-fit, longest first. It emits
   the sequences that are nearly full.
2. The pieces of underfull sequences go on to fewer tasks, which pack them again together with
   what other tasks left over, and again emit what is nearly full.
3. The last round, in which merging no longer shrinks the rest, emits everything.

Only piece sizes travel between the rounds, never texts or ids. A task gets at most
``pieces_per_task`` pieces, so a rest that no packing can improve stays spread over many tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.tokens import word_encoder
from cohortflow.session import materialize, ship_package

SEQUENCE_TOKENS = 2048
# A sequence with at most this share of unused places is not opened again.
SLACK = 1 / 256
PIECES_PER_TASK = 200_000

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
LAYOUT_SCHEMA = f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint, done boolean"
_PIECE_FIELDS = ("piece", "start", "length", "ids_crc32")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items longest first, each into the fullest bin that still has room for it.

    Returns the bin and the offset of every item, and the number of used places of every bin.
    """
    bins, offsets, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free places
    levels = 0  # bit r is set if some bin has r free places
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = levels >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            target = with_room[free].pop()
            if not with_room[free]:
                levels &= ~(1 << free)
        else:
            free, target = capacity, len(used)
            used.append(0)
        bins[item], offsets[item] = target, used[target]
        used[target] += length
        if free > length:
            with_room[free - length].append(target)
            levels |= 1 << (free - length)
    return bins, offsets, np.array(used, np.int64)


def _packed(pieces: list[pa.RecordBatch], capacity: int, level: int, last: bool) -> Iterator[pa.RecordBatch]:
    """One task's pieces with their places; ``done`` marks those of nearly full sequences."""
    if not pieces:
        return
    table = pa.Table.from_batches(pieces).combine_chunks()
    bins, offsets, used = best_fit(table["length"].to_numpy(), capacity)
    full = used >= capacity - int(capacity * SLACK)
    first = (level << 57) + (TaskContext.get().partitionId() << 32)
    table = table.append_column("sequence_id", pa.array(first + bins)).append_column("offset", pa.array(offsets))
    yield from table.append_column("done", pa.array(full[bins] | last)).to_batches()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Place every document in sequences of at most ``sequence_tokens`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document is its ids
    followed by ``end_id``, so a null or empty text is one id long. Documents longer than a
    sequence are cut into full pieces and a rest. One row per piece: ``doc_id``, ``piece``
    (from 0), ``start`` (the document's ids before it), ``length``, ``ids_crc32`` (of the ids
    as little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset`` (its place in the
    sequence, without gaps). Repeated rows are packed as often as they occur; a null ``doc_id``
    stays null; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # A vocabulary file has a fixed size; workers may not see the file itself.
    tokenizer = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        end = int(end_id).to_bytes(4, "little")
        found = []
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                data = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(data), 4 * sequence_tokens)):
                    part = data[at : at + 4 * sequence_tokens]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), start, length, crc]
            found.append(pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", *_PIECE_FIELDS]))
        yield from _packed(found, sequence_tokens, 0, False)

    def pack_again(level: int, last: bool):
        return lambda batches: _packed(list(batches), sequence_tokens, level, last)

    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    placed = materialize(source.mapInArrow(tokenize, LAYOUT_SCHEMA))
    rounds, rest = [placed.where("done")], placed.where("not done")
    before, pieces = float("inf"), rest.count()
    while pieces:
        tasks = -(-pieces // pieces_per_task)
        last = tasks == 1 or pieces > 0.9 * before
        spread = rest.drop("sequence_id", "offset", "done").repartition(tasks)
        placed = materialize(spread.mapInArrow(pack_again(len(rounds), last), LAYOUT_SCHEMA))
        rounds.append(placed.where("done"))
        rest = placed.where("not done")
        before, pieces = pieces, 0 if last else rest.count()
    packed = rounds[0]
    for more in rounds[1:]:
        packed = packed.unionByName(more)
    return packed.drop("done")


def sequence_ids(docs: DataFrame, layout: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its ``ids`` in order.

    ``layout`` comes from ``pack_documents(docs)`` with the same tokenizer; ``doc_id`` must be
    unique and not null. A sequence has a bounded length, so gathering its pieces is safe.
    """
    ship_package(docs.sparkSession)
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                data = np.frombuffer(encoder.encode(row["text"]) + end, "<u4")
                for p in row["pieces"]:
                    part = data[p["start"] : p["start"] + p["length"]]
                    rows.append({"sequence_id": p["sequence_id"], "offset": p["offset"], "ids": part.tolist()})
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.list_(pa.int32()))])
            )

    places = layout.groupBy("doc_id").agg(
        F.collect_list(F.struct("sequence_id", "offset", "start", "length")).alias("pieces")
    )
    parts = docs.select("doc_id", "text").join(places, "doc_id").select("text", "pieces")
    cut_up = parts.mapInArrow(cut, "sequence_id bigint, offset bigint, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return cut_up.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda x: x["ids"])).alias("ids"))

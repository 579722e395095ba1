"""Vectors compressed to one small number per part, the nearest entry of that part's codebook.

The nearest entry is found by intersecting slices. In every dimension of a part the entries are
sorted, and each place in that order carries the set of entries before it, as the bits of one
64-bit mask. A vector's distance to some entry is its initial radius. The entries within the radius
in one dimension are then a slice of the order, its mask is the difference of two prefix masks, and
the masks of all dimensions ANDed leave the candidates. Every entry at least as near as the first
one is among them, so comparing the candidates alone gives the exact nearest entry.

All work is on whole numbers: results don't depend on how the rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from cohortflow.llm.search import floored
from cohortflow.session import materialize, ship_package

PARTS = 16
ENTRIES = 64  # one bit of a mask each
ROUNDS = 2
# Vectors handled together.
SLICE_ROWS = 8192
# Larger components count as this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``points``, the nearest row of ``entries`` (64 at most) and its squared distance.

    Of equally near entries the first is taken. Both arrays hold 64-bit whole numbers.
    """
    # The initial radius: the distance to the entry with the most similar sum.
    order = np.argsort(entries.sum(axis=1), kind="stable")
    guess = order[np.searchsorted(entries.sum(axis=1)[order], points.sum(axis=1)).clip(max=len(entries) - 1)]
    radius = np.sqrt(((points - entries[guess]) ** 2).sum(axis=1)).astype(np.int64) + 1

    found = np.full(len(points), ~np.uint64(0))
    bits = np.uint64(1) << np.arange(len(entries), dtype=np.uint64)
    for point, entry in zip(points.T, entries.T, strict=True):
        order = np.argsort(entry, kind="stable")
        before = np.append(np.uint64(0), np.bitwise_or.accumulate(bits[order]))
        low = np.searchsorted(entry[order], point - radius, "left")
        high = np.searchsorted(entry[order], point + radius, "right")
        found &= before[high] ^ before[low]

    marks = np.unpackbits(found.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, entry = np.nonzero(marks)
    distance = ((points[row] - entries[entry]) ** 2).sum(axis=1)
    starts = np.searchsorted(row, np.arange(len(points)))
    least = np.minimum.reduceat(distance, starts)
    chosen = np.minimum.reduceat(np.where(distance == least[row], entry, ENTRIES), starts)
    return chosen, least


def _split(column: pa.Array, parts: int, width: int) -> Iterator[np.ndarray]:
    """The vectors of a list column, some at a time, as (vector, part, component); short parts end in zeros."""
    for at in range(0, len(column), SLICE_ROWS):
        taken = column.slice(at, SLICE_ROWS)
        flat = taken.flatten().to_numpy(zero_copy_only=False).reshape(len(taken), -1).clip(-LARGEST, LARGEST)
        yield np.pad(flat, ((0, 0), (0, parts * width - flat.shape[1]))).reshape(-1, parts, width)


def _sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many parts each entry is nearest to, and their sum, for all rows of a task."""
    parts, entries, width = codebooks.shape
    totals, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
    for batch in batches:
        for points in _split(batch["v"], parts, width):
            for part in range(parts):
                chosen, _ = nearest_entries(points[:, part], codebooks[part])
                np.add.at(totals[part], chosen, points[:, part])
                counts[part] += np.bincount(chosen, minlength=entries)
    part, entry = np.nonzero(counts)
    columns = [part * entries + entry, counts[part, entry]]
    total = pa.array(list(totals[part, entry]), pa.list_(pa.int64()))
    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), total], ["place", "n", "total"])


def _codes(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each row with its code and error in place of its vector."""
    parts, _, width = codebooks.shape
    for batch in batches:
        codes, errors = [np.zeros((0, parts), np.int32)], [np.zeros(0, np.int64)]
        for points in _split(batch["v"], parts, width):
            found = [nearest_entries(points[:, part], codebooks[part]) for part in range(parts)]
            codes.append(np.stack([c for c, _ in found], axis=1).astype(np.int32))
            errors.append(sum(e for _, e in found))
        code = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(codes).ravel()), parts).cast(pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch["row"], code, pa.array(np.concatenate(errors))], ["row", "code", "error"])


def _whole(vectors: DataFrame, vector: str, keep: Sequence[str]) -> DataFrame:
    """``row`` (the id and the columns ``keep``) and the whole-numbered components ``v``."""
    rows = vectors.select(F.struct("vec_id", *keep).alias("vec_id"), F.col(vector).alias("v"))
    return floored(rows, "v").select(F.col("vec_id").alias("row"), "v").where(F.size("v") > 0)


def fit_codebooks(
    vectors: DataFrame, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """The codebooks of all parts, as (part, entry, component).

    They start as the parts of the vectors with the smallest ``vec_id`` (ties by components). Every
    round moves each entry to the rounded-down mean of the parts that it is nearest to; an entry
    without any stays. What reaches the driver is the codebooks and their sums, whose size is fixed.
    A table with fewer vectors than ``entries`` gives that many entries, an empty one none.
    """
    if not 0 < entries <= ENTRIES:
        raise ValueError(f"a codebook has 1 to {ENTRIES} entries")
    ship_package(vectors.sparkSession)
    rows = _whole(vectors, vector, [])
    first = [r.v for r in rows.orderBy(F.col("row.vec_id").asc_nulls_last(), "v").limit(entries).collect()]
    size = len(first[0]) if first else 0
    first = [v for v in first if len(v) == size]
    width = -(-size // parts)
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = next(_split(pa.array(first, pa.list_(pa.int64())), parts, width)).swapaxes(0, 1).copy()
    same = rows.where(F.size("v") == size).select("v")
    for _ in range(rounds):
        now = codebooks.copy()
        sums = same.mapInArrow(lambda b, now=now: _sums(b, now), "place bigint, n bigint, total array<bigint>")
        total = F.array(*[F.sum(F.col("total")[i]) for i in range(width)])
        for place, n, moved in sums.groupBy("place").agg(F.sum("n"), total).collect():
            codebooks[divmod(place, codebooks.shape[1])] = [value // n for value in moved]
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: np.ndarray, vector: str = "embedding", keep: Sequence[str] = ()
) -> DataFrame:
    """Every vector's ``vec_id``, the columns ``keep``, its ``code`` and its ``error``.

    ``code`` is the number of the nearest codebook entry for each part, ``error`` the sum of their
    squared distances. Vectors that are null or empty, hold a null, infinite or NaN component, or
    differ in length from those the codebooks were made for, are left out. Repeated rows come back
    as often as they occur.
    """
    ship_package(vectors.sparkSession)
    rows = _whole(vectors, vector, keep)
    parts, entries, width = codebooks.shape
    rows = rows.where(F.ceil(F.size("v") / parts) == width) if entries else rows.limit(0)
    schema = StructType(
        [rows.schema["row"], StructField("code", ArrayType(IntegerType())), StructField("error", LongType())]
    )
    return rows.mapInArrow(lambda b: _codes(b, codebooks), schema).select("row.*", "code", "error")


def decode_vectors(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``codes`` with ``v``, the whole-numbered vector that each ``code`` stands for."""
    entry = lambda part: F.element_at(F.lit(codebooks[part].tolist()), F.col("code")[part] + 1)
    return codes.withColumn("v", F.concat(*[entry(part) for part in range(len(codebooks))]))


def with_label_errors(codes: DataFrame, label: str = "label") -> DataFrame:
    """``codes`` with ``label_error``, the summed ``error`` of all rows with the same ``label``.

    Rows without a label count as one label. Errors are summed in every task before they meet.
    """
    codes = materialize(codes)
    sums = codes.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, codes[label].eqNullSafe(sums["_label"])).drop("_label")

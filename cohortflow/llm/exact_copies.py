"""Documents with exactly the same text, found by radix partitioning from the first byte on.

The corpus is split by text size, then by the next bytes of every text, and again by the bytes
after those. A document whose part holds no other is done; so is a part whose texts have ended,
for these are equal byte by byte. Only the bytes not yet compared of texts that still have company
go on to the next level. Each level reads more bytes than the one before, so that even very long
copies take few levels.

A part can hold any share of the corpus. Its size is counted with partial sums in every task, and
adaptive execution deals the rows of large parts to many tasks when they learn their part.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.session import materialize, scratch_dir

FIRST_BYTES = 64
GROWTH = 16


def one_spaced(text: str | Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")


def exact_copies(
    docs: DataFrame, keep: Sequence[str] = (), first_bytes: int = FIRST_BYTES, growth: int = GROWTH
) -> DataFrame:
    """Every document's ``doc_id``, ``keep_id``, ``group_size`` and ``kept``, and the columns ``keep``.

    Texts are equal if they are the same after ``one_spaced``. Of equal ones the row with the
    smallest ``doc_id`` is kept, and all of them carry its id as ``keep_id``. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored unless named in ``keep``, whose names must
    differ from those of the result. Null, empty and blank-free texts are handled alike. Repeated
    rows come back as often as they occur, one of them kept; a null ``doc_id`` comes after all
    others, so ``keep_id`` is null only where no equal text has an id. An empty table gives an
    empty result.
    """
    folder = scratch_dir(docs.sparkSession, "copies")
    carried = F.struct("doc_id", *keep).alias("row")
    rest = one_spaced("text").cast("binary")
    # The size is the first digit: texts of one part end together.
    rows = docs.select(carried, F.octet_length(rest).cast("bigint").alias("part"), rest.alias("rest"))
    done, level, width = [], 0, first_bytes
    while True:
        rows = rows.withColumn("digit", F.substring("rest", 1, width))
        parts = rows.groupBy("part", "digit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        parts = materialize(parts.select("part", "digit", F.monotonically_increasing_id().alias("next")))
        left = F.when(F.col("next").isNotNull() & (F.octet_length("rest") > width), F.expr(f"substring(rest, {width + 1})"))
        split = rows.join(parts, ["part", "digit"], "left").select("row", F.col("next").alias("part"), left.alias("rest"))
        split.write.parquet(f"{folder}/{level}")
        split = docs.sparkSession.read.schema(split.schema).parquet(f"{folder}/{level}")
        done.append(split.where("rest is null").select("row", F.lit(level).alias("level"), "part"))
        rows = split.where("rest is not null")
        if rows.isEmpty():
            break
        level, width = level + 1, width * growth

    ended = materialize(reduce(DataFrame.unionAll, done).withColumn("place", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id").alias("id"), "place")).alias("first")
    together = ended.where("part is not null")
    groups = together.groupBy("level", "part").agg(first, F.count(F.lit(1)).alias("group_size"))
    copies = together.join(groups, ["level", "part"]).select(
        "row.doc_id",
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("first.place")).alias("kept"),
        *[f"row.{name}" for name in keep],
    )
    single = ended.where("part is null").select(
        "row.doc_id",
        F.col("row.doc_id").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"),
        *[f"row.{name}" for name in keep],
    )
    return single.unionAll(copies)

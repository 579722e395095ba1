"""How the filters of a corpus interact: what each would remove before or after the others.

The documents' files are read as a stream, a share of them at a time. Every text gets a mask with
one bit for each filter that it fails. All but one of the filters look at the text alone. A copy
fails the last one if a document with a smaller id has the same text, and that document may arrive
later. So the stream keeps a state for each text: its smallest id so far and where that document
was counted. When a smaller id arrives, the earlier document's count is taken back and entered again
as a copy's.

What leaves the stream are changes to a small table: documents for each part of the corpus and
mask. Every order of the filters is then answered from that table, without reading texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.statistics import CAPITALS
from cohortflow.llm.words import Texts, byte_set, repeated_within, slices
from cohortflow.session import materialize, scratch_dir, ship_package

MARKUP = byte_set(b"#$%&*|")


def too_short(texts: Texts) -> np.ndarray:
    """Under 50 words."""
    return np.diff(texts.first_word) < 50


def repetitive(texts: Texts) -> np.ndarray:
    """Under 65 different words in a hundred."""
    _, again = repeated_within(texts.text_of_word(), texts.word_hashes())
    words = np.diff(texts.first_word)
    return 100 * (words - texts.count_words(again)) < 65 * words


def shouting(texts: Texts) -> np.ndarray:
    """Over five capitals (A-Z) in a hundred characters."""
    characters = texts.count((texts.data & 0xC0) != 0x80)
    return 100 * texts.count(CAPITALS[texts.data]) > 5 * characters


def marked_up(texts: Texts) -> np.ndarray:
    """Any of ``# $ % & * |``."""
    return texts.count(MARKUP[texts.data]) > 0


# Each filter's name and which texts fail it; the name of the filter for copies comes after them.
FILTERS: dict[str, Callable[[Texts], np.ndarray]] = {"A": too_short, "B": repetitive, "C": shouting, "D": marked_up}
COPIES = "E"

# Stands for a missing id, which comes after all others.
NO_ID = np.iinfo(np.int64).max
MEASURED = "doc_id bigint, part string, text binary, fails int"
COUNTED = "part string, cell int, n bigint"
FIRSTS = "text binary, doc_id bigint, cells array<struct<part:string,cell:int,n:bigint>>"


def _measured(batches: Iterator[pa.RecordBatch], filters: dict[str, Callable]) -> Iterator[pa.RecordBatch]:
    """Each document's id and part, a digest that names its text, and the filters that the text fails."""
    for batch in batches:
        for row, to, texts in slices(batch["text"]):
            fails = sum(test(texts).astype(np.int32) << bit for bit, test in enumerate(filters.values()))
            names = [sha256(texts.data[a:b]).digest() for a, b in zip(texts.bounds, texts.bounds[1:])]
            kept = batch.slice(row, to - row)
            columns = [kept["doc_id"], kept["part"], pa.array(names, pa.binary()), pa.array(fails, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "text", "fails"])


def _first_documents(rows: DataFrame) -> DataFrame:
    """For each ``text`` the smallest ``doc_id`` and the ``cells`` that its rows were counted in."""
    cells = F.flatten(F.collect_list("cells")).alias("cells")  # of one document, so few
    documents = rows.groupBy("text", "doc_id").agg(cells)
    return documents.groupBy("text").agg(F.min(F.struct("doc_id", "cells")).alias("first"))


def _take_in(batch: DataFrame, number: int, folder: str, copy: int) -> None:
    """Store what the documents of one micro-batch change; ``copy`` is the bit of the filter for copies.

    The state, each text's first document, is a log: a batch adds the texts that it changed. A batch
    that is run again reads only the log of those before it, and replaces its own part.
    """
    spark = batch.sparkSession
    seen = materialize(batch.groupBy("text", "doc_id", "part", "cell").agg(F.count(F.lit(1)).alias("n")))
    new = _first_documents(seen.select("text", "doc_id", F.array(F.struct("part", "cell", "n")).alias("cells")))
    log = [f"{folder}/firsts/{earlier}" for earlier in range(number)]
    known = spark.read.schema(FIRSTS).parquet(*log) if log else spark.createDataFrame([], FIRSTS)
    both = new.join(_first_documents(known).withColumnRenamed("first", "before"), "text", "left")
    both = both.where("before is null or first.doc_id <= before.doc_id")
    outdone = F.when(F.col("first.doc_id") < F.col("before.doc_id"), F.col("before.cells")).alias("outdone")
    both.select("text", "first.*", outdone).write.mode("overwrite").parquet(f"{folder}/firsts/{number}")

    # Every document counts as a copy, apart from the first of each text.
    firsts = spark.read.parquet(f"{folder}/firsts/{number}")
    as_copy = F.col("cell").bitwiseOR(copy).alias("cell")
    gained, lost = firsts.select(F.inline("cells")), firsts.select(F.inline("outdone"))
    changes = [
        seen.select("part", as_copy, "n"),
        gained.select("part", "cell", "n"), gained.select("part", as_copy, -F.col("n")),
        lost.select("part", "cell", -F.col("n")), lost.select("part", as_copy, "n"),
    ]
    summed = reduce(DataFrame.unionAll, changes).groupBy("part", "cell").agg(F.sum("n").alias("n"))
    summed.write.mode("overwrite").parquet(f"{folder}/changes/{number}")


def _stream(spark: SparkSession, path: str, batches: int) -> DataFrame:
    """The Parquet file or folder ``path`` as a stream of about ``batches`` micro-batches."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    share = max(1, -(-files.getContentSummary(place).getLength() // batches))
    # Streams take folders and patterns, so a single file is named by a pattern that only it matches.
    source = f"{path[:-1]}[{path[-1]}]" if files.getFileStatus(place).isFile() else path
    return spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", share).parquet(source)


def failure_counts(
    spark: SparkSession,
    path: str,
    labels: DataFrame,
    part: str = "source",
    filters: dict[str, Callable] | None = None,
    batches: int = 4,
    folder: str | None = None,
) -> DataFrame:
    """Documents for each ``part``, mask ``fails`` of failed filters, ``good`` and ``toxic``, with their number ``n``.

    Reads the Parquet files under ``path`` that were not read before into ``folder`` (a new one
    unless given), in about ``batches`` micro-batches. Run again with the same ``folder`` after a
    failure, or when files were added, it goes on where it stopped.
    """
    ship_package(spark)
    filters = FILTERS if filters is None else filters
    copy = 1 << len(filters)
    folder = folder or scratch_dir(spark, "audit")
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("bad"),
    )
    named = _stream(spark, path, batches).select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text"
    )
    measured = named.mapInArrow(lambda b: _measured(b, filters), MEASURED)
    flag = lambda name, bit: F.when(F.col(name), copy << bit).otherwise(0)
    cells = measured.join(known, "doc_id", "left").select(
        "text", "part", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"),
        F.col("fails").bitwiseOR(flag("good", 1)).bitwiseOR(flag("bad", 2)).alias("cell"),
    )
    query = cells.writeStream.option("checkpointLocation", f"{folder}/progress")
    query = query.foreachBatch(lambda batch, number: _take_in(batch, number, folder, copy))
    query.trigger(availableNow=True).start().awaitTermination()
    changes = spark.read.schema(COUNTED).option("recursiveFileLookup", True).parquet(f"{folder}/changes")
    totals = changes.groupBy("part", "cell").agg(F.sum("n").alias("n"))
    return totals.select(
        "part",
        F.col("cell").bitwiseAND(2 * copy - 1).alias("fails"),
        (F.col("cell").bitwiseAND(copy << 1) != 0).alias("good"),
        (F.col("cell").bitwiseAND(copy << 2) != 0).alias("toxic"),
        "n",
    )


def filter_orders(counts: DataFrame, names: str) -> DataFrame:
    """What each filter does at each step of each order of ``names``, for every ``part`` of ``counts``.

    ``counts`` comes from ``failure_counts``; bit ``i`` of ``fails`` belongs to ``names[i]``. Returns
    ``part, filter_order, step`` (from 1) and numbers of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail it, but were removed before), ``unique_fails`` (fail no
    other), ``good_lost`` and ``toxic_lost`` (good and toxic ones removed), and ``shapley``, what
    the filter removes in all orders together.
    """
    spark = counts.sparkSession
    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = [
        ("".join(order), step, bit[name], sum(bit[n] for n in order[: step - 1]))
        for order in permutations(names)
        for step, name in enumerate(order, 1)
    ]
    orders = spark.createDataFrame(steps, "filter_order string, step int, own int, earlier int")
    cases = F.array(*[F.struct(F.lit(o).alias("own"), F.lit(e).alias("earlier")) for o, e in sorted({s[2:] for s in steps})])
    fails = F.col("fails").bitwiseAND(F.col("own")) != 0
    gone = F.col("fails").bitwiseAND(F.col("earlier")) != 0
    number = lambda which, name: F.sum(F.when(which, F.col("n")).otherwise(0)).alias(name)
    done = counts.select("*", F.inline(cases)).groupBy("part", "own", "earlier").agg(
        number(~fails & ~gone, "kept"),
        number(fails & ~gone, "removed"),
        number(fails & gone, "redundant"),
        number(F.col("fails") == F.col("own"), "unique_fails"),
        number(fails & ~gone & F.col("good"), "good_lost"),
        number(fails & ~gone & F.col("toxic"), "toxic_lost"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley")
    return done.join(F.broadcast(orders), ["own", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", shapley
    )


def audit_filters(
    spark: SparkSession, path: str, labels: DataFrame, part: str = "source", batches: int = 4, folder: str | None = None
) -> DataFrame:
    """How the five filters act on the documents under ``path``, in every order (see ``filter_orders``).

    The documents need ``doc_id``, ``text`` and the column ``part``; ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``, 1 for good and toxic documents. Other columns are ignored. A null text
    is empty, a null part an empty string. A document without an id comes after all others, and
    rows with equal ids are no copies of each other. Of repeated labels any 1 counts. A table
    without rows gives an empty result.
    """
    counts = failure_counts(spark, path, labels, part, batches=batches, folder=folder)
    return filter_orders(counts, "".join(FILTERS) + COPIES)

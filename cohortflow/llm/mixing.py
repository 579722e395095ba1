"""Mixing sources to target weights by systematic sampling.

A training mix rarely wants its sources in the proportions in which they were crawled. Each
source gets a weight; the weights share a word budget, and no source is repeated more than
``max_repeats`` times. Inside a source every document then has the same expected number of
copies, ``target / source_size``. Systematic sampling turns that expectation into whole copies:
line the documents up, add up their expected copies, shift the running sum by one random
offset, and emit a document once for every whole number its step crosses. Unlike independent
draws, this leaves each source within about one document of its target, because the documents
are lined up by size.

Everything is DataFrame functions. The running sum over a source that holds most of the corpus
is spread over many tasks by ``ordered_position``; only (id, source, size) rows are shuffled,
never texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.ranking import ordered_position
from cohortflow.session import materialize

# A word is a maximal run of characters other than space, tab, newline, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; zero for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """Words to take from each source, given ``(source, source_size)`` with one row per source.

    Sources in code point order (a null source last) take the ``weights`` in turn, over and
    over. They share ``budget`` times all words by weight; a source stops at ``max_repeats``
    times its own size and what it leaves is shared again by weight among the others.

    That repeated sharing ends where every open source has ``weight * level`` for one common
    level, so sources fill up in the order of ``cap / weight`` and running sums give the level:
    no loop is needed. Adds ``target`` (double). One row per source, so one task is enough.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    caps = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))

    fill_order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill_order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # The level if exactly the earlier sources were full. It rises while sources fill up and
    # falls afterwards, so the true level is the highest.
    level = (
        F.sum("source_size").over(everything) * F.lit(float(budget)) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    ) / F.sum("_weight").over(onward)
    levels = caps.withColumn("_level", level)
    target = F.least(F.col("_cap"), F.max("_level").over(everything) * F.col("_weight"))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 42,
    key: str | None = None,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies, taken``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored, whatever
    their names. ``size`` is the document's word count, ``copies`` how often it is taken (never
    above ``max_repeats`` rounded up), ``taken`` the words that makes. Null sources form one
    source of their own, documents without words count as size 0 and are sampled like any
    other, repeated rows are rows of their own, and an empty table gives an empty result. The
    same input and ``seed`` give the same mix, however the rows are partitioned.

    ``key`` names a stored column that is unique, for tables in which ``doc_id`` is not. It is
    returned too, so that ``take_copies`` can tell the rows apart.
    """
    # Stored, because sampling the range boundaries would otherwise count all words twice.
    own = [F.xxhash64("text").alias("_text"), F.col(key)] if key else []
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *own))
    order = [F.col("size").asc(), F.col("doc_id").asc_nulls_last(), *([F.col("_text"), F.col(key)] if key else [])]
    ranked = ordered_position(sized, order, by=["source"], name="_rank", start=0)
    per_source = ranked.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(per_source, weights, budget, max_repeats)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    targets = targets.withColumn("_share", share).withColumn("_offset", offset).withColumnRenamed("source", "_source")

    # One row per source: adaptive execution broadcasts it by its measured size.
    joined = ranked.join(targets, F.col("source").eqNullSafe(F.col("_source")), "inner")
    crossed = F.floor(F.col("_offset") + (F.col("_rank") + 1) * F.col("_share")) - F.floor(
        F.col("_offset") + F.col("_rank") * F.col("_share")
    )
    return joined.withColumn("copies", crossed.cast("bigint")).select(
        *["doc_id", "source", "size", "source_size", "target", "copies"],
        (F.col("size") * F.col("copies")).alias("taken"),
        *([key] if key else []),
    )


def take_copies(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents of the mix, each as many times as ``mixed`` takes it; columns as in ``docs``.

    ``mixed`` comes from ``mix_sources(docs)``, with the same ``key`` if one is given; ``key``
    must be unique there. Copies keep their ``doc_id``. A null key matches the row with a null key.
    """
    copies = mixed.where(F.col("copies") > 0).select(F.col(key).alias("_mix_id"), F.col("copies").alias("_copies"))
    joined = docs.join(copies, docs[key].eqNullSafe(copies["_mix_id"]), "inner")
    times = F.sequence(F.lit(1), copies["_copies"].cast("int"))
    return joined.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.explode(times)).select("row.*")

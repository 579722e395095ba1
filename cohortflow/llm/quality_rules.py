"""Documents whose surface statistics are outliers among their language and source.

Fixed rules first reject documents that are too short or repeat themselves. The others become
vectors of transformed statistics. For each language and source, the minimum-covariance-determinant
estimate finds the centre and spread of the half of the documents that lie closest together, so
that junk can't pull the estimate towards itself; documents too far from the centre in Mahalanobis
distance are rejected. Documents with equal statistics, as copies have, count once in the estimate,
so that a text copied often enough to fill most of a group doesn't become its standard. A small group
is measured with the estimate of its whole language; the more different documents it has, the more its
own estimate counts.

The estimate is found by repeating one step over all documents: measure distances with the last
estimate, keep the closest share, and estimate again from these. Each step is one aggregation by
group and distance class. A group that holds most documents is summed up inside the tasks first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.statistics import COUNT_SCHEMA, counted
from cohortflow.operators.ranking import broadcast_if_small, null_safe_join
from cohortflow.session import materialize, ship_package

MIN_WORDS = 50
MAX_REPEATED = 0.5
GROUP = ["lang", "source"]
# A pool is such a group, or all documents of a language (``whole``, with a null source).
POOL = [*GROUP, "whole"]

# Spread that every statistic is granted at least, on its transformed scale: short texts vary
# that much, and a statistic that is zero in all clean texts must not reject a single mark.
SPREAD = {"word_length": 0.06, "symbols": 0.04, "capitals": 0.04, "marks": 0.05, "repeated": 0.15}
NAMES = list(SPREAD)
SIZE = len(NAMES)
ESTIMATE = ["centre", "inverse", "members"]
PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]

CLOSEST = 0.5
# The covariance of the closest half of normal vectors of five statistics, times this, is that of all.
CONSISTENCY = 1.91
# Up to the first number of different documents, a language and source has no say in its measure; with
# the second number more, its own estimate counts for half.
SMALL_GROUP = 10
EVEN_GROUP = 50
# 99.99 % of normal vectors of five statistics have a smaller squared distance.
MAX_DISTANCE = 25.74
STEPS = 6


def _statistics() -> dict[str, Column]:
    """The transformed statistics; square roots even out the spread of shares."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    length = F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log(length),
        "symbols": share("n_symbols", "word_chars"),
        "capitals": share("n_capitals", "word_chars"),
        "marks": share("n_marks", "word_chars"),
        "repeated": share("n_repeat_words", "n_words"),
    }


def _distance(centre: str = "centre", inverse: str = "inverse") -> Column:
    """Squared Mahalanobis distance from ``centre`` with the upper triangle ``inverse``."""
    off = [F.col(n) - F.col(centre)[i] for i, n in enumerate(NAMES)]
    terms = [off[i] * off[j] * F.col(inverse)[k] * (1 if i == j else 2) for k, (i, j) in enumerate(PAIRS)]
    return sum(terms[1:], terms[0])


def _blended(own: Column, language: Column, members: Column) -> Column:
    """The geometric mean of two distances, weighted by how many different documents a group has."""
    beyond = F.pow(F.greatest(members - SMALL_GROUP, F.lit(0)), 2)
    share = F.coalesce(beyond / (beyond + EVEN_GROUP**2), F.lit(0.0))
    least = F.lit(1e-9)
    log = (1 - share) * F.log(F.greatest(language, least)) + share * F.log(F.greatest(F.coalesce(own, least), least))
    return F.exp(log)


def closest_estimate(classes: pd.DataFrame) -> pd.DataFrame:
    """Centre and inverse covariance of a pool's closest documents, from sums by distance class."""
    classes = classes.sort_values("class")
    before = classes["n"].cumsum() - classes["n"]
    total = classes[before < CLOSEST * classes["n"].sum()].drop(columns=[*POOL, "class"]).sum()
    centre = np.array([total[n] for n in NAMES]) / total["n"]
    covariance = np.zeros((SIZE, SIZE))
    for i, j in PAIRS:
        covariance[i, j] = covariance[j, i] = total[f"p{i}{j}"] / total["n"] - centre[i] * centre[j]
    inverse = np.linalg.inv(CONSISTENCY * covariance + np.diag(np.square(list(SPREAD.values()))))
    keys = {k: [classes[k].iloc[0]] for k in POOL}
    found = {"centre": [centre.tolist()], "inverse": [[float(inverse[p]) for p in PAIRS]], "members": [classes["n"].sum()]}
    return pd.DataFrame(keys | found)


def pools(vectors: DataFrame) -> DataFrame:
    """The different vectors of each language, and of each language and source with more than a few of them."""
    own = materialize(vectors.select(*GROUP, *NAMES).distinct())
    large = own.groupBy(*GROUP).count().where(F.col("count") > SMALL_GROUP).drop("count")
    # At most one row per language and source.
    grouped = null_safe_join(own, broadcast_if_small(large), GROUP).withColumn("whole", F.lit(False))
    languages = own.withColumn("source", F.lit(None).cast("string")).distinct().withColumn("whole", F.lit(True))
    return materialize(grouped.unionByName(languages))


def estimates(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """``centre``, ``inverse`` and the number of ``members`` for each pool of ``vectors``."""
    medians = F.array(*[F.percentile_approx(n, 0.5) for n in NAMES]).alias("centre")
    start = [1 / SPREAD[NAMES[i]] ** 2 if i == j else 0.0 for i, j in PAIRS]
    found = vectors.groupBy(*POOL).agg(medians).withColumn("inverse", F.array(*map(F.lit, start)))
    sums = [F.sum(n).alias(n) for n in NAMES]
    sums += [F.sum(F.col(NAMES[i]) * F.col(NAMES[j])).alias(f"p{i}{j}") for i, j in PAIRS]
    for _ in range(steps):
        # One row per pool.
        measured = null_safe_join(vectors, broadcast_if_small(found.select(*POOL, "centre", "inverse")), POOL)
        by_class = F.floor(8 * F.log2(_distance() + F.lit(1e-3))).alias("class")
        classes = measured.groupBy(*POOL, by_class).agg(F.count(F.lit(1)).alias("n"), *sums)
        found = classes.groupBy(*POOL).applyInPandas(
            closest_estimate,
            "lang string, source string, whole boolean, centre array<double>, inverse array<double>, members bigint",
        )
    return found


def quality_rules(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Counts of every document, ``base_failed``, its ``distance`` and whether it is ``kept``.

    ``docs`` needs ``doc_id``, ``lang``, ``source`` and ``text``; other columns are ignored. A
    document fails the fixed rules with fewer than 50 words, so a null or empty text does, or
    if over half its words lie in three-word windows that it repeats. Only documents that pass
    are estimated and measured; the others have no distance. A null language or source is a
    group of its own. Repeated rows are judged alike and come back as often as they occur. A
    language with few documents in all is measured by these few, which rarely rejects any.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("bigint"), *[F.col(c).cast("string") for c in (*GROUP, "text")])
    known = source.mapInArrow(counted, f"doc_id bigint, lang string, source string, {COUNT_SCHEMA}")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    known = materialize(known.withColumn("base_failed", failed).withColumns(_statistics()))
    found = materialize(estimates(pools(known.where("not base_failed"))))
    own = broadcast_if_small(found.where("not whole").select(*[F.col(c).alias(f"_{c}") for c in GROUP], *ESTIMATE))
    language = found.where("whole").select(F.col("lang").alias("_of"), *[F.col(c).alias(f"_{c}") for c in ESTIMATE])
    measured = known.join(own, [known[c].eqNullSafe(own[f"_{c}"]) for c in GROUP], "left")
    language = broadcast_if_small(language)
    measured = measured.join(language, measured["lang"].eqNullSafe(language["_of"]), "left")
    blended = _blended(_distance(), _distance("_centre", "_inverse"), F.col("members"))
    distance = F.when(~F.col("base_failed"), blended)
    kept = ~F.col("base_failed") & (F.col("distance") <= max_distance)
    judged = measured.withColumn("distance", distance).withColumn("kept", F.coalesce(kept, F.lit(False)))
    return judged.drop(*ESTIMATE, *NAMES, *[f"_{c}" for c in (*GROUP, *ESTIMATE)], "_of")

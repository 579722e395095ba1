"""Exact top-k search by integer inner product, pruned block by block.

Vectors are cut into blocks by id range. For every dimension ("term") a block keeps its largest
and smallest value; a query's product with a block can't exceed the sum of the larger of the two
products with them. A task takes some blocks and some queries, lets every query visit its blocks
from the highest bound down, and stops when the bound falls below the query's k-th best score so
far. Nothing that could enter the result is skipped.

Queries and vectors meet in a grid of (vector part, query part) cells, so neither side is ever
gathered or broadcast, and each cell returns at most k rows for a query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.session import ship_package

SCALE = 256
BLOCK_ROWS = 512
# Rows of a grid cell: some 100 MB of vectors with a hundred dimensions at most.
PART_ROWS = 32_768
HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def floored(vectors: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``: the vector's components times ``scale``, rounded down, as whole numbers.

    Vectors that are null, or hold a null, infinite or NaN component, are left out.
    """
    whole = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)))
    return kept.select("vec_id", F.transform(whole, lambda x: F.floor(x * scale)).alias("v"))


def best_in_cell(queries: pd.DataFrame, vectors: pd.DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> pd.DataFrame:
    """The ``k`` best vectors of each query among ``vectors``, ties to the smaller id."""
    vectors = vectors.sort_values("vec_id", kind="stable")
    ids, rows = vectors["vec_id"].to_numpy(), np.array(vectors["v"].tolist(), np.int64)
    asked = np.array(queries["v"].tolist(), np.int64)
    # Floating point products are exact while every partial sum is below 2 ** 53, and faster.
    limit = float(np.abs(rows).max(initial=0)) * float(np.abs(asked).max(initial=0)) * rows.shape[1]
    kind = np.float64 if limit < 2**53 else np.int64
    rows, asked = rows.astype(kind), asked.astype(kind)
    starts = np.arange(0, len(rows), block_rows)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")

    best_score = np.full((len(asked), k), np.iinfo(np.int64).min)
    best_id = np.full((len(asked), k), np.iinfo(np.int64).max)
    own = queries["vec_id"].to_numpy()
    active = np.arange(len(asked))
    for turn in range(len(starts)):
        block = order[active, turn]
        open_ = bounds[active, block] >= best_score[active, -1]  # an equal score may have a smaller id
        active, block = active[open_], block[open_]
        for b in np.unique(block):
            q = active[block == b]
            part = slice(starts[b], starts[b] + block_rows)
            scores = (asked[q] @ rows[part].T).astype(np.int64)
            scores[own[q][:, None] == ids[part][None, :]] = np.iinfo(np.int64).min
            # Merge what reaches the k-th best so far with the best so far, query by query.
            row, column = np.nonzero(scores >= best_score[q, -1:])
            query = np.concatenate([np.repeat(np.arange(len(q)), k), row])
            score = np.concatenate([best_score[q].ravel(), scores[row, column]])
            vec = np.concatenate([best_id[q].ravel(), ids[part][column]])
            top = np.lexsort((vec, ~score, query))
            first = np.searchsorted(query[top], np.arange(len(q)))
            top = top[(first[:, None] + np.arange(k)).ravel()]
            best_score[q], best_id[q] = score[top].reshape(-1, k), vec[top].reshape(-1, k)
        if not len(active):
            break
    found = best_score > np.iinfo(np.int64).min
    query, _ = np.nonzero(found)
    return pd.DataFrame({"query_id": own[query], "vec_id": best_id[found], "score": best_score[found]})


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, part_rows: int = PART_ROWS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The ``k`` highest inner products of every query with all vectors but its own.

    Both tables have ``vec_id`` and ``v`` (whole numbers, see ``floored``). Returns ``query_id,
    rank, vec_id, score``; equal scores go to the smaller ``vec_id``. A query with fewer than
    ``k`` partners returns them all; empty tables give an empty result. Only vectors of the
    same length are compared, and repeated rows of a vector count once each.
    """
    ship_package(vectors.sparkSession)
    vector_parts = max(1, -(-vectors.count() // part_rows))
    query_parts = max(1, -(-queries.count() // part_rows))
    size = F.size("v").alias("_size")
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Each side is repeated once per part of the other side: a grid, not a pairing of rows.
    left = queries.select("vec_id", "v", size, part(query_parts).alias("_q"), every(vector_parts).alias("_v"))
    right = vectors.select("vec_id", "v", size, part(vector_parts).alias("_v"), every(query_parts).alias("_q"))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_in_cell(asked, rows, k, block_rows)

    keys = ["_size", "_q", "_v"]
    hits = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, HIT_SCHEMA)
    by_rank = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id"))
    ranked = hits.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

"""Ordering operators that stay balanced when a few groups hold most rows.

``ordered_position`` numbers rows 0, 1, 2, ... (or from any start) inside each group
in a given order. The obvious ``row_number().over(Window.partitionBy(group))`` puts
each group into one task, and the course has about five groups, so at scale five
tasks would sort everything. Instead the rows are range-partitioned and sorted on the
full sort key (group first), and a tiny table of per-slice counts says how many rows of
a group lie in earlier slices. A hot group simply spans many slices.

``first_per_key`` keeps the first row per key in a given order. Spark plans it as a
``WindowGroupLimit`` that already trims rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.session import checkpoint_dir

_SLICE = "_slice"
_LOCAL = "_local"
# Tables of up to this many narrow rows (a few MB) may be sent to every executor.
BROADCAST_ROWS = 100_000


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys`` where a null key matches a null key (used for small lookup tables)."""
    r = right
    renamed = {k: f"_r_{k}" for k in keys}
    for k, v in renamed.items():
        r = r.withColumnRenamed(k, v)
    cond = [left[k].eqNullSafe(r[v]) for k, v in renamed.items()]
    return left.join(r, cond, "inner").drop(*renamed.values())


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` stored once, with a broadcast hint only if it has at most ``max_rows`` rows."""
    checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return F.broadcast(stored) if stored.limit(max_rows + 1).count() <= max_rows else stored


def ordered_position(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "position",
    start: int = 1,
    size_name: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add ``name``: the rank of each row within its ``by`` group in ``order``.

    ``order`` must end in a unique tie-break so that ranks are deterministic. Ranks run
    from ``start`` without gaps. With ``size_name`` the group's row count is added too.
    Null group values form their own group. The rows are shuffled once, by range, and the
    sorted rows are checkpointed (reliably, to the session's checkpoint folder), so this
    runs jobs when called.
    """
    spark = df.sparkSession
    by = list(by)
    n_slices = slices or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism
    )
    key = [*[F.col(c).asc_nulls_first() for c in by], *order]
    # Within a slice the ids count up by one in sort order; their upper bits number the slice.
    ranged = df.repartitionByRange(n_slices, *key).sortWithinPartitions(*key)
    checkpoint_dir(spark)
    local = ranged.withColumn(_LOCAL, F.monotonically_increasing_id()).checkpoint(eager=True)
    local = local.withColumn(_SLICE, F.shiftright(_LOCAL, 33))

    parts = local.groupBy(_SLICE, *by).agg(F.min(_LOCAL).alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first"))
    if size_name:
        offsets = offsets.withColumn(size_name, F.sum("_n").over(Window.partitionBy(*by)))
    # About one row per slice and group, so the rows themselves are normally not shuffled again.
    joined = null_safe_join(local, broadcast_if_small(offsets.drop("_n", "_first")), [_SLICE, *by])
    return joined.withColumn(name, (F.col("_offset") + F.col(_LOCAL) + F.lit(start)).cast("bigint")).drop(
        _SLICE, _LOCAL, "_offset"
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in ``order`` (ties must be broken by ``order``)."""
    rn = "_first_rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def rank_table(values: DataFrame, column: str, fixed: dict[str, int], name: str, flag: str) -> DataFrame:
    """Rank the distinct non-null values of ``column``: fixed ranks first, the rest after, by text.

    ``values`` is expected to be small (a catalog dimension); unfixed values get ranks
    ``max(fixed) + 1, + 2, ...`` in ascending text order.
    """
    base = max(fixed.values()) + 1 if fixed else 0
    lookup = F.create_map(*[x for k, v in fixed.items() for x in (F.lit(k), F.lit(v))]) if fixed else None
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    known = F.try_element_at(lookup, F.col(column)) if fixed else F.lit(None)
    ranked = distinct.withColumn("_fixed", known.cast("bigint")).withColumn(flag, F.col("_fixed").isNotNull())
    order = F.row_number().over(Window.partitionBy(flag).orderBy(column)) - 1 + F.lit(base)
    return ranked.select(
        column,
        F.when(F.col(flag), F.col("_fixed")).otherwise(order).cast("bigint").alias(name),
        flag,
    )

"""Cutting ordered groups into rooms, numbering rooms, and finding runs.

All work is column arithmetic on positions that ``ordered_position`` produced, plus
aggregates over one row per group, so nothing here sorts a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.ranking import broadcast_if_small, null_safe_join, ordered_position


def room_count(n: Column, size: int) -> Column:
    """Rooms for a group of ``n``: full rooms, plus one when the tail is over half a room."""
    extra = F.when(F.pmod(n, F.lit(size)) > F.lit(size // 2), 1).otherwise(0)
    return F.greatest(F.lit(1), F.floor(n / F.lit(size)) + extra).cast("bigint")


def chunk_with_tail_merge(df: DataFrame, position: str, group_size_col: str, size: int) -> DataFrame:
    """Add ``local_room`` and ``seat`` from a zero-based ``position`` and the group size.

    Rooms hold ``size`` learners; a tail longer than half a room becomes its own room,
    a shorter one joins the previous room, so no room exceeds ``size + size // 2``.
    """
    rooms = room_count(F.col(group_size_col), size)
    local_room = F.least(F.floor(F.col(position) / F.lit(size)), rooms - 1).cast("bigint")
    return df.withColumn("local_room", local_room).withColumn(
        "seat", (F.col(position) - F.col("local_room") * F.lit(size) + 1).cast("bigint")
    )


def number_rooms(
    chunked: DataFrame, group: str, first_room: int, nulls_last: bool = True
) -> DataFrame:
    """One row per (group, local_room) with the global ``room`` number and its ``size``.

    Groups are taken in ascending name order (a null group last when ``nulls_last``);
    numbers continue from one group to the next starting at ``first_room``.
    ``group_start`` counts the learners in all earlier groups. The only whole-table
    ordering is over one row per group.
    """
    per_room = chunked.groupBy(group, "local_room").agg(F.count(F.lit(1)).alias("size"))
    groups = group_offsets(per_room, group, first_room, nulls_last)
    numbered = null_safe_join(per_room, broadcast_if_small(groups), [group])
    return numbered.select(
        group,
        F.col("local_room").cast("bigint").alias("local_room"),
        (F.col("_base") + F.col("local_room")).cast("bigint").alias("room"),
        F.col("size").cast("bigint").alias("size"),
        F.col("group_start").cast("bigint").alias("group_start"),
    )


def group_offsets(per_room: DataFrame, group: str, first_room: int, nulls_last: bool = True) -> DataFrame:
    """One row per group: ``_base`` (its first room number) and ``group_start`` (learners before it).

    ``per_room`` has one row per (group, local_room) with its ``size``; the result has one row
    per group.
    """
    groups = per_room.groupBy(group).agg(F.count(F.lit(1)).alias("_rooms"), F.sum("size").alias("_learners"))
    key = F.col(group).asc_nulls_last() if nulls_last else F.col(group).asc_nulls_first()
    earlier = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_base", F.coalesce(F.sum("_rooms").over(earlier), F.lit(0)) + F.lit(first_room))
    groups = groups.withColumn("group_start", F.coalesce(F.sum("_learners").over(earlier), F.lit(0)))
    return groups.select(group, "_base", "group_start")


def run_spans(df: DataFrame, by: Sequence[str], value: str, row: str) -> DataFrame:
    """Maximal runs of consecutive ``row`` numbers sharing ``value`` within ``by``.

    Rows must be numbered without gaps inside each ``by`` group. The classic gaps and
    islands trick: within (by, value), row minus its rank is constant along a run.
    Returns ``by``, ``value``, ``first_row`` and ``last_row`` per run.
    """
    ranked = ordered_position(df, [F.col(row).asc()], by=[*by, value], name="_k", start=0)
    island = ranked.withColumn("_island", F.col(row) - F.col("_k"))
    return island.groupBy(*by, value, "_island").agg(
        F.min(row).cast("bigint").alias("first_row"), F.max(row).cast("bigint").alias("last_row")
    ).drop("_island")

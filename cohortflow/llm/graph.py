"""Connected components of links between rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.session import materialize


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as the links ``left - right``, with one link per node to the smallest.

    Used inside a task, so that a dense group leaves it with one link per member.
    """
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while len(a):
        lowest = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], lowest)
        np.minimum.at(root, root[b], lowest)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _pairs(*names: tuple[str, str]) -> Column:
    """An array of ``node, root`` pairs made of the named columns."""
    return F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("root")) for a, b in names])


def components(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node reachable from every linked node other than that smallest.

    ``links`` has ``node > root`` on every row. Two steps alternate until nothing changes: every
    node's larger neighbours are linked to its smallest neighbour, then every node's smaller
    neighbours are. The number of rounds grows with the logarithm of the longest chain, no step
    pairs the neighbours of a node with each other, and minima are aggregated before shuffling.
    """
    links = materialize(links.distinct())
    state = None
    while True:
        both = links.select(F.explode(_pairs(("node", "root"), ("root", "node"))).alias("_link")).select("_link.*")
        nearest = both.groupBy("node").agg(F.min("root").alias("_least"))
        nearest = nearest.select(F.col("node").alias("_node"), F.least("node", "_least").alias("_least"))
        # Larger neighbours (the nodes of links whose root is _node) move to the smallest one.
        large = links.join(nearest, F.col("root") == F.col("_node")).select("node", F.col("_least").alias("root")).distinct()
        least = large.groupBy(F.col("node").alias("_node")).agg(F.min("root").alias("_least"))
        met = large.join(least, F.col("node") == F.col("_node"))
        small = met.select(F.explode(_pairs(("node", "_least"), ("root", "_least"))).alias("_link")).select("_link.*")
        links = materialize(small.where("node != root").distinct())
        hashed = F.pmod(F.xxhash64("node", "root"), F.lit(1 << 30))
        now = links.agg(F.count(F.lit(1)), F.sum(hashed), F.countDistinct("node")).first()
        if now == state and now[0] == now[2]:
            return links
        state = now

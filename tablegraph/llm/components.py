"""Connected components of a graph of links, as joins and grouped minima."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Scratch, shuffled


class Forest:
    """Union-find over the links that one task sees."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while (up := parent.get(x, x)) != top:
            parent[x], x = top, up
        return top

    def join(self, a: int, b: int) -> bool:
        """Link two nodes; whether they were apart before."""
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        self.parent.setdefault(min(a, b), min(a, b))
        return True


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = Forest()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            forest.join(a, b)
    nodes = np.fromiter(forest.parent, dtype=np.int64, count=len(forest.parent))
    roots = np.fromiter(map(forest.root, list(forest.parent)), dtype=np.int64, count=len(nodes))
    own = nodes != roots
    yield pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(roots[own])], ["u", "v"])


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two bigint columns, one row per link in either direction; rows
    with a null end and links of a node to itself are passed over. Returns
    (node, root), one row per node that has a link to another node; no rows for
    no links. Each task first replaces its share of the links by stars around
    their smallest nodes. Rounds of grouped minima then join the stars until no
    centre is also a leaf; a round at least halves the longest path, and a node
    with very many links is reduced before the shuffle.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    stars = scratch.write(links.mapInArrow(_local_stars, "u bigint, v bigint"))
    while True:
        centres = stars.select("v").distinct().withColumnRenamed("v", "u")
        leaves = stars.groupBy("u").agg(F.min("v").alias("least"), F.max("v").alias("most"))
        open_ends = leaves.where("least <> most").select("u").union(leaves.select("u").join(shuffled(centres), "u", "left_semi"))
        if open_ends.isEmpty():
            return stars.distinct().select(F.col("u").alias("node"), F.col("v").alias("root"))
        # every node's larger neighbours move to its smallest neighbour
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = both.join(shuffled(least), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        moved = scratch.write(moved)
        # then its smaller neighbours and itself do
        least = moved.groupBy("u").agg(F.min("v").alias("m"))
        nearer = moved.join(shuffled(least), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = scratch.write(nearer.union(least.select("u", F.col("m").alias("v"))).distinct())

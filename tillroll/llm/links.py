"""Connected components of a large set of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import stored


def _neighbours(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each (a, b) with ``low``: the smallest of a and all of its partners."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return pairs.join(low, "a")


def components(links: DataFrame, rounds: int = 50) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node it reaches.

    Alternates two steps until nothing changes: every larger neighbour of a node
    is linked to the node's smallest neighbour, then every smaller one.  Each
    step keeps the number of links and spreads them over joins and partial
    minimums; the links of every round are written to the shared folder.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    for _ in range(rounds):
        larger = _to_smallest(_neighbours(links)).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = _to_smallest(larger.where("a <> b").distinct())
        linked = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smaller.select("a", F.col("low").alias("b")))
        links = stored(linked.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        seen = now
    raise RuntimeError(f"components did not settle in {rounds} rounds")


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For links between positions 0..n-1 held in memory: the smallest position each one reaches."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(up := root[root], root):
            root = up
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root

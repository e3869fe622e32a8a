"""Connected components of links too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.scratch import stage


def local_roots(n: int, a: np.ndarray, b: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over links a-b, continuing from ``roots``."""
    roots = np.arange(n) if roots is None else roots
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return roots
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(roots, up := roots[roots]):
            roots = up


def _to_smallest(links: DataFrame) -> DataFrame:
    """For links (u, v): v and the smallest of u and its neighbours, for each v unequal to it."""
    least = stage(links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "stars")
    return links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, for every node of ``links`` (columns a, b) but the smallest.

    Alternates large and small stars until nothing moves: each pass links a
    node's greater neighbours, then its smaller ones, to its smallest neighbour.
    Nodes are ordered by value; links that hold a NULL or join a node to itself
    count for nothing.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before = stage(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stage(_to_smallest(both).where("u > v").distinct(), "links")
        least = large.groupBy("u").agg(F.min("v").alias("v"))
        links = stage(_to_smallest(large).where("u > v").union(least).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state

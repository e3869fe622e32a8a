"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long hash string, one bit per random direction,
and keeps the strings sorted, so that all vectors sharing a prefix lie together.
A query starts at its longest prefix and shortens it in all trees at once until
the stretches it matches hold enough candidates, which are then measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.llm.neighbours import usable
from lanewise.llm.scratch import stage
from lanewise.tables_dir import read

BITS = 64
#: Prefixes are counted to this depth, so at most 2**COUNTED a tree reach the driver.
COUNTED = 12
#: Vectors of one stretch that a task holds; a longer stretch is split.
PER_TASK = 8192
#: Vectors the directions and thresholds are fitted on.
SAMPLE = 4000


class Hashes:
    """Random directions from the sample's centre, each cutting the sample in half."""

    def __init__(self, sample: np.ndarray, trees: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.trees = trees
        self.directions = rng.normal(size=(sample.shape[1], trees * BITS)).astype(np.float32)
        self.middle = np.median(sample @ self.directions, axis=0)

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """A 64-bit string for each vector and tree."""
        bits = (vectors @ self.directions > self.middle).reshape(len(vectors), self.trees, BITS)
        return np.packbits(bits, axis=2).view(">u8")[:, :, 0].astype(np.uint64)


def as_array(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, trees: int = 12, visited: float = 1.25) -> DataFrame:
    """The ``k`` nearest by Euclidean distance found for each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` and ``embedding``; a query never finds rows of its
    own id.  The trees' stretches together hold at least ``visited`` times as many
    rows as the table, so it sets recall against work.  Equal distances go to the
    smaller id.  Rows without an id, and vectors that are NULL, zero or hold a NULL
    or non-finite number, take no part.  Vectors are sought among those of their length.
    """
    vectors, queries = (t.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), "embedding") for t in (vectors, queries))
    size = F.size("embedding")
    found = [_nearest(vectors.where(size == r["n"]), queries.where(size == r["n"]), r["count"], k, trees, visited)
             for r in vectors.groupBy(size.alias("n")).count().orderBy("n").collect()]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found)


def _nearest(vectors: DataFrame, queries: DataFrame, total: int, k: int, trees: int, visited: float) -> DataFrame:
    """``nearest`` among ``total`` usable vectors of one length."""
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, total // SAMPLE))) == 0
    hashes = Hashes(as_array(vectors.where(draw | (F.lit(total) < 100)).limit(2 * SAMPLE).toPandas()["embedding"]), trees)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                strings = hashes(as_array(rows["embedding"]))
                for tree in range(trees):
                    yield rows.assign(tree=tree, string=strings[:, tree].view(np.int64))

    entries = stage(vectors.mapInPandas(hashed, "vec_id long, embedding array<double>, tree int, string long"), "forest")
    counts = entries.groupBy("tree", F.shiftrightunsigned("string", BITS - COUNTED).alias("prefix")).count().toPandas()
    before = np.zeros((trees, (1 << COUNTED) + 1), np.int64)
    before[counts["tree"], counts["prefix"] + 1] = counts["count"]
    before = before.cumsum(1)
    cell_bits = int(np.clip(np.ceil(np.log2(total / PER_TASK)), 0, COUNTED))
    # Beside the query itself; a table of few rows is searched whole.
    enough = max(visited * total, 2 * k * trees)
    wide = 1 << (COUNTED - cell_bits)
    parts = np.maximum(1, -(-np.diff(before[:, ::wide], axis=1) // PER_TASK))

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            cell = (rows["string"].to_numpy().view(np.uint64) >> np.uint64(BITS - COUNTED)).astype(np.int64) // wide
            part = rows["vec_id"].to_numpy() % parts[rows["tree"], cell]
            yield rows.assign(cell=cell, part=part, depth=-1)

    def ascend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            strings = hashes(as_array(rows["embedding"]))
            top = (strings >> np.uint64(BITS - COUNTED)).astype(np.int64)
            depth = np.full(len(rows), -1)
            for d in range(COUNTED, -1, -1):
                low = top >> (COUNTED - d) << (COUNTED - d)
                held = sum(before[t, low[:, t] + (1 << (COUNTED - d))] - before[t, low[:, t]] for t in range(trees))
                depth[(depth < 0) & ((held - trees >= enough) | (d == 0))] = d
            for tree in range(trees):
                low = top[:, tree] >> (COUNTED - depth) << (COUNTED - depth)
                cells = [range(a // wide, (a + (1 << (COUNTED - d)) - 1) // wide + 1) for a, d in zip(low, depth)]
                visits = [(i, c, p) for i, own in enumerate(cells) for c in own for p in range(parts[tree, c])]
                at, cell, part = np.array(visits).T
                yield rows.iloc[at].assign(tree=tree, string=strings[at, tree].view(np.int64), cell=cell, part=part,
                                           depth=depth[at])

    def measure(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        stored = rows[rows["depth"] < 0]
        strings = stored["string"].to_numpy().view(np.uint64)
        order = np.argsort(strings, kind="stable")
        strings, ids = strings[order], stored["vec_id"].to_numpy()[order]
        found = []
        if len(stored):
            held = as_array(stored["embedding"])[order]
            for query, vector, string, depth in rows.loc[rows["depth"] >= 0, ["vec_id", "embedding", "string", "depth"]].itertuples(index=False):
                rest = (1 << (BITS - depth)) - 1
                low = string % (1 << BITS) & ~rest
                a, b = np.searchsorted(strings, np.uint64(low)), np.searchsorted(strings, np.uint64(low | rest), "right")
                away = np.sqrt(((held[a:b] - vector) ** 2).sum(1))
                away[ids[a:b] == query] = np.inf
                near = np.flatnonzero(away <= np.partition(away, k - 1)[k - 1]) if b - a > k else np.arange(b - a)
                near = near[np.isfinite(away[near])]
                near = near[np.lexsort((ids[a:b][near], away[near]))][:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[a:b][near], "score": away[near]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    cells = "vec_id long, embedding array<double>, tree int, string long, cell int, part int, depth int"
    met = entries.mapInPandas(to_cells, cells).unionByName(queries.mapInPandas(ascend, cells))
    found = met.groupBy("tree", "cell", "part").applyInPandas(measure, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def corpus_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, sought among all."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))

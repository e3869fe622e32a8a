"""Finding each vector's near duplicates exactly, cell by cell.

Vectors of length one are assigned to their nearest pivot.  By the triangle
inequality, two vectors within a distance r can only be parted by a boundary
that both are close to, so a vector also visits every cell whose boundary is
within r.  Each cell then compares its own vectors with its visitors.  In many
dimensions most vectors are close to most boundaries, so a cell can be visited by
nearly all of them: both sides are compared in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.components import components, local_roots
from lanewise.llm.scratch import stage
from lanewise.tables_dir import read

#: The most pivots; a cell's own vectors, and as many visitors, that a task holds at once; visitors compared at a time.
MOST_PIVOTS, PER_CELL, BLOCK = 1024, 8192, 1024


def usable(vector: str) -> F.Column:
    """True for vectors that are not NULL, empty or zero and hold only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_list()).astype(np.float64)
    found /= np.abs(found).max(1, keepdims=True)  # so that no square overflows or vanishes
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def node_name(first_id: F.Column, content: F.Column) -> F.Column:
    """A name for each distinct vector; names sort by the smallest id that holds it, those without an id last."""
    return F.concat(F.coalesce(F.lpad(F.hex(first_id.bitwiseXOR(F.lit(-1 << 63))), 16, "0"), F.lit("~" * 16)), content)


def first_id_of(node: F.Column) -> F.Column:
    known = F.when(~node.startswith("~"), F.substring(node, 1, 16))
    return F.conv(known, 16, -10).cast("long").bitwiseXOR(F.lit(-1 << 63))


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of each row: others within ``least_cosine``, smallest id reachable.

    Equal vectors are compared once and counted as often as they occur.  Vectors
    that are NULL, zero or hold a NULL or non-finite number link with nothing;
    vectors of different lengths do not link.  Repeated ids count as rows.  Rows
    without an id link as others do; ``component_id`` is NULL where no row reachable has one.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    good = rows.where(usable("embedding")).select("*", F.sha2(F.col("embedding").cast("string"), 256).alias("content"))
    node = node_name(F.min("vec_id"), F.col("content")).alias("node")
    distinct = stage(good.groupBy("content").agg(node, F.first("embedding").alias("embedding"),
                                                 F.count("*").alias("copies")), "distinct-vectors")
    sizes = distinct.groupBy(F.size("embedding").alias("n")).count().collect()
    found = [_similar(distinct.where(F.size("embedding") == r["n"]), r["count"], least_cosine) for r in sizes]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = stage(links, "vector-links")
    groups = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("node").agg(F.sum("n").alias("n"))
    first_id = first_id_of(F.coalesce("component", "node")).alias("component_id")
    by_content = stage(counted.join(groups, "node", "left").select(
        F.substring("node", 17, 64).alias("content"), "n", first_id), "vector-groups")
    known = good.select("vec_id", "content").join(by_content, "content").select(
        "vec_id", (F.col("n") - 1).alias("n_links"), "component_id")
    rest = rows.where(~usable("embedding")).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                    F.col("vec_id").alias("component_id"))
    return known.unionByName(rest)


def _similar(distinct: DataFrame, count: int, least_cosine: float) -> DataFrame:
    """For each node and part it meets, the copies within reach there and the smallest node it is linked to."""
    reach = np.sqrt(max(0.0, 2 - 2 * least_cosine)) + 1e-9
    n_pivots = int(min(MOST_PIVOTS, max(8, count // PER_CELL)))
    picked = distinct.where(F.pmod(F.xxhash64("content"), F.lit(max(1, count // (8 * n_pivots)))) == 0)
    pivots = unit(picked.orderBy("content").limit(n_pivots).toPandas()["embedding"])
    gaps = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))

    def cells_of(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        squares = 2 - 2 * vectors @ pivots.T
        home = squares.argmin(1)
        least = squares[np.arange(len(vectors)), home]
        # Distance to the plane between two pivots, which is at least half the difference of the distances to them.
        return home, (squares - least[:, None]) / (2 * gaps[home]) <= reach

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                home, near = cells_of(unit(rows["embedding"]))
                yield rows.assign(home=home.astype(np.int32), cells=[np.flatnonzero(n).astype(np.int32) for n in near])

    schema = "content string, node string, embedding array<double>, copies long, home int, cells array<int>"
    placed = stage(distinct.mapInPandas(assign, schema), "vector-cells")
    visits = placed.withColumn("cell", F.explode("cells"))

    def parts_of(cells: DataFrame) -> F.Column:
        held = {r["cell"]: r["count"] for r in cells.groupBy("cell").count().collect()}
        return F.array(*[F.lit(-(-held.get(c, 1) // PER_CELL)).cast("long") for c in range(len(pivots))])[F.col("cell")]

    # Both a cell's own vectors and its visitors come in parts, and each part of the one meets each part of the other.
    owners = placed.withColumn("cell", F.col("home"))
    own_parts, visitor_parts, drawn = parts_of(owners), parts_of(visits), F.xxhash64("content")
    columns, first = ["node", "embedding", "copies", "cell"], F.lit(0).cast("long")
    met = owners.select(*columns, F.lit(True).alias("own"), F.pmod(drawn, own_parts).alias("own_part"),
                        F.explode(F.sequence(first, visitor_parts - 1)).alias("visitor_part"))
    met = met.unionByName(visits.select(
        *columns, F.lit(False).alias("own"), F.pmod(drawn, visitor_parts).alias("visitor_part"),
        F.explode(F.sequence(first, own_parts - 1)).alias("own_part")))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, at = np.unique(rows["node"].to_numpy(), return_inverse=True)
        own = rows["own"].to_numpy()
        n, roots = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        if own.any() and not own.all():
            units, copies = unit(rows["embedding"]), rows["copies"].to_numpy()[own]
            owners, owned = units[own].T, at[own]
            visitors, visiting = units[~own], at[~own]
            for i in range(0, len(visitors), BLOCK):
                some = visiting[i:i + BLOCK]
                near = visitors[i:i + BLOCK] @ owners >= least_cosine
                near |= some[:, None] == owned
                n[some] = near @ copies
                x, y = np.nonzero(near)
                roots = local_roots(len(nodes), some[x], owned[y], roots)
        kept = (n > 0) | (roots != np.arange(len(nodes)))
        return pd.DataFrame({"node": nodes[kept], "root": nodes[roots[kept]], "n": n[kept]})

    return met.groupBy("cell", "own_part", "visitor_part").applyInPandas(join, "node string, root string, n long")


def corpus_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.9 or more and keep the first of each group."""
    found = similar_vectors(read(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

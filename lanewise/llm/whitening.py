"""Whitening vectors: uncorrelated components of unit variance, from exactly summed covariances.

Entries are integers.  Tasks sum the squares of every centred dimension and of
every sum of two dimensions.  Since (a + b)**2 - a**2 - b**2 = 2ab, these sums
alone give all covariances, without rounding, in whatever order they are added.
Only the sums, as many as the matrix has entries, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.tables_dir import read

#: Entries at or beyond this size are refused, so that no sum can overflow 38 digits.
LARGEST = 1 << 47
#: Entries handled at a time.
HELD = 1 << 20


def fixed_point(vectors: DataFrame, column: str, steps: int, zero: int = 0) -> DataFrame:
    """``vec_id`` and the ``vector`` of long entries floor(steps * c) + zero.

    Rows whose vector is NULL or empty, or holds NULL, non-finite or too large entries, are left out.
    """
    value = F.transform(column, lambda c: F.floor(c.cast("double") * steps))
    fits = (F.size(column) > 0) & F.forall(column, lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c.cast("double") * steps) < LARGEST - abs(zero)), F.lit(False)))
    return vectors.where(F.col(column).isNotNull() & fits).select(
        "vec_id", F.transform(value, lambda x: x.cast("long") + zero).alias("vector"))


def matrices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of vector its rows' places in the batch and their entries, in parts of bounded size."""
    vectors = batch.column("vector")
    lengths, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    first = np.cumsum(lengths) - lengths
    for width in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == width)
        for part in np.array_split(rows, max(1, len(rows) * width // HELD)):
            yield width, part, flat[first[part, None] + np.arange(width)]


def summed(vectors: DataFrame, measure: Callable[[int, np.ndarray], np.ndarray], exact: bool = True) -> dict[int, np.ndarray]:
    """The sum of ``measure``'s arrays over all vectors, for each length of vector."""
    kind = pa.decimal128(38, 0) if exact else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, _, rows in matrices(batch):
                found = measure(width, rows)
                totals[width] = totals.get(width, 0) + (found.astype(object) if exact else found)
        for width, total in totals.items():
            values = [Decimal(int(v)) for v in total] if exact else total
            yield pa.record_batch({"width": pa.array([width] * len(total), pa.int32()),
                                   "at": pa.array(range(len(total)), pa.int32()), "value": pa.array(values, kind)})

    parts = vectors.select("vector").mapInArrow(run, f"width int, at int, value {'decimal(38,0)' if exact else 'double'}")
    rows = parts.groupBy("width", "at").agg(F.sum("value").alias("value")).toPandas().sort_values(["width", "at"])
    return {int(w): np.array([int(v) for v in g["value"]], object) if exact else g["value"].to_numpy()
            for w, g in rows.groupby("width")}


def safe(rows: np.ndarray, times: int) -> np.ndarray:
    """``rows`` as Python integers if ``times`` squares of twice its largest entry might not fit 64 bits."""
    most = 2 * max(abs(int(rows.max())), abs(int(rows.min())))
    return rows if most * most * times < 1 << 63 else rows.astype(object)


def squares(centred: np.ndarray) -> np.ndarray:
    """Sums of squares of each column, then of the sum of each two columns."""
    y = safe(centred, len(centred))
    pairs = [((y[:, i + 1:] + y[:, i:i + 1]) ** 2).sum(0) for i in range(y.shape[1] - 1)]
    return np.concatenate([(y * y).sum(0), *pairs])


@dataclass
class Whitening:
    """What turns vectors of one length into components: count, sums, directions over standard deviation, shares of variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        """n * x - S as exact integers."""
        small = self.n * LARGEST < 1 << 62 or self.n * max(abs(int(rows.max())), abs(int(rows.min()))) < 1 << 61
        return (rows if small else rows.astype(object)) * self.n - (self.sums.astype(np.int64) if small else self.sums)

    def components(self, scaled: np.ndarray) -> np.ndarray:
        return scaled.astype(float) / self.n @ self.directions


def covariance(n: int, sums: np.ndarray, centre: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Covariances with divisor ``n``, each rounded once, from the sums of ``squares`` around ``centre``."""
    d = len(sums)
    own, left = found[:d], sums - n * centre
    products = np.diag(own)
    a, b = np.triu_indices(d, 1)
    products[a, b] = products[b, a] = (found[d:] - own[a] - own[b]) // 2
    return ((n * products - np.outer(left, left)) / (n * n)).astype(float)


def fit(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """The whitening of each length of vector: at most ``components`` directions, those without variance left out."""
    sums = summed(vectors, lambda width, rows: np.append(safe(rows, len(rows)).sum(0), len(rows)))
    centres = {w: np.array([(2 * int(s) + int(t[-1])) // (2 * int(t[-1])) for s in t[:-1]], object) for w, t in sums.items()}
    near = {w: c.astype(np.int64) for w, c in centres.items()}
    found = summed(vectors, lambda width, rows: squares(rows - near[width]))
    fitted = {}
    for width, total in sums.items():
        n = int(total[-1])
        values, directions = np.linalg.eigh(covariance(n, total[:-1], centres[width], found[width]))
        trace = values.sum()
        keep = [i for i in np.argsort(-values)[:components] if values[i] > trace * width * np.finfo(float).eps]
        fitted[width] = Whitening(n, total[:-1], directions[:, keep] / np.sqrt(values[keep]), values[keep] / (trace or 1))

    def moments(width: int, rows: np.ndarray) -> np.ndarray:
        w = fitted[width].components(fitted[width].scaled(rows))
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    for width, total in summed(vectors, moments, exact=False).items():
        k = len(fitted[width].explained)
        mean, second = total[:k] / fitted[width].n, total[k:].reshape(k, k) / fitted[width].n
        fitted[width].identity_error = float(np.abs(second - np.outer(mean, mean) - np.eye(k)).max(initial=0))
    return fitted


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row for each row of ``vectors`` (``vec_id``, ``vector`` of longs) and component, numbered by falling variance.

    ``whitened`` is the centred vector's share of the component over its standard deviation, ``explained`` the
    component's share of all variance, ``n`` the number of vectors and ``identity_error`` how far the covariance of all
    ``whitened`` values is from the identity. ``deviation`` is the exact squared length of n times the centred vector,
    NULL where that is too long for a long.

    Vectors of different lengths are fitted apart. Repeated rows and ids count as often as they occur; components
    without variance are not returned, so equal vectors alone, or a single one, give no rows, and neither does an empty table.
    """
    fitted = fit(vectors, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, at, rows in matrices(batch):
                model = fitted[width]
                scaled, k = model.scaled(rows), len(model.explained)
                y = safe(scaled, width)
                deviation = [int(v) if v < 1 << 63 else None for v in (y * y).sum(1)]
                again = np.repeat(np.arange(len(at)), k)
                count = len(again)
                yield pa.record_batch({
                    "vec_id": batch.column("vec_id").take(pa.array(at[again])), "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                    "n": pa.array(np.full(count, model.n, np.int64)), "deviation": pa.array(deviation, pa.int64()).take(pa.array(again)),
                    "whitened": pa.array(model.components(scaled).ravel()), "explained": pa.array(np.tile(model.explained, len(at))),
                    "identity_error": pa.array(np.full(count, model.identity_error))})

    return vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(
        run, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def corpus_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest components of all embeddings, their entries counted in steps of 1/64."""
    return whiten(fixed_point(read(spark, tables_dir, "embeddings"), "embedding", steps=64, zero=1_000_000))

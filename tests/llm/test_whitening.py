"""Whitening against exact arithmetic on fractions; vectors are made up for the test."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from lanewise.llm import whitening


def made_up(n=120, width=6):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(n, width)) @ rng.normal(size=(width, width))).tolist()
    rows[3] = rows[4]
    return rows


def exact(rows: list[list[float]], steps: int, zero: int):
    x = [[math.floor(steps * c) + zero for c in row] for row in rows]
    n, sums = len(x), [sum(col) for col in zip(*x)]
    centred = [[Fraction(n * v - s, n) for v, s in zip(row, sums)] for row in x]
    cov = [[float(sum(r[i] * r[j] for r in centred) / n) for j in range(len(sums))] for i in range(len(sums))]
    return centred, np.array(cov), [sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in x]


@pytest.mark.parametrize("scale", [1.0, 1e4])
def test_components_match_exact_covariances(spark, scale):
    rows = [[scale * c for c in row] for row in made_up()]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e300] * 6]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, vector int")
    found = whitening.whiten(whitening.fixed_point(table, "embedding", 64, 1_000_000), components=4).toPandas()
    centred, cov, deviation = exact(rows, 64, 1_000_000)
    values, directions = np.linalg.eigh(cov)
    want = np.array([[float(c) for c in row] for row in centred]) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == 4 * len(rows) and set(found["n"]) == {len(rows)} and found["identity_error"].max() < 1e-9
    for k in range(4):
        own = found[found["component"] == k + 1].sort_values("vec_id")
        assert [int(d) for d in own["deviation"]] == deviation
        assert np.allclose(own["explained"], values[-1 - k] / values.sum(), rtol=1e-9)
        sign = np.sign(own["whitened"].iloc[0] * want[0, k])
        assert np.allclose(own["whitened"] * sign, want[:, k], atol=1e-8)


def test_each_length_is_fitted_apart_and_lone_vectors_have_no_components(spark):
    rows = [(i, [i, i * i % 7]) for i in range(9)] + [(None, [1, 5, 2]), (20, [3, 1, 1]), (20, [3, 2, 0])] + [(30, [4])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).toPandas()
    assert found.groupby("n").size().to_dict() == {9: 18, 3: 6} and found["vec_id"].isna().sum() == 2
    assert found["identity_error"].max() < 1e-9
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, vector array<long>")).count() == 0


def test_a_deviation_too_long_for_a_long_is_null(spark):
    rows = [(1, [1 << 40, 0]), (2, [-(1 << 40), 1]), (3, [5, 5])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).toPandas()
    assert found.groupby("vec_id")["deviation"].count().to_dict() == {1: 0, 2: 0, 3: 1}
    assert found["identity_error"].max() < 1e-4

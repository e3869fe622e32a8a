"""Vector operators and token files against brute force, with odd rows among made-up ones."""

from __future__ import annotations

import numpy as np
from pyspark.accumulators import AccumulatorParam

from lanewise.llm import forest, neighbours
from lanewise.llm.components import components
from lanewise.llm.token_files import token_counts

SCHEMA = "vec_id long, embedding array<float>, cell string, own string"


def made_up(n=600, width=16):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, width))
    rows = centres[rng.integers(0, 40, n)] + rng.normal(size=(n, width)) * 0.25
    rows[50:80] = rows[50]
    rows = rows.astype(np.float32).tolist()
    rows[3], rows[4], rows[5], rows[6], rows[7] = None, [0.0] * width, [float("nan")] * width, [None] * width, []
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "c", "o") for i, v in enumerate(rows)], SCHEMA)


def good(v):
    return bool(v) and None not in v and np.isfinite(v).all() and any(v)


def test_similar_vectors_match_all_pairs(spark):
    rows = made_up()
    units = np.array([np.array(v, float) / np.linalg.norm(np.array(v, float)) if good(v) else np.zeros(16) for v in rows])
    near = units @ units.T >= 0.9
    root = np.arange(len(rows))
    while True:
        new = np.minimum(root, np.where(near, root, len(rows)).min(1))
        if (new == root).all():
            break
        root = new
    found = sorted(neighbours.similar_vectors(frame(spark, rows)).collect())
    assert [tuple(r) for r in found] == [
        (i, int(near[i].sum()) - good(v), int(root[i])) for i, v in enumerate(rows)]
    assert neighbours.similar_vectors(frame(spark, [])).count() == 0


class Largest(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, a, b):
        return max(a, b)


def test_similar_vectors_are_compared_in_parts_of_bounded_size(spark, monkeypatch):
    held, unit = spark.sparkContext.accumulator(0, Largest()), neighbours.unit

    def measured(vectors):
        held.add(len(vectors))
        return unit(vectors)

    rows = frame(spark, made_up())
    want = sorted(neighbours.similar_vectors(rows).collect())
    monkeypatch.setattr(neighbours, "PER_CELL", 50)
    monkeypatch.setattr(neighbours, "MOST_PIVOTS", 8)
    monkeypatch.setattr(neighbours, "unit", measured)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        assert sorted(neighbours.similar_vectors(rows).collect()) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert 0 < held.value <= 200


def test_similar_vectors_without_an_id_or_with_a_repeated_one_are_kept(spark):
    rows = [(None, [1.0, 0.0]), (-4, [1.0, 0.1]), (7, [1.0, 0.0]), (None, [1.0, 0.2]), (None, [0.0, -1.0]), (None, None),
            (9, [-1.0, 0.0]), (9, [0.0, 1.0]), (11, [0.1, 1.0])]
    found = neighbours.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([
        (None, 3, -4), (-4, 3, -4), (7, 3, -4), (None, 3, -4), (None, 0, None), (None, 0, None),
        (9, 0, 9), (9, 1, 9), (11, 1, 9)], key=repr)


def test_nearest_finds_most_of_the_true_neighbours(spark):
    rows = made_up(3000)
    table = frame(spark, rows)
    found = forest.nearest(table, table.where("vec_id % 100 = 0"), visited=1.0).toPandas()
    ids = np.array([i for i, v in enumerate(rows) if good(v)])
    held = np.array([rows[i] for i in ids], np.float32).astype(float)
    hits = 0
    for query, own in found.groupby("query_id"):
        away = np.sqrt(((held - np.array(rows[query], np.float32).astype(float)) ** 2).sum(1))
        away[ids == query] = np.inf
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and query not in set(own["vec_id"])
        assert np.allclose(own["score"], away[np.searchsorted(ids, own["vec_id"])])
        hits += len(set(own["vec_id"]) & set(ids[np.lexsort((ids, away))[:10]]))
    assert found["query_id"].nunique() == 30 and hits >= 0.9 * 300
    assert forest.nearest(frame(spark, []), frame(spark, [])).count() == 0
    few = frame(spark, rows[:3])
    assert forest.nearest(few, few).count() == 6


def test_nearest_searches_vectors_of_every_length(spark):
    rows = [[float(i), 1.0] for i in range(5)] + [[float(i), 1.0, 1.0] for i in range(3)] + [[1.0]]
    table = frame(spark, rows)
    found = forest.nearest(table, table, k=1).collect()
    assert {r["query_id"]: r["vec_id"] for r in found} == {0: 1, 1: 0, 2: 1, 3: 2, 4: 3, 5: 6, 6: 5, 7: 6}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 40)}


def test_token_counts_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(8)
    want = {}
    for name in ("a", "b"):
        sizes = [0, 0, 50, 3, *rng.integers(0, 12, 40).tolist(), 33]
        ids = [x for n in sizes for x in [*rng.integers(3, 60_000, n), 2]]
        if name == "b":
            ids += [9, 9]
            sizes.append(2)
        np.array(ids, "<u2").tofile(tmp_path / name)
        want |= {(name, i): n for i, n in enumerate(sizes)}
    (tmp_path / "empty").touch()
    found = token_counts(spark, str(tmp_path), 2, block_tokens=16).collect()
    assert {(r["file"].rsplit("/", 1)[1], r["position"]): r["n_tokens"] for r in found} == want and len(found) == len(want)

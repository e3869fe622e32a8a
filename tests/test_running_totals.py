"""Totals kept up to date from changes against full recounts of every version."""

from __future__ import annotations

import pytest

from lanewise.operators import running_totals
from lanewise.plans import employment_jobs as J
from tests.conftest import data_dir
from tests.history_model import Model


def recount(rows) -> set[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[4], []).append(row)
    total = lambda values: sum(values) if values else None
    found = set()
    for industry, own in groups.items():
        employed, unemployed = ([r[i] for r in own if r[i] is not None] for i in (2, 3))
        found.add((industry, len(own), total(employed), total(unemployed), min(employed, default=None), max(employed, default=None)))
    return found


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_totals_equal_a_recount_after_every_version(spark, scale):
    model = Model(data_dir(scale))
    found = J.workforce_totals_by_version(spark, data_dir(scale)).collect()
    for version, *_ in model.versions:
        own = [tuple(r)[1:] for r in found if r["version"] == version]
        assert set(own) == recount(model.rows(version)) and len(own) == len(set(own)), version


def test_a_removed_extreme_is_found_again_and_empty_groups_go(spark):
    schema = "change string, g string, x int"
    first = spark.createDataFrame([("added", "a", 1), ("added", "a", 5), ("added", None, 3), ("added", "b", None)], schema)
    old = running_totals.updated_totals(None, first, first, "g", ["x"], "x")
    then = spark.createDataFrame([("removed", "a", 5), ("removed", "b", None), ("added", None, 9)], schema)
    rows = spark.createDataFrame([("", "a", 1), ("", None, 3), ("", None, 9)], schema)
    new = running_totals.updated_totals(old, then, rows, "g", ["x"], "x")
    assert {tuple(r) for r in new.collect()} == {("a", 1, 1, 1, 1, 1), (None, 2, 12, 2, 3, 9)}

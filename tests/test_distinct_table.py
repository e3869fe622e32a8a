"""Each distinct row is stored once over any number of loads; the rows are made up for the test."""

from __future__ import annotations

from lanewise import workspace
from lanewise.operators.distinct_table import DistinctTable
from lanewise.plans import silver_once
from tests.conftest import assert_same_rows, data_dir

NAN = float("nan")
SCHEMA = "a string, b string, x double, day int"


def load(table, spark, rows, batch):
    table.load_batch(spark.createDataFrame(rows, SCHEMA), batch)
    return sorted(repr(tuple(r)) for r in table.read().collect())  # as text, since NaN equals nothing


def test_copies_are_dropped_after_any_gap(spark, tmp_path):
    table = DistinctTable(spark, str(tmp_path), ["a", "b", "x"], "day", slots=1 << 16, parts=8)
    first = [("k", None, 1.0, 3), ("k", None, 1.0, 2), (None, "k", 1.0, 2), ("k", None, NAN, 2), (None, None, None, 4)]
    stored = load(table, spark, first, 0)
    assert stored == sorted(map(repr, [("k", None, 1.0, 2), (None, "k", 1.0, 2), ("k", None, NAN, 2), (None, None, None, 4)]))
    for batch in range(1, 5):
        stored = load(table, spark, [(str(i), "n", float(batch), batch) for i in range(50)], batch)
    assert len(stored) == 4 + 200
    again = load(table, spark, [(a, b, x, 9) for a, b, x, _ in first] + [("7", "n", 2.0, 9), ("K", None, 1.0, 9)], 5)
    assert again == sorted([*stored, repr(("K", None, 1.0, 9))])
    assert load(table, spark, [("K", None, 1.0, 9)], 5) == again  # the batch tried again
    assert load(table, spark, [], 6) == again


def test_only_partitions_that_may_hold_a_copy_are_read(spark, tmp_path):
    table = DistinctTable(spark, str(tmp_path), ["a", "b", "x"], "day", parts=16)
    load(table, spark, [(str(i), "n", 0.0, 1) for i in range(500)], 0)
    from lanewise.operators.distinct_table import row_key
    new = spark.createDataFrame([(str(i), "new" if i != 7 else "n", 0.0, 2) for i in range(300)], SCHEMA)
    maybe = table.maybe_stored(new.withColumns(row_key(["a", "b", "x"])).selectExpr("*", "cast(pmod(_check, 16) as int) _part"), 1)
    assert maybe.count() == 1


def test_silver_takes_each_record_once_over_monthly_loads(spark, tmp_path):
    tables = data_dir("sf0.001")
    rows = spark.read.parquet(f"{tables}/traffic_counts.parquet")
    table = silver_once.silver_table(spark, str(tmp_path))
    for batch, month in enumerate(range(1, 8)):
        table.load_batch(rows.where(f"month(landed_at) = {month}"), batch)
    assert_same_rows(silver_once.read_silver(spark, str(tmp_path)), silver_once.SILVER_ONCE_SQL, tables, ["traffic_counts"])


def test_a_load_sets_only_keys_aside_beside_its_rows(spark, tmp_path):
    table, root = DistinctTable(spark, str(tmp_path), ["a", "b", "x"], "day"), workspace.shared_root(spark)
    load(table, spark, [("p", "n", 1.0, 1)], 0)
    before = set(workspace.folder_names(spark, root))
    load(table, spark, [("p", "n", 1.0, 2), ("q", "n", 1.0, 2)], 1)
    written = set(workspace.folder_names(spark, root)) - before
    assert written and all(set(spark.read.parquet(f"{root}/{name}").columns) == {"_key", "_check", "_part"} for name in written)
    assert sorted(map(tuple, table.read().collect())) == [("p", "n", 1.0, 1), ("q", "n", 1.0, 2)]

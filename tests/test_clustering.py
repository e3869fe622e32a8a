"""Gold traffic laid out by site and year: its rows, its files and what lookups read."""

from collections import Counter

from pyspark.sql import functions as F

from lanewise import workspace
from lanewise.operators import clustering
from tests.conftest import  rows_of


def costs_by_hand(spark, path, columns):
    rows = spark.read.parquet(path).select(*columns, F.col("_metadata.file_path").alias("file")).collect()
    out = {}
    for c in columns:
        ranges = {}
        for r in rows:
            if r[c] is not None:
                low, high = ranges.get(r["file"], (r[c], r[c]))
                ranges[r["file"]] = (min(low, r[c]), max(high, r[c]))
        for value, n in Counter(r[c] for r in rows if r[c] is not None).items():
            out[c, value] = (n, sum(low <= value <= high for low, high in ranges.values()))
    return out


def test_missing_values_few_rows_and_none(spark):
    for rows in ([], [(None, None)], [(None, 1), (5, None), (5, 1), (5, 1)]):
        path = workspace.new_run_dir(spark, "clustered")
        table = spark.createDataFrame(rows, "a INT, b INT")
        clustering.clustered(table, "a", "b", 4).write.parquet(path)
        assert sorted(map(tuple, spark.read.parquet(path).collect()), key=repr) == sorted(rows, key=repr)
        found = {(r["column_name"], r["value"]): (r["rows"], r["files_read"]) for r in clustering.lookup_costs(spark, path, ["a", "b"]).collect()}
        assert found == costs_by_hand(spark, path, ["a", "b"])


def test_equal_rows_collapse_in_the_layout(spark):
    nan, rows = float("nan"), [(1, 2, None), (1, 2, None), (None, 2, 1.5), (None, 2, 1.5), (1, 2, 0.0), (3, 4, 5.0)]
    table = spark.createDataFrame([*rows, (1, 2, nan), (1, 2, nan), (1, 2, -0.0)], "a INT, b INT, c DOUBLE")
    found = clustering.clustered(table, "a", "b", 4, distinct=True)
    assert rows_of(found.select("a", "b", F.expr("c + 0.0").alias("c"))) == rows_of(table.groupBy("a", "b", "c").count().drop("count"))

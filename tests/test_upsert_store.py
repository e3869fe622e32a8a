"""The latest row per key, kept in buckets."""

import random

from pyspark.sql import types as T

from lanewise import workspace
from lanewise.operators.upsert_store import UpsertStore

SCHEMA = T.StructType().add("k", "integer").add("at", "integer").add("v", "string")


def new_store(spark, **options):
    return UpsertStore(spark, workspace.new_run_dir(spark, "upserts"), SCHEMA, "k", ["at"], buckets=8, **options)


def rows_of(store):
    return sorted(map(tuple, store.read().collect()), key=repr)


def test_order_of_batches_and_folds_do_not_matter(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, *range(30)]), rng.randrange(50), rng.choice("abc")) for _ in range(300)]
    want = {}
    for row in rows:
        want[row[0]] = max(row, want.get(row[0], row), key=lambda r: r[1:])
    for batches, share in [([rows], 0.25), ([rows[200:], rows[:150], rows[100:200], []], 0.0), ([rows[:150], rows[100:]], 100.0)]:
        store = new_store(spark, fold_share=share)
        for batch in batches:
            store.upsert(spark.createDataFrame(batch, SCHEMA))
        assert rows_of(store) == sorted(want.values(), key=repr)


def test_a_small_batch_rewrites_at_most_its_own_buckets(spark):
    store = new_store(spark)
    store.upsert(spark.range(800).selectExpr("cast(id AS INT) AS k", "0 AS at", "'old' AS v"))

    def base():
        return set(spark.read.parquet(store.base_path).inputFiles())
    before = base()
    store.upsert(spark.createDataFrame([(7, 1, "new")], SCHEMA))
    assert base() == before and len(store._with_deltas()) == 1
    assert (7, 1, "new") in rows_of(store)
    many = spark.createDataFrame([(7, n, "newest") for n in range(2, 9)], SCHEMA)
    store.fold_share = 0.0
    store.upsert(many)
    assert len(before - base()) == 1 and store._with_deltas() == []
    assert (7, 8, "newest") in rows_of(store) and store.read().count() == 800


def test_a_batch_that_outgrows_the_base_is_not_written_as_a_delta_first(spark):
    store = new_store(spark)
    for at in (0, 1):
        store.upsert(spark.range(400).selectExpr("cast(id AS INT) AS k", f"{at} AS at", "'v' AS v"))
    assert not workspace.path_exists(spark, store.delta_path)
    assert store.read().where("at = 1").count() == 400

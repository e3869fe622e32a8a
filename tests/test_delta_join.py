"""A join kept up to date from new rows, in any order and after failed batches."""

import itertools

import pytest
from pyspark.sql import types as T

from lanewise import workspace
from lanewise.streaming.delta_join import LEFT, RIGHT, DeltaJoin

A = T.StructType().add("k", "integer").add("a", "string")
B = T.StructType().add("key", "integer").add("b", "string")
LEFT_BATCHES = [[(1, "a1"), (2, "a2"), (None, "a3")], [(1, "a4"), (1, "a4")]]  # a repeated row, a missing key
RIGHT_BATCHES = [[(1, "b1"), (None, "b2")], [(2, "b3"), (1, "b4")], []]
PAIRS = sorted((a, b) for (k, a), (key, b) in itertools.product(sum(LEFT_BATCHES, []), sum(RIGHT_BATCHES, [])) if k == key is not None)


def pair(left, right):
    return left.join(right, left["k"] == right["key"]).select("a", "b")


def take(spark, join, side, n):
    rows = LEFT_BATCHES[n] if side == LEFT else RIGHT_BATCHES[n]
    join.take(side, spark.createDataFrame(rows, join.schemas[side]), n)


@pytest.mark.parametrize("order", ["LLRRR", "RRRLL", "LRRLR"])
def test_any_order_gives_each_pair_once(spark, order):
    join = DeltaJoin(spark, workspace.new_run_dir(spark, "delta-join"), A, B, pair)
    counts = {LEFT: 0, RIGHT: 0}
    for letter in order:
        side = LEFT if letter == "L" else RIGHT
        take(spark, join, side, counts[side])
        take(spark, join, side, counts[side])  # a batch that is delivered again
        counts[side] += 1
    assert sorted(map(tuple, join.read().collect())) == PAIRS


def test_a_batch_that_failed_is_unseen_until_it_is_done_again(spark):
    path = workspace.new_run_dir(spark, "delta-join")

    def broken(left, right):
        raise OSError("lost while pairing")

    join = DeltaJoin(spark, path, A, B, pair)
    take(spark, join, RIGHT, 0)
    with pytest.raises(OSError):
        take(spark, DeltaJoin(spark, path, A, B, broken), LEFT, 0)
    for side, n in [(RIGHT, 1), (LEFT, 0), (LEFT, 1), (RIGHT, 2)]:
        take(spark, join, side, n)
    assert sorted(map(tuple, join.read().collect())) == PAIRS

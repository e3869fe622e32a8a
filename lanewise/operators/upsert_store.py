"""A table that keeps the latest row of each key, for small batches into much data.

Rows lie in buckets by a hash of their key.  A bucket has a base, with one row a
key, and the deltas that came since.  A batch only adds deltas to the buckets of its
keys; once what came to a bucket outgrows a share of its base, that bucket alone is
folded into a new base, without writing the batch as a delta first.  Reading merges the buckets that have deltas and takes the
others as they are.

The latest row is a maximum, so neither the order of batches nor a batch that comes
twice matters, and a fold that was stopped midway does no harm.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise import workspace
from lanewise.streaming import sinks

BUCKET, SLICE = "_bucket", "_slice"
#: A bucket is written by up to this many tasks.
SLICES = 8


def latest(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: all columns of the row that is last by ``order``, then by its other columns.

    A maximum, so rows of one key are reduced before the shuffle.
    """
    rest = [c for c in rows.columns if c not in [key, *order]]
    best = rows.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("row"))
    return best.select([F.col(c) if c == key else F.col(f"row.{c}") for c in rows.columns])


class UpsertStore:
    """Latest rows by ``key``, kept under ``path``.

    Rows without a key count as rows of one key.  ``buckets`` must not change while the store lives;
    a bucket should stay within what a few tasks can write, say some gigabytes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, order: list[str],
                 buckets: int = 64, fold_share: float = 0.25):
        self.spark, self.path, self.schema, self.key, self.order = spark, path.rstrip("/"), schema, key, order
        self.buckets, self.fold_share = buckets, fold_share
        self.base_path, self.delta_path = f"{self.path}/base", f"{self.path}/delta"
        workspace.finish_swaps(spark, self.base_path)  # of a fold that was stopped

    def _stored(self, path: str) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())])
        if not workspace.path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest(rows.select(self.schema.names), self.key, self.order)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.schema.names).withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))

    def _write_latest(self, placed: DataFrame, path: str) -> None:
        """Write the latest row of each key to its bucket.  One shuffle brings together both a key and a bucket's slices."""
        part = [BUCKET, SLICE]
        sliced = placed.withColumn(SLICE, F.pmod(F.xxhash64(F.lit(SLICE), self.key), F.lit(SLICES)).cast("int")).repartition(*part)
        rest = [c for c in self.schema.names if c not in [self.key, *self.order]]
        best = sliced.groupBy(*part, self.key).agg(F.max(F.struct(*self.order, *rest)).alias("row"))
        columns = [F.col(c) if c == self.key else F.col(f"row.{c}") for c in self.schema.names]
        best.select(*columns, BUCKET).write.mode("append").partitionBy(BUCKET).parquet(path)

    def _with_deltas(self) -> list[int]:
        names = workspace.folder_names(self.spark, self.delta_path)
        return [int(name.split("=")[1]) for name in names if name.startswith(f"{BUCKET}=")]

    def read(self) -> DataFrame:
        """The latest row of every key."""
        base, touched = self._stored(self.base_path), self._with_deltas()
        if not touched:
            return base.drop(BUCKET)
        hit = F.col(BUCKET).isin(touched)
        return base.where(~hit).drop(BUCKET).unionByName(
            self._latest(base.where(hit).unionByName(self._stored(self.delta_path))))

    def upsert(self, rows: DataFrame) -> None:
        """Add rows; each replaces its key's stored row if it is later."""
        new = self._placed(rows)
        if workspace.path_exists(self.spark, self.base_path):
            folded = self.fold(new)
            if len(folded) < self.buckets:
                self._write_latest(new.where(~F.col(BUCKET).isin(folded)), self.delta_path)
        else:
            staged = workspace.new_run_dir(self.spark, "upsert-base")
            self._write_latest(new, staged)
            workspace.move(self.spark, staged, self.base_path)

    def fold(self, new: DataFrame | None = None) -> list[int]:
        """Give a new base to the buckets whose deltas and ``new`` rows have outgrown the old one; returns their numbers.

        Replaced files are kept under ``_folded/``.
        """
        base, delta = self._stored(self.base_path), self._stored(self.delta_path)
        delta = delta if new is None else delta.unionByName(new)
        sizes = (delta.groupBy(BUCKET).agg(F.count("*").alias("added"))
                 .join(base.groupBy(BUCKET).agg(F.count("*").alias("held")), BUCKET, "left"))
        grown = F.col("added") > self.fold_share * F.coalesce("held", F.lit(0))
        due = [r[BUCKET] for r in sizes.where(grown).select(BUCKET).collect()]
        if due:
            staged, aside = workspace.new_run_dir(self.spark, "fold"), f"{self.path}/_folded/{uuid.uuid4().hex[:12]}"
            self._write_latest(base.unionByName(delta).where(F.col(BUCKET).isin(due)), staged)
            for name in [f"{BUCKET}={bucket}" for bucket in due]:
                workspace.swap_in(self.spark, f"{staged}/{name}", f"{self.base_path}/{name}", aside=f"{aside}/base/{name}")
                workspace.set_aside(self.spark, f"{self.delta_path}/{name}", f"{aside}/delta/{name}")
        return sorted(due)

    def follow(self, stream: DataFrame, checkpoint: str) -> None:
        """Upsert what ``stream`` has brought since the last run."""
        writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda rows, _: self.upsert(rows))
        sinks.run_to_end(writer.trigger(availableNow=True).start())

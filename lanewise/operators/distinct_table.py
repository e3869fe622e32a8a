"""A table that takes each distinct row once, however long ago its first copy was loaded.

Every stored row carries a 128-bit key and lies in a partition given by that key.
Beside the rows, each load leaves bitmaps with one bit set for each of its keys.
A new row whose bit is clear was never stored; only the partitions of the others
are read, and of these only the keys.  The keys found there then join the new rows as
markers, so that one shuffle drops copies within the load, drops those of stored rows
and brings partitions together.  So a load costs what it brings, plus the keys of
partitions that may hold a copy, and no stream state is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise import workspace
from lanewise.functions.cleaning import KEY, row_key
from lanewise.streaming import sinks

#: A partition is written by up to this many tasks.
SLICES = 8
BIT = "conv(hex(substring(bits, cast(at div 8 + 1 AS INT), 1)), 16, 10) & shiftleft(1, cast(at % 8 AS INT)) != 0"


class DistinctTable:
    """Distinct rows in ``columns``, kept under ``path``; of copies the earliest ``since`` is stored.

    NULL equals NULL and NaN equals NaN.  ``finish`` turns the rows that stay into those stored.  ``slots`` is the
    number of bits, best ten or more for each row expected in the end: too few cost reading, never a wrong result.
    ``slots`` and ``parts`` must not change while the table lives.
    """

    def __init__(self, spark: SparkSession, path: str, columns: list[str], since: str,
                 finish: Callable[[DataFrame], DataFrame] = lambda rows: rows, slots: int = 1 << 26, parts: int = 64):
        self.spark, self.path, self.columns, self.since = spark, path.rstrip("/"), columns, since
        self.finish, self.slots, self.parts = finish, slots, parts

    def _stored(self, kind: str, schema: T.StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{kind}")

    def read(self) -> DataFrame:
        """All rows stored so far."""
        return self.spark.read.parquet(f"{self.path}/rows").drop(*KEY, "_part", "_batch")

    def maybe_stored(self, rows: DataFrame, batch: int) -> DataFrame:
        """The keys among ``rows`` whose bit some load before ``batch`` has set, with their partition."""
        slot = F.pmod("_key", F.lit(self.slots))
        new = rows.select(*KEY, "_part", F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("at"))
        bits = self._stored("bits", "bucket BIGINT, bits BINARY, _batch BIGINT").where(F.col("_batch") < batch)
        return new.join(bits, "bucket").where(BIT).select(*KEY, "_part").distinct()

    def load_batch(self, rows: DataFrame, batch: int) -> None:
        """Store the rows that are new; a batch that is tried again replaces what it left."""
        new = rows.select(*self.columns, self.since).withColumns(row_key(self.columns))
        new = new.withColumn("_part", F.pmod("_check", F.lit(self.parts)).cast("int")).withColumn("_new", F.lit(True))
        if workspace.path_exists(self.spark, f"{self.path}/bits") and batch > 0:
            maybe = workspace.stored(self.maybe_stored(new, batch), "maybe-stored")
            parts = [r["_part"] for r in maybe.select("_part").distinct().collect()]
            keys = self._stored("rows", "_key BIGINT, _check BIGINT, _batch BIGINT, _part INT").where(
                F.col("_part").isin(parts) & (F.col("_batch") < batch))
            markers = maybe.join(keys, KEY, "left_semi").select(*KEY, "_part", F.lit(False).alias("_new"))
            new = new.unionByName(markers, allowMissingColumns=True)
        part = ["_part", "_slice"]
        sliced = new.withColumn("_slice", F.pmod("_key", F.lit(SLICES)).cast("int")).repartition(*part)
        # A marker is the least row of its key, then comes the earliest row.
        least = F.min(F.struct("_new", F.col(self.since).isNull().alias("_undated"), self.since, *self.columns)).alias("row")
        new = sliced.groupBy(*part, *KEY).agg(least).where("row._new").select(
            *[F.col(f"row.{c}").alias(c) for c in [*self.columns, self.since]], *KEY, "_part")
        for kind in ("rows", "bits"):
            workspace.set_aside(self.spark, f"{self.path}/{kind}/_batch={batch}", f"{self.path}/_abandoned")
        target = f"{self.path}/rows/_batch={batch}"
        self.finish(new).write.partitionBy("_part").parquet(target)
        slot = F.pmod("_key", F.lit(self.slots))
        keys = self.spark.read.schema("_key BIGINT").parquet(target)
        keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).write.parquet(f"{self.path}/bits/_batch={batch}")

    def load(self, stream: DataFrame, checkpoint: str) -> None:
        """Load what ``stream`` has brought since the last run, in one batch."""
        writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.load_batch)
        sinks.run_to_end(writer.trigger(availableNow=True).start())

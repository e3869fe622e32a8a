"""A join of two growing inputs, kept up to date without join state.

Both inputs are stored as they arrive.  New rows of one side are joined with all
rows that the other side has stored, and the pairs are added to those found
before.  So a pair is found once, by the side that came second, in whatever order
the inputs arrive and however far apart.  A run reads the stored tables instead of
holding every row in the memory of a stream.

A batch counts from the moment its pairs are in place, by one rename.  A batch that
failed before then is unseen by the other side and is done again as a whole; one that
failed after it is not repeated.  The two sides must not run at the same time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise import workspace
from lanewise.streaming import sinks

LEFT, RIGHT = "left", "right"


class DeltaJoin:
    """Pairs of two inputs of the given schemas, kept under ``path``.

    ``pair(left, right)`` joins the rows of two tables.  Each pair must depend on its own two
    rows only, as in an inner join: no outer joins, limits or aggregates.
    """

    def __init__(self, spark: SparkSession, path: str, left: T.StructType, right: T.StructType,
                 pair: Callable[[DataFrame, DataFrame], DataFrame]):
        self.spark, self.path, self.pair = spark, path.rstrip("/"), pair
        self.schemas = {LEFT: left, RIGHT: right}

    def batches(self, side: str) -> list[int]:
        """Numbers of the batches of ``side`` that count."""
        return [int(name.split("=")[1]) for name in workspace.folder_names(self.spark, f"{self.path}/pairs/_side={side}")]

    def stored(self, side: str) -> DataFrame:
        """All rows of ``side`` so far."""
        done = self.batches(side)
        if not done:
            return self.spark.createDataFrame([], self.schemas[side])
        schema = T.StructType([*self.schemas[side].fields, T.StructField("_batch", T.LongType())])
        return self.spark.read.schema(schema).parquet(f"{self.path}/{side}").where(F.col("_batch").isin(done)).drop("_batch")

    def take(self, side: str, rows: DataFrame, batch: int) -> None:
        """Store new rows of one side and add their pairs with the other side's rows."""
        if batch in self.batches(side):
            return
        own = f"{self.path}/{side}/_batch={batch}"
        workspace.set_aside(self.spark, own, f"{self.path}/_abandoned")
        rows.write.parquet(own)
        new = self.spark.read.schema(self.schemas[side]).parquet(own)
        both = (new, self.stored(RIGHT)) if side == LEFT else (self.stored(LEFT), new)
        staged = workspace.new_run_dir(self.spark, "pairs")
        self.pair(*both).write.parquet(staged)
        workspace.move(self.spark, staged, f"{self.path}/pairs/_side={side}/_batch={batch}")

    def follow(self, side: str, stream: DataFrame, checkpoint: str) -> None:
        """Take what ``stream`` has brought for ``side`` since the last run."""
        writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
            lambda rows, batch: self.take(side, rows, batch))
        sinks.run_to_end(writer.trigger(availableNow=True).start())

    def read(self) -> DataFrame:
        """Every pair found so far."""
        return self.spark.read.parquet(f"{self.path}/pairs").drop("_side", "_batch")

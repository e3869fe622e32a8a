"""Following a table with history: each version's added and removed rows are handed on once, across restarts.

The reader is a stream over the table's version log, which grows by one entry per
version and is written last, so its checkpoint is a position among versions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise import workspace
from lanewise.operators import history
from lanewise.streaming import sinks


def follow(spark: SparkSession, table_path: str, output: str, checkpoint: str) -> None:
    """Append the changes of versions made since the last run to ``output``; raise if some of them were purged.

    A version that moved rows between files only has no changes.
    """
    def deliver(entries: DataFrame, batch: int) -> None:
        table = history.VersionedTable(spark, table_path)
        new = [r["version"] for r in entries.select("version").sort("version").collect()]
        parts = [table.changes(v).select(F.lit(v).alias("version"), F.lit(table.entry(v)["committed_at"]).alias("committed_at"), "*")
                 for v in new]
        workspace.set_aside(spark, f"{output}/batch_id={batch}", f"{output}/_abandoned")
        if parts:
            reduce(DataFrame.unionByName, parts).write.parquet(f"{output}/batch_id={batch}")

    log = spark.readStream.schema(history.LOG_SCHEMA).parquet(f"{table_path}/log")
    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(deliver)
    sinks.run_to_end(writer.trigger(availableNow=True).start())


def received(spark: SparkSession, output: str, columns: T.StructType) -> DataFrame:
    """All that a reader received: ``version``, ``committed_at``, ``change`` and the table's ``columns``."""
    schema = T.StructType.fromDDL("version INT, committed_at TIMESTAMP, change STRING")
    return spark.read.schema(T.StructType(schema.fields + columns.fields)).parquet(output)

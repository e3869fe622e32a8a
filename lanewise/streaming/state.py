"""State store choice for the stateful streams (de-duplication, joins, running totals).

Without a watermark their state is never evicted, so it grows with the data;
the RocksDB store keeps it on local disk instead of executor memory.  The
choice is written into each new checkpoint, so existing checkpoints keep the
store they were created with.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
ROW_COUNTS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_rocksdb(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already chose a provider.

    To report how many rows it holds, the store looks each key up once more when it is written.
    That is turned off unless the session asked for it.
    """
    current = spark.conf.get(PROVIDER, None)
    if current in (None, "", IN_MEMORY):
        spark.conf.set(PROVIDER, ROCKSDB)
    if spark.conf.get(ROW_COUNTS, None) is None:
        spark.conf.set(ROW_COUNTS, "false")


@contextmanager
def without_idle_batches(spark: SparkSession) -> Iterator[None]:
    """Streams started here run no batch without rows, which would only go through all state for what has expired.

    The next batch with rows forgets it instead.
    """
    before = spark.conf.get(IDLE_BATCHES)
    spark.conf.set(IDLE_BATCHES, "false")
    try:
        yield
    finally:
        spark.conf.set(IDLE_BATCHES, before)

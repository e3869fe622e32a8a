"""Checkpointed streaming sinks and the triggers the pipelines use.

A sink is always created together with its own checkpoint folder; reusing a
checkpoint for another sink (or a sink with a fresh checkpoint) is never done,
because Spark's file sink would then skip or repeat batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = "available_now"
DEFAULT = "default"
ONCE_EVERY = "processing_time"


def with_trigger(writer: DataStreamWriter, trigger: str = AVAILABLE_NOW,
                 interval: str | None = None) -> DataStreamWriter:
    """Apply a trigger: drain the backlog and stop, run as data arrives, or run on an interval."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    if trigger == ONCE_EVERY:
        return writer.trigger(processingTime=interval or "2 minutes")
    if trigger == DEFAULT:
        return writer
    raise ValueError(f"unknown trigger {trigger!r}")


def append_to_table(df: DataFrame, table: str, checkpoint: str, query_name: str | None = None,
                    trigger: str = AVAILABLE_NOW, interval: str | None = None) -> StreamingQuery:
    """Checkpointed append of a stream to a catalog table, created if absent."""
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger, interval).toTable(table)


def append_to_path(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                   trigger: str = AVAILABLE_NOW, interval: str | None = None) -> StreamingQuery:
    """Checkpointed append of a stream to a folder (Spark's exactly-once file sink)."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    return with_trigger(writer, trigger, interval).start()


def replace_each_trigger(df: DataFrame, write_batch: Callable[[DataFrame, int], None],
                         checkpoint: str, trigger: str = AVAILABLE_NOW,
                         interval: str | None = None, output_mode: str = "complete") -> StreamingQuery:
    """Complete-mode aggregate: hand the whole result to ``write_batch`` on every trigger.

    File formats cannot take complete output directly, so each trigger's full
    result goes through ``foreachBatch``, which replaces the table.
    """
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    return with_trigger(writer, trigger, interval).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now run to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def drain(query: StreamingQuery, timeout_s: float | None = None, poll_s: float = 0.2) -> None:
    """Stop an interval-triggered query once its first trigger of this run has completed.

    Without a file limit per trigger, that trigger takes every file that had
    landed when the query started, so the backlog is processed; later data
    waits for the next run.  With a timeout, a trigger that takes longer is
    stopped and raises TimeoutError.
    """
    import time
    start = time.monotonic()
    while query.exception() is None and not (
            query.recentProgress and not query.status.get("isTriggerActive", False)):
        if timeout_s is not None and time.monotonic() - start > timeout_s:
            query.stop()
            raise TimeoutError(f"stream {query.name or query.id} had not finished its first trigger in {timeout_s} s")
        time.sleep(poll_s)
    query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")

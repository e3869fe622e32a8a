"""Where jobs keep their tables and checkpoints.

Every job writes under a shared folder that the cluster names in
``spark.checkpoint.dir`` (read from the session).  Only when the setting is
absent on a local master, as in tests, is a private folder created and set.
Each run takes a fresh sub-folder so that landing, checkpoint and output
directories never collide between runs or jobs.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lanewise-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to a fresh folder and read from there, for jobs that need them several times."""
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_name(label: str) -> str:
    """A fresh identifier usable as a table or namespace name."""
    return f"{re.sub(r'[^0-9A-Za-z_]', '_', label)}_{uuid.uuid4().hex[:8]}"


def utc_now() -> _dt.datetime:
    """The run clock: one instant per run, stamped on every row it writes."""
    return _dt.datetime.now(_dt.timezone.utc)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, parent: str) -> list[str]:
    """Names of what lies directly under ``parent``; none if it does not exist."""
    fs, pattern = _fs(spark, f"{parent.rstrip('/')}/*")
    return sorted(found.getPath().getName() for found in fs.globStatus(pattern) or [])


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a folder (creating the destination's parent)."""
    fs, src = _fs(spark, source)
    dst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(destination)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {source} to {destination}")


def set_aside(spark: SparkSession, path: str, aside_root: str) -> None:
    """Move ``path`` (if it exists) under ``aside_root`` so a fresh write can take its place.

    Used where a retried step rewrites its own output: the earlier attempt is
    kept, not deleted.  Folders whose names start with ``_`` are not read as data.
    """
    if path_exists(spark, path):
        move(spark, path, f"{aside_root.rstrip('/')}/{uuid.uuid4().hex[:12]}")


def _rename(spark: SparkSession, source: str, destination: str) -> bool:
    fs, path = _fs(spark, source)
    return bool(fs.rename(path, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(destination)))


def _incoming(target: str) -> str:
    """Where complete new content waits to become ``target``; readers of the parent folder skip it."""
    parent, name = target.rstrip("/").rsplit("/", 1)
    return f"{parent}/.{name}.incoming"


def swap_in(spark: SparkSession, staged: str, target: str, aside: str | None = None) -> str:
    """Put the folder ``staged`` at ``target`` by renames.

    The new content first moves beside the target, then the old content is moved
    aside (and kept), then the new takes its place.  Should the job die before the
    last step, ``finish_swap`` does it.  Returns where the old content was kept.
    """
    incoming = _incoming(target)
    set_aside(spark, incoming, f"{incoming}-unused")
    move(spark, staged, incoming)
    kept = aside or f"{target.rstrip('/')}.replaced-{uuid.uuid4().hex[:12]}"
    had_target = path_exists(spark, target)
    if had_target:
        move(spark, target, kept)
    if not _rename(spark, incoming, target):
        if had_target:
            _rename(spark, kept, target)
        raise RuntimeError(f"could not move {staged} to {target}")
    return kept if had_target else ""


def finish_swap(spark: SparkSession, target: str) -> None:
    """Complete a ``swap_in`` that was stopped after the old content left ``target``."""
    if not path_exists(spark, target) and path_exists(spark, _incoming(target)):
        move(spark, _incoming(target), target)


def finish_swaps(spark: SparkSession, parent: str) -> None:
    """``finish_swap`` for every folder directly under ``parent`` that has new content waiting."""
    fs, pattern = _fs(spark, f"{parent.rstrip('/')}/.*.incoming")
    for found in fs.globStatus(pattern) or []:
        name = found.getPath().getName()
        finish_swap(spark, f"{parent.rstrip('/')}/{name[1:-len('.incoming')]}")

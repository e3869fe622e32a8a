"""Landed files as numbered lines, and CSV bound by each file's own header.

Spark's CSV reader binds fields by position under one schema, which misreads
files whose headers list the columns in another order.  Here one scan finds each
file's header, files are grouped by header, and Spark's CSV reader reads each
group under that header's layout.  No line is shuffled, so a file of any size is
read in as many splits as it has.  The driver sees one row per landed file, as
Spark's own file listing does; ``max_files_per_trigger`` bounds them in a stream.

Line positions are exact without a per-file sort: within one file split, rows
keep file order and carry consecutive ``monotonically_increasing_id`` values,
so a line's position is the number of lines in earlier splits of its file plus
its offset in its split.  The per-split counts are a small aggregate.
"""

from __future__ import annotations

import csv
import io
import re
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CSV_OPTIONS = {"escape": '"'}
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MOST_LISTING_TASKS = "10000"
TASKS_PER_CORE = 4


def list_in_few_tasks(spark: SparkSession) -> None:
    """List landed folders in a few tasks per core unless the session chose another number.

    By default Spark starts a task for each folder or file, up to 10,000 of them for every
    listing, and starting one takes far longer than listing its folder.
    """
    if spark.conf.get(LISTING_TASKS, MOST_LISTING_TASKS) == MOST_LISTING_TASKS:
        spark.conf.set(LISTING_TASKS, str(TASKS_PER_CORE * spark.sparkContext.defaultParallelism))


def landed_lines(spark: SparkSession, landing: str, stream: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of every file under ``landing``: path, file_path, landed_at, block_start, value.

    ``path`` is where the file lies; ``file_path`` starts out equal and may be
    replaced by the name to report.  ``landed_at`` is its modification time.  With ``stream`` each file
    is picked up once, by the micro-batch that first sees it.
    """
    list_in_few_tasks(spark)
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("recursiveFileLookup", True)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        "value")


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based position of each line in its file (batch DataFrames).

    ``lines`` must come straight from a file scan (column changes are fine,
    joins or shuffles are not), since positions follow scan order.
    """
    tagged = lines.withColumn("_id", F.monotonically_increasing_id())
    splits = tagged.groupBy("file_path", "block_start").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (tagged.join(splits.select("file_path", "block_start", "_first", "_before"),
                        ["file_path", "block_start"])
            .withColumn("line_no", (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int"))
            .drop("_id", "_first", "_before"))


@dataclass(frozen=True)
class LandedFile:
    """One landed CSV file: where it lies, the name to report, when it landed and its header line."""

    path: str
    name: str
    landed_at: datetime
    header: str


def landed_files(lines: DataFrame, landing_times: DataFrame | None = None) -> list[LandedFile]:
    """The files that ``lines`` come from, in landing order (ties by name); empty files are left out.

    The header is a file's first line that is not blank.  ``landing_times``
    (file_path, landed_at) replaces modification times; a file that it lacks
    keeps its own.
    """
    starts = lines.where((F.col("block_start") == 0) & F.col("value").rlike(r"[^\x00-\x20]"))
    files = (starts.withColumn("_id", F.monotonically_increasing_id()).groupBy("path", "file_path")
             .agg(F.min("landed_at").alias("landed_at"), F.min_by("value", "_id").alias("header")))
    if landing_times is not None:
        known = landing_times.groupBy("file_path").agg(F.min("landed_at").alias("_known"))
        files = files.join(known, "file_path", "left").withColumn("landed_at", F.coalesce("_known", "landed_at"))
    rows = files.select("path", "file_path", "landed_at", "header").collect()
    return sorted((LandedFile(*r) for r in rows), key=lambda f: (f.landed_at, f.name))


def header_fields(header: str) -> list[str]:
    """Field names of one CSV header line."""
    return next(csv.reader(io.StringIO(header))) if header else []


def by_header(files: list[LandedFile]) -> dict[str, list[LandedFile]]:
    """Files grouped by header line, headers in the order they first landed."""
    groups: dict[str, list[LandedFile]] = {}
    for f in files:
        groups.setdefault(f.header, []).append(f)
    return groups


def field(position: int) -> Column:
    """The field at a position of the rows that ``read_fields`` returns."""
    return F.col(f"c{position}")


def read_fields(spark: SparkSession, files: list[LandedFile]) -> DataFrame:
    """Data rows of files that share a header: string columns c0, c1, ... by position.

    Empty fields read NULL, as do those a short line lacks; blank lines are skipped.
    """
    schema = ", ".join(f"c{i} STRING" for i in range(len(header_fields(files[0].header))))
    # Reader paths are patterns, so characters with a meaning in patterns are escaped.
    paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(f.path)) for f in files]
    return (spark.read.schema(schema).options(header=True, recursiveFileLookup=True, **CSV_OPTIONS).csv(paths))


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)

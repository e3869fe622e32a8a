"""Laying out a table by two columns at once, so that a lookup by either reads few files.

Sorting by one column scatters the values of the other over all files.  Here each
column is cut into levels of about equally many rows, and the bits of the two levels are
interleaved (a Morton order), so that a file covers a small range of both.  Within a
pair of levels rows are ordered by the columns themselves, then by a hash of the row,
so that a value which many rows share fills several files instead of one large one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEVEL_BITS = 5


def level(column: str, cuts: list) -> Column:
    """How many of the cuts lie below the value: 0 for the least values and for NULL."""
    below = F.filter(F.lit(cuts), lambda cut: cut < F.col(column)) if cuts else F.array()
    return F.coalesce(F.size(below), F.lit(0))


def interleaved(first: Column, second: Column, bits: int = LEVEL_BITS) -> Column:
    """One number with the bits of both in turn, the first one's ahead."""
    parts = []
    for i in range(bits):
        for number, place in ((first, 2 * i + 1), (second, 2 * i)):
            parts.append(F.shiftleft(F.shiftright(number, i).bitwiseAND(F.lit(1)), place))
    return reduce(Column.bitwiseOR, parts)


def clustered(rows: DataFrame, first: str, second: str, files: int, distinct: bool = False) -> DataFrame:
    """``rows`` in about ``files`` partitions of about equal size, each with a small range of both columns.

    With ``distinct`` one of each group of equal rows stays.  Equal rows share their place in the layout, so
    the one shuffle and the one sort that lay the rows out bring them together too.
    Write the result as it is: one file comes from each partition.  ``rows`` are read several times.
    """
    shares = [i / 2 ** LEVEL_BITS for i in range(1, 2 ** LEVEL_BITS)]
    cuts = rows.agg(*[F.percentile_approx(c, shares, 10_000) for c in (first, second)]).first()
    # Cuts that coincide are kept: a value that many rows share takes up as many levels.
    code = interleaved(level(first, cuts[0] or []), level(second, cuts[1] or []))
    place = ["_code", first, second, "_hash"]
    placed = rows.withColumns({"_code": code, "_hash": F.xxhash64(*rows.columns)}).repartitionByRange(files, *place)
    if distinct:
        others = [c for c in rows.columns if c not in place]
        equal = Window.partitionBy(first, second, "_hash", "_code", *others).orderBy("_hash")
        placed = placed.withColumn("_copy", F.row_number().over(equal)).where("_copy = 1")
    return placed.sortWithinPartitions(first, second).select(rows.columns)


def lookup_costs(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """For every value of each column: its rows, the table's ``files``, and ``files_read``, those whose range holds it.

    The ends of the files' ranges are values too, so running counts of them give the ranges around a value.
    The windows hold one row per distinct value of a column.
    """
    rows = spark.read.parquet(path)
    long = rows.select(F.col("_metadata.file_path").alias("file"), F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value")) for c in columns])).alias("v"))
    counted = long.groupBy("file", "v.column_name", "v.value").agg(F.count("*").alias("rows")).where("value IS NOT NULL")
    ends = counted.groupBy("file", "column_name").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    marks = (counted.select("column_name", "value", "rows", F.lit(0).alias("starts"), F.lit(0).alias("stops"))
             .unionAll(ends.selectExpr("column_name", "low", "0L", "1", "0")).unionAll(ends.selectExpr("column_name", "high", "0L", "0", "1")))
    values = marks.groupBy("column_name", "value").agg(*[F.sum(c).alias(c) for c in ("rows", "starts", "stops")])
    order = Window.partitionBy("column_name").orderBy("value")
    started = F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
    stopped = F.coalesce(F.sum("stops").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return values.select("column_name", "value", "rows", F.lit(len(rows.inputFiles())).alias("files"),
                         (started - stopped).cast("int").alias("files_read"))

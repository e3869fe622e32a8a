"""Row changes on Parquet data, expressed as DataFrame transforms.

Parquet tables cannot be updated in place, so each change computes the rows
of the table after it; callers save that through a staged overwrite or, for
tables with history, append it as a new version (see ``history``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ConflictingSourceRows(ValueError):
    """Several different source rows share one key."""


def cast_to(df: DataFrame, schema: T.StructType, by_position: bool = True) -> DataFrame:
    """Bind columns to a table's schema by position (or by name) with explicit casts."""
    if by_position:
        cols = [F.col(src).cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
    else:
        have = {c.lower(): c for c in df.columns}
        cols = [(F.col(have[f.name.lower()]) if f.name.lower() in have else F.lit(None))
                .cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(cols)


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """The table after appending ``rows`` by position, cast to the table's types."""
    return target.unionAll(cast_to(rows, target.schema))


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns where ``condition`` is true; a NULL condition leaves the row untouched.

    All assignments are one projection, so each sees the row as it was before.
    """
    hit = F.coalesce(condition, F.lit(False))
    return df.select([
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
        if c in assignments else F.col(c) for c in df.columns
    ])


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def conflicting_keys(source: DataFrame, key: str, distinct: bool = False) -> DataFrame:
    """Non-NULL keys held by two or more different source rows (``distinct``: already de-duplicated)."""
    rows = source if distinct else source.dropDuplicates()
    return (rows.filter(F.col(key).isNotNull())
            .groupBy(key).count().filter(F.col("count") > 1).select(key))


def require_unique_source(source: DataFrame, key: str, distinct: bool = False) -> None:
    """Raise if two different source rows share a key (checked with a bounded action)."""
    clash = conflicting_keys(source, key, distinct).limit(5).collect()
    if clash:
        raise ConflictingSourceRows(f"several source rows for {key} " + ", ".join(str(r[0]) for r in clash))


def merge_upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``key``.

    Matched target rows take every source value, NULLs included; unmatched
    source rows (NULL keys too, which never match) are inserted; target rows
    without a match stay.  Exact source repeats count once; two different
    source rows for one key raise before anything is computed.

    The target only ever stands on the streamed side of a join, so a source small
    enough to broadcast moves no row of it.
    """
    src = cast_to(source, target.schema, by_position=False).dropDuplicates()
    require_unique_source(src, key, distinct=True)
    old, new = target.alias("old"), src.withColumn("_new", F.lit(True)).alias("new")
    joined = old.join(new, F.col(f"old.{key}") == F.col(f"new.{key}"), "left")
    updated = joined.select([F.when(F.col("_new"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
                             for c in target.columns])
    present = target.select(key).join(src.select(key), key, "left_semi").distinct()
    return updated.unionAll(src.join(present, key, "left_anti").select(target.columns))

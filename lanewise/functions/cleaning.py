"""Removing repeated rows and filling NULLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
KEY = ["_key", "_check"]


def row_key(columns: list[str]) -> dict[str, Column]:
    """Two hashes of a row.  NULLs do not enter a hash, so which columns hold one is hashed first."""
    missing = F.array(*[F.col(c).isNull() for c in columns])
    return {name: F.xxhash64(F.lit(seed), missing, *columns) for seed, name in enumerate(KEY)}


def drop_repeats(df: DataFrame, subset: list[str] | None = None, remember: str | None = None) -> DataFrame:
    """Keep one row of each group of rows equal in ``subset`` (all columns by default).

    NULL equals NULL and NaN equals NaN, as in grouping.  A stream remembers every
    row it has seen.  With ``remember`` it forgets them that long after they were
    read, by the reader's own clock: enough for rows that can only repeat within one
    load, as those stamped with a run clock.  It then remembers a 128-bit key of each
    row instead of the row.  ``DistinctTable`` drops copies after any time without such
    memory.
    """
    cols = subset or df.columns
    if df.isStreaming and remember is not None:
        return (df.withColumns({"_read_at": F.current_timestamp(), **row_key(cols)}).withWatermark("_read_at", remember)
                .dropDuplicatesWithinWatermark(KEY).drop("_read_at", *KEY))
    return df.dropDuplicates(cols)


def _string_columns(df: DataFrame, subset: list[str] | None) -> list[str]:
    pick = subset if subset is not None else df.columns
    return [f.name for f in df.schema.fields
            if f.name in pick and isinstance(f.dataType, T.StringType)]


def _numeric_columns(df: DataFrame, subset: list[str] | None) -> list[str]:
    pick = subset if subset is not None else df.columns
    return [f.name for f in df.schema.fields
            if f.name in pick and isinstance(f.dataType, NUMERIC_TYPES)]


def fill_null_strings(df: DataFrame, subset: list[str] | None = None,
                      value: str = "Unknown") -> DataFrame:
    """NULL in string columns (all, or ``subset``) becomes ``value``."""
    cols = _string_columns(df, subset)
    return df.fillna(value, subset=cols) if cols else df


def fill_null_numbers(df: DataFrame, subset: list[str] | None = None, value: int = 0) -> DataFrame:
    """NULL and NaN in numeric columns (ids and coordinates included) become ``value``.

    Timestamps are not numeric and stay NULL.
    """
    cols = _numeric_columns(df, subset)
    return df.fillna(value, subset=cols) if cols else df

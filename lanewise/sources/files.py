"""Batch scans of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV under a declared schema: header skipped, fields bound by position.

    Values that do not parse as their type read NULL (the rest of the row is
    kept), missing trailing fields are NULL and extra fields are dropped.
    """
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("escape", '"').option("recursiveFileLookup", True).csv(path))


def scan_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """CSV with column names from the header and every column a string; quoted fields may hold line breaks.

    White space stays as it is, and an empty field is NULL.
    """
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("inferSchema", False).csv(path))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with an inferred schema."""
    return spark.read.json(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line."""
    return spark.read.option("recursiveFileLookup", True).text(path)

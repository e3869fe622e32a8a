"""Intermediate tables that must survive lost executors, kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise import workspace


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder under the shared root and read it back."""
    spark = df.sparkSession
    path = workspace.new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

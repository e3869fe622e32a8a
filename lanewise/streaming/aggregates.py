"""Running aggregates over streams, published as whole tables on every trigger.

Spark keeps the per-key state (partial aggregates merge map-side before the
shuffle, so a hot key costs no single task more than its share).  File tables
cannot take complete output directly, so each trigger's full result is written
to a fresh folder and the catalog table is pointed at it in one step: readers
always see the whole previous or the whole new result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewise import workspace
from lanewise.operators import tables
from lanewise.streaming import sinks, state


def country_totals(population: DataFrame) -> DataFrame:
    """Total citizens per country as stored (NULL country is its own group); NULLs skipped."""
    return population.groupBy("Country").agg(F.sum(F.col("Citizens").cast("bigint")).alias("Total_Population"))


def region_counts(traffic: DataFrame) -> DataFrame:
    """Rows and cars per region (NULL region is its own group)."""
    return traffic.groupBy("Region_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("Cars_and_taxis").cast("bigint")).alias("cars"))


def region_distinct_records(traffic: DataFrame) -> DataFrame:
    """Distinct non-NULL Record_ID per region: keys are deduplicated in state, then counted."""
    return (traffic.select("Region_id", "Record_ID").filter(F.col("Record_ID").isNotNull())
            .dropDuplicates(["Region_id", "Record_ID"])
            .groupBy("Region_id").agg(F.count(F.lit(1)).alias("records")))


def publish_each_trigger(result: DataFrame, table: str, folder: str, checkpoint: str,
                         trigger: str = sinks.AVAILABLE_NOW, interval: str | None = None) -> StreamingQuery:
    """Complete-mode stream whose every trigger replaces the catalog table ``table``."""
    state.prefer_rocksdb(result.sparkSession)
    def write_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        target = f"{folder}/trigger={epoch}"
        workspace.set_aside(spark, target, f"{folder}/_abandoned")
        batch.write.parquet(target)
        if tables.table_exists(spark, table):
            spark.sql(f"ALTER TABLE {tables.quote(table)} SET LOCATION '{target}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=target, source="parquet")

    return sinks.replace_each_trigger(result, write_batch, checkpoint, trigger, interval)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    spark.catalog.refreshTable(table)
    return spark.table(table)

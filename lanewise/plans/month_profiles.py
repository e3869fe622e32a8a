"""Profiles of landed traffic over any span of months, from one small summary per month.

A summary holds the number of rows and two sketches that merge without loss: one of
the distinct counting sites, one of the distribution of car counts.  So a profile of
any months comes from their summaries; the rows are read once, when they are loaded.
With the sizes below, site counts are off by about 1 % (exact up to some hundreds)
and quantiles by less than half a percent of the ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise import tables_dir, workspace
from lanewise.functions import parsing

SITE_SKETCH_LOG_SIZE = 14
QUANTILE_SKETCH_SIZE = 1000
SUMMARY = "month STRING, rows BIGINT, sites BINARY, cars BINARY, _load BIGINT"


def quantile(sketch: Column, share: float) -> Column:
    """The value at ``share`` of a sketch of integers; NULL if it has seen none."""
    return F.when(F.kll_sketch_get_n_bigint(sketch) > 0, F.kll_sketch_get_quantile_bigint(sketch, F.lit(share))).cast("int")


def profile_columns(rows: Column, sites: Column, cars: Column) -> list[Column]:
    return [rows.alias("rows"), F.hll_sketch_estimate(sites).alias("count_points"),
            quantile(cars, 0.5).alias("median_cars"), quantile(cars, 0.95).alias("p95_cars")]


class MonthProfiles:
    """Summaries per landing month, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add(self, landed: DataFrame, load: int) -> None:
        """Summarise the rows of one load; a load that is tried again replaces what it left.

        A month whose files come in several loads has a summary from each.  Rows are
        summarised where they are read, so only sketches are shuffled.
        """
        workspace.set_aside(self.spark, f"{self.path}/_load={load}", f"{self.path}/_abandoned")
        landed.groupBy(F.date_format(parsing.utc_day(F.col("landed_at")), "yyyy-MM").alias("month")).agg(
            F.count("*").alias("rows"), F.hll_sketch_agg("Count_point_id", SITE_SKETCH_LOG_SIZE).alias("sites"),
            F.kll_sketch_agg_bigint(F.col("Cars_and_taxis").cast("bigint"), QUANTILE_SKETCH_SIZE).alias("cars"),
        ).write.parquet(f"{self.path}/_load={load}")

    def summaries(self) -> DataFrame:
        return self.spark.read.schema(SUMMARY).parquet(self.path)

    def profile(self, first: str, last: str) -> DataFrame:
        """One row over the months from ``first`` to ``last`` (yyyy-MM), both included."""
        span = self.summaries().where(F.col("month").between(first, last)).agg(
            F.sum("rows").alias("rows"), F.hll_union_agg("sites").alias("sites"), F.kll_merge_agg_bigint("cars").alias("cars"))
        return span.select(*profile_columns(F.coalesce("rows", F.lit(0)), F.col("sites"), F.col("cars")))

    def every_span(self) -> DataFrame:
        """A row for every first and last month.

        Spans of one first month grow month by month, each merging one more summary into the last.
        """
        months = self.summaries().groupBy("month").agg(
            F.sum("rows").alias("rows"), F.hll_union_agg("sites").alias("sites"), F.kll_merge_agg_bigint("cars").alias("cars"))
        # One row per month of the whole table, so this window is short.
        so_far = F.collect_list("month").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
        starts = months.withColumn("starts", so_far).withColumn("first_month", F.explode("starts"))
        span = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
        merged = starts.select("first_month", F.col("month").alias("last_month"), F.sum("rows").over(span).alias("rows"),
                               F.hll_union_agg("sites").over(span).alias("sites"), F.kll_merge_agg_bigint("cars").over(span).alias("cars"))
        return merged.select("first_month", "last_month", *profile_columns(F.col("rows"), F.col("sites"), F.col("cars")))


def traffic_profile_by_span(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, counting sites, median and 95th percentile of cars over every span of landing months."""
    profiles = MonthProfiles(spark, workspace.new_run_dir(spark, "month-profiles"))
    profiles.add(tables_dir.read(spark, tables, "traffic_counts"), 0)
    return profiles.every_span()

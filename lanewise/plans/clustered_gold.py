"""Gold traffic stored so that looking up a counting site or a year reads few data files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import schemas, tables_dir, workspace
from lanewise.functions import cleaning, traffic
from lanewise.operators import clustering
from lanewise.plans import medallion

LOOKED_UP = ["Count_point_id", "Year"]
FEWEST_FILES = 64
ROWS_PER_FILE = 2_000_000


def store_clustered(gold: DataFrame, path: str) -> None:
    """Write gold traffic under ``path``, laid out by site and year; its rows are unchanged."""
    clustering.clustered(gold, *LOOKED_UP, file_count(gold)).write.parquet(path)


def file_count(rows: DataFrame) -> int:
    return max(FEWEST_FILES, math.ceil(rows.count() / ROWS_PER_FILE))


def clustered_gold_from_landed(landed: DataFrame) -> DataFrame:
    """Gold traffic of one load in its layout: landed rows are shuffled once, for dropping repeats and for the layout.

    Sites and years are filled before it, since lookups see them so; ``_missing`` still tells such rows from those
    that hold a 0.  The rest is filled and counted after it, row by row, which leaves rows where they are.
    """
    clock = workspace.utc_now()
    missing = F.array(*[F.col(c).isNull() for c in LOOKED_UP])
    rows = cleaning.fill_null_numbers(landed.select(*schemas.TRAFFIC_COLUMNS, missing.alias("_missing")), LOOKED_UP)
    laid_out = clustering.clustered(rows, *LOOKED_UP, file_count(rows), distinct=True).drop("_missing")
    bronze = traffic.stamp(laid_out, "Extract_Time", clock)
    return medallion.gold_traffic_rows(medallion.filled_counted_stamped(bronze, clock), clock)


def clustered_gold_layout(spark: SparkSession, tables: str) -> DataFrame:
    """What a lookup of each site and each year reads of gold traffic in its clustered layout."""
    path = workspace.new_run_dir(spark, "clustered-gold")
    clustered_gold_from_landed(tables_dir.read(spark, tables, "traffic_counts")).write.parquet(path)
    return clustering.lookup_costs(spark, path, LOOKED_UP)

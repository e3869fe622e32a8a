"""Levels of counting sites from current records: suspect counts, and yearly series without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise import workspace
from lanewise.operators import joins
from lanewise.plans import current_records as cr

SITE = "Count_point_id"
FEWEST_ROWS = 10
SPREADS = 8

# Records further from their site's median than eight times its median deviation.
SUSPECT_COUNTS_SQL = f"""
WITH current AS (SELECT * FROM ({cr.CURRENT_RECORDS_SQL}) WHERE Count_point_id <> 0),
usual AS (SELECT *, median(Motor_Vehicles_Count) OVER (PARTITION BY Count_point_id) AS usual,
                 count(*) OVER (PARTITION BY Count_point_id) AS n FROM current),
spread AS (SELECT *, median(abs(Motor_Vehicles_Count - usual)) OVER (PARTITION BY Count_point_id) AS spread FROM usual)
SELECT Record_ID, Count_point_id, Motor_Vehicles_Count AS motor_vehicles, CAST(usual AS DOUBLE) AS usual, CAST(spread AS DOUBLE) AS spread
FROM spread WHERE n >= {FEWEST_ROWS} AND abs(Motor_Vehicles_Count - usual) > {SPREADS} * spread
"""

# The counted level of a site and year, or the last one before it times its region's growth since.
SITE_YEAR_ESTIMATES_SQL = f"""
WITH current AS (SELECT * FROM ({cr.CURRENT_RECORDS_SQL}) WHERE Count_point_id <> 0 AND Year <> 0),
levels AS (SELECT Count_point_id, Year, avg(Motor_Vehicles_Count) AS level FROM current GROUP BY ALL),
wanted AS (SELECT s.Count_point_id, y.Year FROM (SELECT Count_point_id, min(Year) AS first FROM levels GROUP BY 1) s
           JOIN (SELECT DISTINCT Year FROM levels) y ON y.Year >= s.first),
last_count AS (SELECT w.*, l.Year AS counted_year, l.level FROM wanted w ASOF JOIN levels l
               ON w.Count_point_id = l.Count_point_id AND w.Year >= l.Year),
growth AS ({cr.MATCHED_SITE_GROWTH_SQL}), sites AS ({cr.COUNT_POINT_DIRECTORY_SQL})
SELECT c.Count_point_id, c.Year, c.level * coalesce(product(g.ratio), 1) AS level, c.Year = c.counted_year AS counted
FROM last_count c LEFT JOIN sites s ON s.Count_point_id = c.Count_point_id
LEFT JOIN growth g ON g.Region_id = s.Region_id AND g.Year > c.counted_year AND g.Year <= c.Year
GROUP BY c.Count_point_id, c.Year, c.level, c.counted_year
"""


def suspect_counts(spark: SparkSession, tables_folder: str) -> DataFrame:
    records = cr.landed_records(spark, tables_folder, [SITE, "Motor_Vehicles_Count"])
    return suspect_counts_of(workspace.stored(records, "site-records"))


def suspect_counts_of(current: DataFrame) -> DataFrame:
    """Records whose count is further from their site's median than eight times its median deviation.

    Medians are exact and taken from how often each count occurs, so a site with many
    records is no hot key.  Sites with fewer than ten records are left out.
    """
    records = current.where(F.col(SITE) != 0).select("Record_ID", SITE, F.col("Motor_Vehicles_Count").alias("motor_vehicles"))
    counts = records.groupBy(SITE, "motor_vehicles").agg(F.count("*").alias("n"))
    usual = counts.groupBy(SITE).agg(F.percentile("motor_vehicles", 0.5, F.col("n")).alias("usual"), F.sum("n").alias("records"))
    away = F.abs(F.col("motor_vehicles") - F.col("usual"))
    sites = (counts.join(usual.where(F.col("records") >= FEWEST_ROWS), SITE)
             .groupBy(F.col(SITE).alias("_site"), "usual").agg(F.percentile(away, 0.5, F.col("n")).alias("spread")))
    return joins.salted_join(records, sites, SITE, "_site").where(away > SPREADS * F.col("spread")).select(
        "Record_ID", SITE, "motor_vehicles", "usual", "spread")


def site_year_estimates(spark: SparkSession, tables_folder: str) -> DataFrame:
    # A missing region counts as region 0 in a record, but not as a value that tells the site's region.
    records = workspace.stored(cr.landed_records(
        spark, tables_folder, [SITE, "Year", "Region_id", "Motor_Vehicles_Count"], {"given_region": "Region_id"}), "site-records")
    given = records.select(SITE, F.col("given_region").alias("Region_id"))
    return site_year_estimates_of(records, cr.count_point_directory_of(given, ["Region_id"]))


def site_year_estimates_of(current: DataFrame, sites: DataFrame) -> DataFrame:
    """A level for every site and year from the site's first count on.

    It is the mean count where there are records of that year, else the last one before, carried
    on with the growth of the site's region.  ``counted`` tells which.  Everything after the first
    aggregate has a row per site and year at most; a region's growth is one short list.
    """
    known = current.where((F.col(SITE) != 0) & (F.col("Year") != 0))
    years = F.lit([r["Year"] for r in known.select("Year").distinct().collect()] or [0])
    levels = known.groupBy(SITE, "Year").agg(F.avg("Motor_Vehicles_Count").alias("level"))
    counted = levels.select("*", F.lead("Year").over(Window.partitionBy(SITE).orderBy("Year")).alias("next"))
    # Each counted year stands for the years up to the next one.
    stretch = counted.select(SITE, F.col("Year").alias("since"), "level", F.explode(F.filter(
        years, lambda y: (y >= F.col("Year")) & (F.col("next").isNull() | (y < F.col("next"))))).alias("Year"))
    growth = cr.matched_site_growth_of(current).groupBy("Region_id").agg(F.collect_list(F.struct("Year", "ratio")).alias("growth"))
    regions = sites.select(SITE, "Region_id").join(growth, "Region_id").select(SITE, "growth")
    since = F.filter("growth", lambda g: (g["Year"] > F.col("since")) & (g["Year"] <= F.col("Year")))
    factor = F.aggregate(since, F.lit(1.0), lambda product, g: product * F.coalesce(g["ratio"], F.lit(1.0)))
    return stretch.join(regions, SITE, "left").select(
        SITE, "Year", (F.col("level") * F.coalesce(factor, F.lit(1.0))).alias("level"), (F.col("Year") == F.col("since")).alias("counted"))

"""Traffic records paired with the roads of their category, kept up to date as either lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise import schemas
from lanewise.operators import joins
from lanewise.streaming.delta_join import DeltaJoin

# Every traffic row paired with every road of its road category.
TRAFFIC_ROAD_PAIRS_SQL = """
SELECT t.Record_ID, t.source_file, t.Road_Category_ID, t.Region_id, r.Road_ID, r.Region_ID AS Road_Region_ID
FROM traffic_counts t JOIN road_links r ON t.Road_Category_ID = r.Road_Category_Id
"""

TRAFFIC_SIDE = ["Record_ID", "source_file", "Road_Category_ID", "Region_id"]
ROAD_SIDE = ["Road_ID", "Road_Category_Id", "Region_ID"]


def pairs_of(traffic: DataFrame, roads: DataFrame) -> DataFrame:
    """Each traffic row with every road of its category.  Few categories exist, so the join is salted."""
    few = roads.select("Road_ID", F.col("Road_Category_Id").alias("_category"), F.col("Region_ID").alias("Road_Region_ID"))
    return joins.salted_join(traffic, few, "Road_Category_ID", "_category").select(*TRAFFIC_SIDE, "Road_ID", "Road_Region_ID")


def maintained_pairs(spark: SparkSession, path: str) -> DeltaJoin:
    """The pairs kept under ``path``; traffic is their left side, roads their right one."""
    types = {**dict(schemas.TRAFFIC_FIELDS), **dict(schemas.ROAD_FIELDS), "source_file": T.StringType()}
    traffic, roads = (T.StructType([T.StructField(c, types[c]) for c in side]) for side in (TRAFFIC_SIDE, ROAD_SIDE))
    return DeltaJoin(spark, path, traffic, roads, pairs_of)

"""Silver traffic in which a record's copies count once, even if they land months apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise import schemas
from lanewise.functions import cleaning, traffic
from lanewise.operators.distinct_table import DistinctTable
from lanewise.plans.traffic_reports import filled_traffic_select

# Distinct landed records with their first landing time, NULLs filled, and their vehicle counts.
SILVER_ONCE_SQL = f"""
WITH once AS (SELECT {', '.join(schemas.TRAFFIC_COLUMNS)}, min(landed_at) AS landed_at FROM traffic_counts
              GROUP BY {', '.join(schemas.TRAFFIC_COLUMNS)}),
filled AS (SELECT {filled_traffic_select()}, landed_at FROM once)
SELECT {', '.join(schemas.TRAFFIC_COLUMNS)}, EV_Car + EV_Bike AS Electric_Vehicles_Count,
       EV_Car + EV_Bike + Two_wheeled_motor_vehicles + Cars_and_taxis + Buses_and_coaches + LGV_Type + HGV_Type
         AS Motor_Vehicles_Count, landed_at
FROM filled
"""


def filled_and_counted(rows: DataFrame) -> DataFrame:
    """NULLs filled, electric and motor vehicles counted; rows that become equal by this all stay."""
    filled = cleaning.fill_null_strings(rows, schemas.TRAFFIC_COLUMNS)
    filled = cleaning.fill_null_numbers(filled, schemas.TRAFFIC_COLUMNS)
    return traffic.with_motor_vehicle_count(traffic.with_electric_vehicle_count(filled))


def silver_table(spark: SparkSession, path: str) -> DistinctTable:
    """The silver table under ``path``, which takes landed traffic rows by ``load``."""
    return DistinctTable(spark, path, schemas.TRAFFIC_COLUMNS, "landed_at", finish=filled_and_counted)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return silver_table(spark, path).read().select(
        *schemas.TRAFFIC_COLUMNS, "Electric_Vehicles_Count", "Motor_Vehicles_Count", "landed_at")

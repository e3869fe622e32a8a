"""Declared schemas of the landed datasets and their CSV header spellings."""

from __future__ import annotations

from pyspark.sql import types as T

# Traffic count records: (column, type) in file order.  Counts are INT,
# record and site ids are BIGINT, coordinates and lengths DOUBLE.
TRAFFIC_FIELDS: list[tuple[str, T.DataType]] = [
    ("Record_ID", T.LongType()),
    ("Count_point_id", T.LongType()),
    ("Direction_of_travel", T.StringType()),
    ("Year", T.IntegerType()),
    ("Count_date", T.StringType()),
    ("hour", T.IntegerType()),
    ("Region_id", T.IntegerType()),
    ("Region_name", T.StringType()),
    ("Local_authority_name", T.StringType()),
    ("Road_name", T.StringType()),
    ("Road_Category_ID", T.IntegerType()),
    ("Start_junction_road_name", T.StringType()),
    ("End_junction_road_name", T.StringType()),
    ("Latitude", T.DoubleType()),
    ("Longitude", T.DoubleType()),
    ("Link_length_km", T.DoubleType()),
    ("Pedal_cycles", T.IntegerType()),
    ("Two_wheeled_motor_vehicles", T.IntegerType()),
    ("Cars_and_taxis", T.IntegerType()),
    ("Buses_and_coaches", T.IntegerType()),
    ("LGV_Type", T.IntegerType()),
    ("HGV_Type", T.IntegerType()),
    ("EV_Car", T.IntegerType()),
    ("EV_Bike", T.IntegerType()),
]

# Region road totals per road category, in file order.
ROAD_FIELDS: list[tuple[str, T.DataType]] = [
    ("Road_ID", T.LongType()),
    ("Road_Category_Id", T.IntegerType()),
    ("Road_Category", T.StringType()),
    ("Region_ID", T.IntegerType()),
    ("Region_Name", T.StringType()),
    ("Total_Link_Length_Km", T.DoubleType()),
    ("Total_Link_Length_Miles", T.DoubleType()),
    ("All_Motor_Vehicles", T.DoubleType()),
]

# Population feed as the declared-schema stream reads it.
POPULATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("Country", T.StringType()),
    ("Citizens", T.IntegerType()),
]

# Employment lines, the base table of the row-change jobs.
EMPLOYMENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("Education_Level", T.StringType()),
    ("Line_Number", T.LongType()),
    ("Employed", T.IntegerType()),
    ("Unemployed", T.IntegerType()),
    ("Industry", T.StringType()),
    ("Gender", T.StringType()),
    ("Date_Inserted", T.StringType()),
    ("dense_rank", T.IntegerType()),
]

# Spaced CSV headers of the traffic files, in declared order.
TRAFFIC_HEADERS = [
    "Record ID", "Count point id", "Direction of travel", "Year", "Count date", "hour",
    "Region id", "Region name", "Local authority name", "Road name", "Road Category ID",
    "Start junction road name", "End junction road name", "Latitude", "Longitude",
    "Link length km", "Pedal cycles", "Two wheeled motor vehicles", "Cars and taxis",
    "Buses and coaches", "LGV Type", "HGV Type", "EV Car", "EV Bike",
]

# Spaced CSV headers of the roads files, in declared order.
ROAD_HEADERS = [
    "Road ID", "Road category id", "Road category", "Region id", "Region name",
    "Total link length km", "Total link length miles", "All motor vehicles",
]

# Longest string a bounded VARCHAR(255) column of the bronze tables accepts.
BRONZE_STRING_LIMIT = 255


def struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def names(fields: list[tuple[str, T.DataType]]) -> list[str]:
    return [n for n, _ in fields]


def header_to_column(header: str) -> str:
    """Spaced CSV header to column name: spaces become underscores."""
    return header.replace(" ", "_")


TRAFFIC_SCHEMA = struct(TRAFFIC_FIELDS)
ROAD_SCHEMA = struct(ROAD_FIELDS)
POPULATION_SCHEMA = struct(POPULATION_FIELDS)
EMPLOYMENT_SCHEMA = struct(EMPLOYMENT_FIELDS)
TRAFFIC_COLUMNS = names(TRAFFIC_FIELDS)
ROAD_COLUMNS = names(ROAD_FIELDS)
EMPLOYMENT_COLUMNS = names(EMPLOYMENT_FIELDS)

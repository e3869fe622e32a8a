"""Derived traffic measures and audit stamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_electric_vehicle_count(df: DataFrame) -> DataFrame:
    """Electric_Vehicles_Count = EV_Car + EV_Bike."""
    return df.withColumn("Electric_Vehicles_Count", F.col("EV_Car") + F.col("EV_Bike"))


def with_motor_vehicle_count(df: DataFrame) -> DataFrame:
    """All motor vehicles: electric, two-wheeled, cars, buses, LGV and HGV; pedal cycles excluded."""
    total = (F.col("Electric_Vehicles_Count") + F.col("Two_wheeled_motor_vehicles")
             + F.col("Cars_and_taxis") + F.col("Buses_and_coaches")
             + F.col("LGV_Type") + F.col("HGV_Type"))
    return df.withColumn("Motor_Vehicles_Count", total)


def with_vehicle_intensity(df: DataFrame) -> DataFrame:
    """Vehicle_Intensity = motor vehicles per km of link; NULL where the length is 0."""
    return df.withColumn(
        "Vehicle_Intensity",
        F.try_divide(F.col("Motor_Vehicles_Count").cast("double"), F.col("Link_length_km")),
    )


def stamp(df: DataFrame, column: str, clock: _dt.datetime | None = None) -> DataFrame:
    """Add an audit timestamp: ``clock`` for the whole run, else the micro-batch time."""
    value = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return df.withColumn(column, value)

"""The layered traffic pipeline on small landing folders the tests write.

All rows here (sites, towns, road names, counts) are made up for the tests.
"""

import datetime as _dt
import os

import pytest

from lanewise import schemas
from lanewise.streaming import state

HEADER = ",".join(schemas.TRAFFIC_HEADERS)
CLOCK1 = _dt.datetime(2024, 2, 1, tzinfo=_dt.timezone.utc)
CLOCK2 = _dt.datetime(2024, 3, 1, tzinfo=_dt.timezone.utc)


def line(record, site=10, length="1.5", ev_car="2", ev_bike="3", region="North", junction="J1", **over):
    values = {
        "Record ID": str(record), "Count point id": str(site), "Direction of travel": "N", "Year": "2020",
        "Count date": "2020-05-01", "hour": "8", "Region id": "1", "Region name": region,
        "Local authority name": "Town", "Road name": "A1", "Road Category ID": "1",
        "Start junction road name": junction, "End junction road name": "J2", "Latitude": "51.5",
        "Longitude": "-0.1", "Link length km": length, "Pedal cycles": "4",
        "Two wheeled motor vehicles": "1", "Cars and taxis": "10", "Buses and coaches": "1",
        "LGV Type": "2", "HGV Type": "3", "EV Car": ev_car, "EV Bike": ev_bike,
    }
    values.update(over)
    return ",".join(values[h] for h in schemas.TRAFFIC_HEADERS)


def land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + "\n".join(lines) + "\n")


def test_state_rows_are_counted_only_if_asked(spark):
    spark.conf.unset(state.ROW_COUNTS)
    state.prefer_rocksdb(spark)
    assert spark.conf.get(state.ROW_COUNTS) == "false"
    spark.conf.set(state.ROW_COUNTS, "true")
    state.prefer_rocksdb(spark)
    assert spark.conf.get(state.ROW_COUNTS) == "true"
    spark.conf.unset(state.ROW_COUNTS)

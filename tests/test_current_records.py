"""Current records and the reports on them, on the given tables and on small rows."""

import datetime as dt

import pytest

from lanewise import schemas, workspace
from lanewise.plans import current_records as C
from tests.conftest import assert_same_rows, data_dir

CASES = [(C.count_point_directory, C.COUNT_POINT_DIRECTORY_SQL), (C.matched_site_growth, C.MATCHED_SITE_GROWTH_SQL)]
LANDED = schemas.struct(schemas.TRAFFIC_FIELDS).add("landed_at", "timestamp").add("source_file", "string")


def deliveries(spark, rows):
    """Landed rows from dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in LANDED.names) for r in rows], LANDED)


def day(n):
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, scale, report, sql):
    tables = data_dir(scale)
    assert_same_rows(report(spark, tables), sql, tables, ["traffic_counts"])


def test_later_delivery_wins_in_any_order_of_reading(spark):
    root = workspace.new_run_dir(spark, "current-test")
    table = f"{root}/current"
    old = {"Record_ID": 1, "Cars_and_taxis": 5, "Road_name": "A1", "landed_at": day(1), "source_file": "a"}
    new = {"Record_ID": 1, "Cars_and_taxis": None, "Road_name": "A2", "landed_at": day(2), "source_file": "a"}
    same_time = [{"Record_ID": 2, "Cars_and_taxis": n, "landed_at": day(1), "source_file": f} for n, f in ((1, "b"), (2, "c"))]

    def read():
        stream = spark.readStream.schema(LANDED).parquet(f"{root}/landing")
        C.refresh_current_records(spark, stream, table, f"{root}/checkpoint")
        found = C.read_current_records(spark, table)
        return {r["Record_ID"]: (r["Cars_and_taxis"], r["Motor_Vehicles_Count"], r["Road_name"]) for r in found.collect()}

    for rows in ([new, same_time[1]], [old, same_time[0]]):
        deliveries(spark, rows).write.mode("append").parquet(f"{root}/landing")
        assert read() == {1: (0, 0, "A2"), 2: (2, 2, "Unknown")}
    before = C.read_current_records(spark, table).inputFiles()
    read()
    assert C.read_current_records(spark, table).inputFiles() == before


def test_forecast_beats_the_mean_and_ignores_counts_of_the_latest_year(spark):
    current = C.current_rows(C.landed_deliveries(spark, data_dir("sf0.01")))
    found = {r[0]: (r[1], r[2]) for r in C.volume_forecast_of(current).collect()}
    years = [(r[0], r[1], r[2]) for r in current.select("Record_ID", "Year", "Motor_Vehicles_Count").where("Year > 0").collect()]
    latest = max(y for _, y, _ in years)
    assert set(found) == {i for i, y, _ in years if y == latest}
    known = [n for _, y, n in years if y < latest]
    mean = sum(known) / len(known)
    assert sum((n - e) ** 2 for n, e in found.values()) <= 2 / 3 * sum((n - mean) ** 2 for n, _ in found.values())
    changed = current.selectExpr("* EXCEPT (Motor_Vehicles_Count)", f"IF(Year = {latest}, 7, Motor_Vehicles_Count) AS Motor_Vehicles_Count")
    again = {r[0]: r[2] for r in C.volume_forecast_of(changed).collect()}
    assert again == pytest.approx({i: e for i, (_, e) in found.items()})


def test_forecast_of_unknown_sites_and_without_earlier_years(spark):
    rows = [{"Record_ID": i, "Year": y, "Count_point_id": s, "Cars_and_taxis": n, "landed_at": day(1), "source_file": "a"}
            for i, (y, s, n) in enumerate([(2020, 1, 10), (2020, 1, 20), (2021, 1, 0), (2021, 9, 0)])]
    found = {r[0]: r[2] for r in C.volume_forecast_of(C.current_rows(deliveries(spark, rows))).collect()}
    assert found == {2: pytest.approx(15.0), 3: pytest.approx(15.0)}
    assert C.volume_forecast_of(C.current_rows(deliveries(spark, rows[:2]))).count() == 0
    assert C.volume_forecast_of(C.current_rows(deliveries(spark, []))).count() == 0

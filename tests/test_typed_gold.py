"""Text rows against declared types: what fits, what is quarantined and why."""

from lanewise import workspace
from lanewise.plans import header_ingest, typed_gold


def raw_rows(spark, rows):
    columns = header_ingest.TRAFFIC_DL_COLUMNS
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} STRING" for c in columns))


def test_rows_that_do_not_fit_are_quarantined(spark):
    # Values made up for the test: some are not numbers, out of range or too long.
    fits = [{"Record_ID": " 7 ", "Year": "+2020", "Latitude": "NaN", "Link_length_km": "5e-1", "Cars_and_taxis": "3"}] * 2 + [{}]
    misfits = [{"Record_ID": "8", "Year": "n/a", "Latitude": "north"}] * 2 + [{"Record_ID": "9", "hour": "3000000000"},
                                                                              {"Record_ID": "10", "Road_name": "x" * 256}]
    root = workspace.new_run_dir(spark, "typed-test")
    typed_gold.load_typed_gold(spark, raw_rows(spark, fits + misfits), f"{root}/gold", f"{root}/quarantine")
    gold = spark.read.parquet(f"{root}/gold")
    assert gold.columns == typed_gold.GOLD_COLUMNS
    picked = gold.select("Record_ID", "Year", "Latitude", "Motor_Vehicles_Count", "Vehicle_Intensity").collect()
    assert sorted(tuple(r) for r in picked) == [(0, 0, 0.0, 0, None), (7, 2020, 0.0, 3, 6.0)]
    aside = spark.read.parquet(f"{root}/quarantine")
    assert aside.columns == [*header_ingest.TRAFFIC_DL_COLUMNS, "misfits"]
    assert sorted((r["Record_ID"], r["Year"], r["misfits"]) for r in aside.select("Record_ID", "Year", "misfits").collect()
                  if r["Year"]) == [("8", "n/a", ["Year", "Latitude"])] * 2
    assert {r["Record_ID"]: r["misfits"] for r in aside.collect() if not r["Year"]} == {"9": ["hour"], "10": ["Road_name"]}

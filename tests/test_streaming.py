"""Running totals published per trigger survive a restart and count every row once."""

import time

import pytest

from lanewise import workspace
from lanewise.operators import tables
from lanewise.streaming import aggregates, sinks

POP = "Country string, Citizens int"


def test_country_totals_over_two_runs(spark, tmp_path):
    landing = str(tmp_path / "landing")
    ns = workspace.new_name("totals")
    tables.create_namespace(spark, ns, str(tmp_path / "ns"))
    first = [("A", 1), ("A", 1), (" a", 2), (None, 3), ("B", None)]
    second = [("A", 5), ("B", None), ("C", 2)]
    table = f"{ns}.totals"

    def run():
        stream = spark.readStream.schema(POP).parquet(landing)
        sinks.run_to_end(aggregates.publish_each_trigger(
            aggregates.country_totals(stream), table, str(tmp_path / "results"), str(tmp_path / "cp")))

    spark.createDataFrame(first, POP).write.mode("append").parquet(landing)
    run()
    assert dict(aggregates.read_table(spark, table).collect()) == {"A": 2, " a": 2, None: 3, "B": None}
    spark.createDataFrame(second, POP).write.mode("append").parquet(landing)
    run()
    run()
    assert dict(aggregates.read_table(spark, table).collect()) == {"A": 7, " a": 2, None: 3, "B": None, "C": 2}


def test_region_distinct_records(spark, tmp_path):
    rows = [(1, 10, 5), (1, 10, 5), (1, 11, None), (None, 12, 1), (2, 13, 2)]
    schema = "Region_id int, Record_ID bigint, Cars_and_taxis int"
    landing = str(tmp_path / "landing")
    spark.createDataFrame(rows, schema).write.parquet(landing)
    stream = spark.readStream.schema(schema).parquet(landing)
    q = (aggregates.region_distinct_records(stream).writeStream.outputMode("complete").format("memory")
         .queryName("records_test").option("checkpointLocation", str(tmp_path / "cp"))
         .trigger(availableNow=True).start())
    sinks.run_to_end(q)
    assert dict(spark.table("records_test").collect()) == {1: 2, None: 1, 2: 1}


def test_interval_run_that_takes_too_long_raises(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("id long").parquet(str(tmp_path / "in"))

    def slow(batch, epoch):
        time.sleep(4)

    query = sinks.replace_each_trigger(stream, slow, str(tmp_path / "progress"), sinks.ONCE_EVERY, "1 hour", "append")
    with pytest.raises(TimeoutError):
        sinks.drain(query, timeout_s=1)

"""Finding the data files that hold given keys, and changing a table through that index."""

from pyspark.sql import functions as F

from lanewise import workspace
from lanewise.operators import history
from lanewise.operators.file_index import FileIndex
from lanewise.plans import employment_jobs
from tests.conftest import data_dir


def files_read(df) -> int:
    """Data files that the scans of ``df`` read, by Spark's own count."""
    df.collect()
    total, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        if "AdaptiveSparkPlan" in plan.getClass().getSimpleName():
            plans.append(plan.executedPlan())
            continue
        if "QueryStage" in plan.getClass().getSimpleName():
            plans.append(plan.plan())
            continue
        if plan.getClass().getSimpleName() == "FileSourceScanExec":
            total += plan.metrics().apply("numFiles").value()
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
    return total


def test_no_file_with_a_key_is_missed_and_few_others_are_named(spark):
    data = workspace.new_run_dir(spark, "keyed-files")
    # Scattered keys, so that ranges tell files apart no more than by chance; some are missing.
    keys = spark.range(0, 20_000, 1, 20).select(F.when(F.col("id") % 50 != 0, F.xxhash64("id")).alias("k"))
    keys.write.parquet(data)
    index = FileIndex(spark, data, workspace.new_run_dir(spark, "index"), "k")
    assert index.refresh("bigint") == 20
    assert index.refresh("bigint") == 0
    stored = [(r["k"], r["f"]) for r in spark.read.parquet(data).select("k", F.col("_metadata.file_name").alias("f")).collect()]
    named = 0
    for k, file in [kf for kf in stored if kf[0] is not None][::1500]:
        found = index.files_with(spark.createDataFrame([(k,)], "k BIGINT"))
        assert file in found
        named += len(found)
    assert named <= 28  # 14 keys, each in one file
    assert index.files_with(spark.createDataFrame([(None,), (5,)], "k BIGINT")) == []
    every = index.files_with(spark.read.parquet(data))
    assert set(every) == {f for _, f in stored}


def test_a_change_of_one_key_reads_only_its_file(spark):
    key_type = "string"
    rows = spark.range(1000).select(F.col("id").cast(key_type).alias("k"), F.lit("old").alias("v"))
    plain, indexed = [history.VersionedTable.create(spark, workspace.new_run_dir(spark, "indexed"), rows.repartitionByRange(16, "k"))
                      for _ in range(2)]
    indexed.index_keys("k")
    one = spark.createDataFrame([("421", "new")], "k STRING, v STRING").select(F.col("k").cast(key_type), "v")
    assert files_read(plain._rows()) == 16
    assert files_read(indexed._rows(files=indexed.files_with(one, "k"))) == 1
    steps = [lambda t: t.update_from(one, "k"),
             lambda t: t.update_from(one.withColumn("v", F.lit("newer")), "k"),  # now held by a file of version 1
             lambda t: t.merge_from(one.union(one.select(F.lit("5000").cast(key_type), "v")), "k"),
             lambda t: t.merge_small_files(),
             lambda t: t.delete_keys(one, "k"),
             lambda t: t.delete_keys(one, "k"),
             lambda t: t.compact(),
             lambda t: t.delete_keys(rows.where("k IN ('7', '5000')"), "k")]
    for step in steps:
        step(plain), step(indexed)
        assert sorted(indexed.current().collect()) == sorted(plain.current().collect())
    assert indexed.current().count() == 999


def test_files_to_read_for_a_change_of_each_line(spark):
    reads = employment_jobs.line_change_reads(spark, data_dir()).collect()
    named = spark.read.parquet(f"{data_dir()}/employment_changes.parquet").where("op <> 'insert' AND Line_Number IS NOT NULL")
    assert len(reads) == named.select("Line_Number").distinct().count()
    assert {r["files"] for r in reads} == {employment_jobs.ORDERED_FILES}
    present = {r[0] for r in spark.read.parquet(f"{data_dir()}/employment.parquet").select("Line_Number").collect()}
    assert all(r["files_read"] >= 1 for r in reads if r["Line_Number"] in present)
    assert sum(r["files_read"] for r in reads) <= 1.1 * len(reads)

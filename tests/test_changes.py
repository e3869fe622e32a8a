"""Row changes and schema rules on small tables the tests build."""

import pytest
from pyspark.sql import functions as F

from lanewise import workspace
from lanewise.operators import changes, tables

EMP = ("Education_Level string, Line_Number bigint, Employed int, Unemployed int, Industry string, "
       "Gender string, Date_Inserted string, dense_rank int")
D = "2023-07-12"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_insert_update_delete_sequence(spark):
    empty = spark.createDataFrame([], EMP)
    batch = spark.createDataFrame([
        ("PhD", 31, 12, 3, "Fishing", None, D, 7), ("None", 32, 0, 8, "Mining", "Female", D, 2),
        ("PhD", 33, 40, 1, None, "Male", D, 2), ("Diploma", 34, 77, 5, "Fishing", "Male", D, None),
    ], EMP)
    t = changes.insert_rows(empty, batch)
    t = changes.update_where(t, F.col("Education_Level") == "PhD", {"Industry": F.lit("Finance")})
    t = changes.delete_where(t, F.col("dense_rank") == 2)
    assert [(r["Line_Number"], r["Industry"]) for r in t.orderBy("Line_Number").collect()] == [
        (31, "Finance"), (34, "Fishing")]


def test_null_predicates_leave_rows_untouched(spark):
    df = spark.createDataFrame([(None, 1, 1, 1, "IT", "M", D, None)], EMP)
    assert _rows(changes.update_where(df, F.col("Education_Level") == "PhD", {"Industry": F.lit("X")})) == _rows(df)
    assert _rows(changes.delete_where(df, F.col("dense_rank") == 2)) == _rows(df)


def test_update_sees_old_row_for_every_assignment(spark):
    df = spark.createDataFrame([("PhD", 1, 1, 2, "IT", "M", D, 1)], EMP)
    out = changes.update_where(df, F.col("Employed") == 1,
                               {"Employed": F.col("Unemployed"), "Unemployed": F.col("Employed")})
    assert [(r["Employed"], r["Unemployed"]) for r in out.collect()] == [(2, 1)]


def test_merge_upsert(spark):
    def row(line, employed, industry="Fishing", unemployed=4):
        return ("Diploma", line, employed, unemployed, industry, "Female", D, 6)

    target = [row(8, 20), row(9, 21), row(9, 22), row(12, 23, "Mining"), row(None, 24)]
    source = [
        row(8, 30, None),                 # NULL replaces a value
        row(9, 31),                       # both target rows of the line change
        row(15, 32), row(15, 32),         # an exact repeat counts once
        row(None, 33),                    # NULL never matches: inserted
    ]
    got = changes.merge_upsert(spark.createDataFrame(target, EMP), spark.createDataFrame(source, EMP), "Line_Number")
    assert _rows(got) == sorted([row(8, 30, None), row(9, 31), row(9, 31), row(12, 23, "Mining"), row(None, 24),
                                 row(15, 32), row(None, 33)], key=repr)


def test_merge_refuses_conflicting_source_rows(spark):
    target = spark.createDataFrame([("A", 1, 1, 1, "X", "M", D, 1)], EMP)
    source = spark.createDataFrame([("A", 1, 2, 1, "X", "M", D, 1), ("A", 1, 3, 1, "X", "M", D, 1)], EMP)
    with pytest.raises(changes.ConflictingSourceRows):
        changes.merge_upsert(target, source, "Line_Number")


@pytest.fixture()
def table(spark):
    ns = workspace.new_name("rules")
    tables.create_namespace(spark, ns, workspace.new_run_dir(spark, "rules"))
    name = f"{ns}.employment"
    tables.save_table(spark.createDataFrame([("A", 1, 10, 1, "IT", "M", D, 1)], EMP), name)
    return name


def test_schema_rules_in_order(spark, table):
    base = spark.table(table).collect()
    wider = spark.table(table).withColumn("Max_Salary_USD", F.lit(9).cast("int"))
    with pytest.raises(tables.SchemaMismatch):
        tables.append_rows(spark, table, wider)
    assert spark.table(table).collect() == base
    narrower = spark.table(table).select(spark.table(table).columns[:6])
    out = tables.append_rows(spark, table, narrower)
    assert out.count() == 2 and out.filter("Date_Inserted IS NULL AND dense_rank IS NULL").count() == 1
    text = spark.table(table).select([F.col(c).cast("string").alias(c) for c in spark.table(table).columns])
    with pytest.raises(tables.SchemaMismatch):
        tables.append_rows(spark, table, text)
    merged = tables.append_rows(spark, table, wider, merge_schema=True)
    assert merged.columns[-1] == "Max_Salary_USD" and len(merged.columns) == 9
    assert merged.filter("Max_Salary_USD IS NULL").count() == 2
    with pytest.raises(tables.SchemaMismatch):
        tables.overwrite_with_schema(spark, table, text)
    replaced = tables.overwrite_with_schema(spark, table, text, overwrite_schema=True)
    assert {f.dataType.simpleString() for f in replaced.schema.fields} == {"string"}
    assert replaced.count() == 2


def test_self_overwrite_and_filtered_rewrite(spark, table):
    tables.append_rows(spark, table, spark.createDataFrame([("High School", 2, 1, 1, "IT", "M", D, 1)], EMP))
    out = tables.overwrite_table(spark, table, spark.table(table).filter("education_level = 'High School'"))
    assert [r["Line_Number"] for r in out.collect()] == [2]
    path = workspace.new_run_dir(spark, "ds")
    spark.createDataFrame([("High School", 1, 1, 1, "IT", "M", D, 1), ("PhD", 2, 1, 1, "IT", "M", D, 1)],
                          EMP).write.parquet(path)
    kept = tables.rewrite_filtered(spark, path, "Education_Level = 'High School'")
    assert [r["Line_Number"] for r in kept.collect()] == [1]
    with pytest.raises(Exception):
        tables.write_parquet(kept, path)


def test_an_existing_folder_is_refused_before_any_row_is_computed(spark):
    path = workspace.new_run_dir(spark, "taken")
    tables.write_parquet(spark.range(3), path)
    rows = spark.range(4).select(F.raise_error(F.lit("computed")).cast("int").alias("a")).repartition("a")
    with pytest.raises(FileExistsError, match="already exists"):
        tables.write_parquet(rows, path)
    assert spark.read.parquet(path).count() == 3

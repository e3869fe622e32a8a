"""Header-bound ingest and schema drift on small landed files the tests write.

The file contents (countries, citizens, roads) are made up for the tests.
"""

import datetime as _dt
import json
import os

from pyspark.sql import functions as F

from lanewise.plans import header_ingest
from lanewise.plans.header_ingest import DriftOptions
from lanewise.sources import landed
from tests.conftest import plan_of

UTC = _dt.timezone.utc


def write_files(root, files):
    """files: list of (name, text); returns a landing-times DataFrame builder input."""
    for name, text in files:
        folder = os.path.join(root, name.replace("/", "_"))
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
            f.write(text)


def lines_of(spark, root, stream):
    lines = landed.landed_lines(spark, root, stream=stream)
    name = F.regexp_extract("file_path", r"/([^/]+)/part\.csv$", 1)
    return lines.withColumn("file_path", name)


def times(spark, stamps):
    return spark.createDataFrame([(n.replace("/", "_"), t) for n, t in stamps], "file_path string, landed_at timestamp")


def test_line_numbers_survive_file_splits(spark, tmp_path):
    text = "".join(f"line {i:05d}\n" for i in range(1, 3001))
    write_files(str(tmp_path), [("big", text), ("small", "h\nx\n")])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = lines_of(spark, str(tmp_path), stream=False)
        got = {(r["file_path"], r["line_no"]): r["value"] for r in landed.number_lines(lines).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got[("big", 1)] == "line 00001" and got[("big", 3000)] == "line 03000"
    assert all(got[("big", i)] == f"line {i:05d}" for i in range(1, 3001))
    assert got[("small", 2)] == "x" and len(got) == 3002


def test_fields_bind_by_each_files_header(spark, tmp_path):
    cols = ["Road_ID", "Region_name", "All_motor_vehicles"]
    root = str(tmp_path / "landing")
    write_files(root, [
        ("one", 'Road ID,Region name,All motor vehicles\n1,"North, upper",10\n1,"North, upper",10\n'),
        ("two", 'All motor vehicles,Road ID,Region name\n20,2,"say ""hi"""\n,3,\n'),
    ])
    out = tmp_path / "out"
    header_ingest.ingest_by_header(lines_of(spark, root, True), str(out), str(tmp_path / "cp"), cols)
    header_ingest.ingest_by_header(lines_of(spark, root, True), str(out), str(tmp_path / "cp"), cols)
    rows = sorted(tuple(r) for r in header_ingest.read_output(spark, str(out)).select(cols).collect())
    assert rows == [("1", "North, upper", "10"), ("1", "North, upper", "10"), ("2", 'say "hi"', "20"),
                    ("3", None, None)]


def test_files_without_a_known_landing_time_are_loaded(spark, tmp_path):
    root = str(tmp_path / "landing")
    write_files(root, [("known", "Road ID\n1\n"), ("un{known} [1]+50%", "\nRoad ID\n2\n\n3\n"), ("empty", "")])
    known = times(spark, [("known", _dt.datetime(2024, 1, 1, tzinfo=UTC))])
    rows = header_ingest.bind_batch(lines_of(spark, root, False), ["Road_ID"], known)
    assert sorted(r[0] for r in rows.collect()) == ["1", "2", "3"]


def test_header_binding_shuffles_no_lines(spark, tmp_path):
    root = str(tmp_path / "landing")
    write_files(root, [("one", "a,b\n1,2\n"), ("two", "b,a\n2,1\n")])
    bound = header_ingest.bind_batch(lines_of(spark, root, False), ["a", "b"])
    assert [tuple(r) for r in bound.collect()] == [("1", "2")] * 2
    plan = plan_of(bound)
    assert "Exchange" not in plan and "Join" not in plan


def test_hints_match_without_regard_to_case(spark, tmp_path):
    root = str(tmp_path / "landing")
    write_files(root, [("one", "Country,CITIZENS\nA,3000000000\nB,many\n")])
    rows, _, columns, _ = header_ingest.drift_batch(lines_of(spark, root, False), [], DriftOptions(hints=HINT))
    assert columns == ["Country", "CITIZENS"]
    assert sorted((tuple(r) for r in rows.collect())) == [("A", 3000000000, None), ("B", None, '{"CITIZENS":"many"}')]


DRIFT_FILES = [("f1", "Country,Citizens\nA,10\n"), ("f2", "Citizens,Country,Capital\n20,B,X\nmany,C,Y\n")]
DRIFT_TIMES = [("f1", _dt.datetime(2024, 1, 1, tzinfo=UTC)), ("f2", _dt.datetime(2024, 2, 1, tzinfo=UTC))]


def _drift(spark, tmp_path, options):
    root = str(tmp_path / "landing")
    write_files(root, DRIFT_FILES[:1])
    kw = dict(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "cp"),
              schema_log=str(tmp_path / "schemas"), options=options, landing_times=times(spark, DRIFT_TIMES))
    header_ingest.ingest_drifting(lines_of(spark, root, True), **kw)
    write_files(root, DRIFT_FILES[1:])
    error = None
    try:
        header_ingest.ingest_drifting(lines_of(spark, root, True), **kw)
    except header_ingest.NewColumnsError as err:
        error = err
    schema = header_ingest.output_schema(spark, str(tmp_path / "schemas"), options)
    rows = header_ingest.read_output(spark, str(tmp_path / "out"), schema).select(schema.fieldNames())
    return sorted((tuple(r) for r in rows.collect()), key=repr), error, tmp_path / "schemas"


HINT = {"Citizens": "bigint"}


def test_drift_add_new_columns(spark, tmp_path):
    rows, error, log = _drift(spark, tmp_path, DriftOptions(hints=HINT))
    assert error is None
    assert rows == sorted([("A", 10, None, None), ("B", 20, "X", None),
                           ("C", None, "Y", json.dumps({"Citizens": "many"}, separators=(",", ":")))], key=repr)
    versions = header_ingest.SchemaLog(spark, str(log)).versions()
    assert [(v["version"], v["columns"], v["first_file"]) for v in versions] == [
        (0, ["Country", "Citizens"], "f1"), (1, ["Country", "Citizens", "Capital"], "f2")]


def test_drift_rescue(spark, tmp_path):
    rows, error, _ = _drift(spark, tmp_path, DriftOptions(mode=header_ingest.RESCUE, hints=HINT))
    assert error is None
    assert rows == sorted([("A", 10, None), ("B", 20, '{"Capital":"X"}'),
                           ("C", None, '{"Capital":"Y","Citizens":"many"}')], key=repr)


def test_drift_fail(spark, tmp_path):
    rows, error, _ = _drift(spark, tmp_path, DriftOptions(mode=header_ingest.FAIL_ON_NEW_COLUMNS, hints=HINT))
    assert error is not None and "Capital" in str(error)
    assert rows == [("A", 10, None)]


def test_drift_none(spark, tmp_path):
    rows, error, _ = _drift(spark, tmp_path, DriftOptions(mode=header_ingest.NONE, hints=HINT, rescue=False))
    assert error is None
    assert rows == sorted([("A", 10), ("B", 20), ("C", None)], key=repr)


def test_infer_types(spark):
    df = spark.createDataFrame([("1", "3000000000", "1.5", "x", None), ("-2", "4", "2", "7", "")],
                               "a string, b string, c string, d string, e string")
    got = {r["column_name"]: (r["position"], r["inferred_type"])
           for r in header_ingest.infer_types(df, df.columns).collect()}
    assert got == {"a": (1, "INT"), "b": (2, "BIGINT"), "c": (3, "DOUBLE"), "d": (4, "STRING"),
                   "e": (5, "STRING")}


def test_batch_csv_readers(spark, tmp_path):
    from pyspark.sql import types as T

    from lanewise.sources import files
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_text('id,name,size\n1,"x, y",2.5\n2,b,NaN\nn/a,c\n4,d,1.0,extra\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("size", T.DoubleType())])
    typed = sorted((tuple(r) for r in files.scan_csv_typed(spark, str(folder), schema).collect()), key=repr)
    assert typed[0] == (1, "x, y", 2.5)
    assert typed[1][0] == 2 and typed[1][2] != typed[1][2]          # NaN stays NaN
    assert (4, "d", 1.0) in typed and (None, "c", None) in typed    # extra field dropped, bad id NULL
    strings = files.scan_csv_strings(spark, str(folder))
    assert strings.columns == ["id", "name", "size"]
    assert {f.dataType.simpleString() for f in strings.schema.fields} == {"string"}


def test_folders_are_listed_in_few_tasks_unless_the_session_chose_a_number(spark, tmp_path):
    session = spark.newSession()
    (tmp_path / "a.csv").write_text("x\n1\n")
    landed.landed_lines(session, str(tmp_path))
    assert int(session.conf.get(landed.LISTING_TASKS)) == landed.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    session.conf.set(landed.LISTING_TASKS, "7")
    landed.landed_lines(session, str(tmp_path))
    assert session.conf.get(landed.LISTING_TASKS) == "7"

"""Jobs over the employment table: reads, SQL, row changes, schema rules and history.

Every job reads the employment rows (and, where it applies, the change
batches) from a folder of Parquet tables, keeps its own tables under a fresh
folder of the shared root, and returns the table it leaves behind.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise import schemas, tables_dir, workspace
from lanewise.operators import changes, history, running_totals
from lanewise.operators import tables as tbl
from lanewise.streaming import change_feed

KEY = "Line_Number"
ORDERED_FILES = 16
SALARY = "Max_Salary_USD"
BASE_COMMIT = _dt.datetime(2024, 1, 31, tzinfo=_dt.timezone.utc)
# The change batch from which rows carry Max_Salary_USD.
SALARY_FROM_BATCH = 6


def employment(spark: SparkSession, tables: str) -> DataFrame:
    return tables_dir.read(spark, tables, "employment").select(schemas.EMPLOYMENT_COLUMNS)


def change_batch(spark: SparkSession, tables: str, batch_no: int, with_salary: bool | None = None) -> DataFrame:
    """Rows of one change batch with exact repeats counted once."""
    if with_salary is None:
        with_salary = batch_no >= SALARY_FROM_BATCH
    cols = schemas.EMPLOYMENT_COLUMNS + ([SALARY] if with_salary else [])
    return (tables_dir.read(spark, tables, "employment_changes")
            .filter(F.col("batch_no") == batch_no).select(cols).dropDuplicates())


def _work_table(spark: SparkSession, label: str, df: DataFrame) -> str:
    """Save rows as a fresh catalog table under the shared root; returns its name."""
    ns = workspace.new_name("work")
    tbl.create_namespace(spark, ns, workspace.new_run_dir(spark, label))
    name = f"{ns}.employment"
    tbl.save_table(df, name)
    return name


# --- reads and SQL ---------------------------------------------------------------------------

INDUSTRY_COUNTS_SQL = """
SELECT Industry, CAST(count(*) AS BIGINT) AS lines, CAST(sum(Employed) AS BIGINT) AS employed
FROM employment GROUP BY Industry
"""

NETWORKING_LINES_SQL = """
SELECT Education_Level, Line_Number, Industry FROM employment WHERE Industry = 'Networking'
"""

SCAN_EMPLOYMENT_SQL = "SELECT * FROM employment"

_COLS = ", ".join(schemas.EMPLOYMENT_COLUMNS)

HIGH_SCHOOL_ROWS_SQL = "SELECT * FROM employment WHERE Education_Level = 'High School'"

UPDATE_WHERE_SQL = """
SELECT Education_Level, Line_Number, Employed, Unemployed,
       CASE WHEN Education_Level = 'PhD' THEN 'Finance' ELSE Industry END AS Industry,
       Gender, Date_Inserted, dense_rank
FROM employment
"""

DELETE_WHERE_SQL = "SELECT * FROM employment WHERE NOT coalesce(dense_rank = 2, false)"

INSERT_ROWS_SQL = f"""
SELECT * FROM employment
UNION ALL
SELECT DISTINCT {_COLS} FROM employment_changes WHERE batch_no = 1
"""

MERGE_UPSERT_SQL = f"""
WITH src AS (SELECT DISTINCT {_COLS} FROM employment_changes WHERE batch_no = 5),
keyed AS (SELECT * FROM src WHERE Line_Number IS NOT NULL)
SELECT t.* FROM employment t
WHERE t.Line_Number IS NULL OR t.Line_Number NOT IN (SELECT Line_Number FROM keyed)
UNION ALL
SELECT k.* FROM employment t JOIN keyed k ON t.Line_Number = k.Line_Number
UNION ALL
SELECT s.* FROM src s
WHERE s.Line_Number IS NULL
   OR s.Line_Number NOT IN (SELECT Line_Number FROM employment WHERE Line_Number IS NOT NULL)
"""

REJECTED_APPEND_SQL = "SELECT *, true AS rejected FROM employment"

APPEND_PAD_MISSING_SQL = f"""
SELECT * FROM employment
UNION ALL
SELECT Education_Level, Line_Number, Employed, Unemployed, Industry, Gender,
       CAST(NULL AS VARCHAR) AS Date_Inserted, CAST(NULL AS INTEGER) AS dense_rank
FROM (SELECT DISTINCT {_COLS} FROM employment_changes WHERE batch_no = 1)
"""

APPEND_MERGE_SCHEMA_SQL = f"""
SELECT *, CAST(NULL AS INTEGER) AS Max_Salary_USD FROM employment
UNION ALL
SELECT DISTINCT {_COLS}, Max_Salary_USD FROM employment_changes WHERE batch_no = 6
"""

OVERWRITE_SCHEMA_SQL = f"""
SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in schemas.EMPLOYMENT_COLUMNS)}
FROM (SELECT DISTINCT {_COLS} FROM employment_changes WHERE batch_no = 1)
"""

LOAD_TYPED_EMPLOYMENT_SQL = """
SELECT Education_Level, Line_Number, Employed, Unemployed, Industry, Gender,
       CAST(Date_Inserted AS DATE) AS Date_Inserted, dense_rank
FROM employment
WHERE coalesce(length(Education_Level), 0) <= 50
  AND coalesce(length(Industry), 0) <= 50
  AND coalesce(length(Gender), 0) <= 10
  AND (Date_Inserted IS NULL
       OR (regexp_full_match(Date_Inserted, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(Date_Inserted, '%Y-%m-%d') IS NOT NULL))
"""

ADOPT_PARQUET_SQL = """
SELECT Education_Level, Line_Number AS LNo, Employed, Unemployed, Industry, Gender, Date_Inserted, dense_rank
FROM employment
"""


def scan_parquet_employment(spark: SparkSession, tables: str) -> DataFrame:
    """The employment dataset as stored."""
    return tables_dir.read(spark, tables, "employment")


def networking_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of the Networking industry, three columns."""
    return (employment(spark, tables).filter(F.col("Industry") == "Networking")
            .select("Education_Level", "Line_Number", "Industry"))


def industry_counts_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and employed people per industry, in SQL over a session view."""
    view = tbl.temp_view(employment(spark, tables), workspace.new_name("employment"))
    return spark.sql(INDUSTRY_COUNTS_SQL.replace("FROM employment", f"FROM {view}"))


def create_table_as_select(spark: SparkSession, tables: str) -> DataFrame:
    """A table created and filled by SELECT * over a session view."""
    view = tbl.temp_view(employment(spark, tables), workspace.new_name("employment"))
    ns = workspace.new_name("work")
    tbl.create_namespace(spark, ns, workspace.new_run_dir(spark, "ctas"))
    return tbl.create_table_as(spark, f"{ns}.employment_copy", f"SELECT * FROM {view}")


def save_employment_table(spark: SparkSession, tables: str) -> DataFrame:
    """Save as a named table; a second save under the name fails and changes nothing."""
    name = _work_table(spark, "saved", employment(spark, tables))
    try:
        tbl.save_table(employment(spark, tables), name)
    except Exception as err:  # the name exists: refused as intended
        if "already exists" not in str(err).lower() and "TABLE_OR_VIEW_ALREADY_EXISTS" not in str(err):
            raise
    else:
        raise RuntimeError("saving over an existing table was not refused")
    return spark.table(name)


HIGH_SCHOOL = "education_level = 'High School'"


def overwrite_table_from_itself(spark: SparkSession, tables: str) -> DataFrame:
    """Overwrite the table with its own High School rows, staged."""
    name = _work_table(spark, "self-overwrite", employment(spark, tables))
    return tbl.overwrite_table(spark, name, spark.table(name).filter(HIGH_SCHOOL))


def rewrite_filtered(spark: SparkSession, tables: str) -> DataFrame:
    """Replace a Parquet copy of employment by its own High School rows, staged."""
    path = workspace.new_run_dir(spark, "employment-parquet")
    employment(spark, tables).write.parquet(path)
    return tbl.rewrite_filtered(spark, path, HIGH_SCHOOL)


# --- row changes -------------------------------------------------------------------------------

def update_where(spark: SparkSession, tables: str) -> DataFrame:
    """Industry becomes Finance where Education_Level is exactly PhD."""
    name = _work_table(spark, "update", employment(spark, tables))
    t = spark.table(name)
    new = changes.update_where(t, F.col("Education_Level") == "PhD", {"Industry": F.lit("Finance")})
    return tbl.overwrite_table(spark, name, new)


def delete_where(spark: SparkSession, tables: str) -> DataFrame:
    """Lines with dense_rank 2 removed; NULL ranks stay."""
    name = _work_table(spark, "delete", employment(spark, tables))
    return tbl.overwrite_table(spark, name, changes.delete_where(spark.table(name), F.col("dense_rank") == 2))


def insert_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Batch 1 appended by position with casts to the table's types."""
    name = _work_table(spark, "insert", employment(spark, tables))
    batch = change_batch(spark, tables, 1, with_salary=False)
    target = spark.table(name)
    changes.cast_to(batch, target.schema).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def merge_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Batch 5 upserted on Line_Number: matches updated in every column, the rest inserted."""
    name = _work_table(spark, "merge", employment(spark, tables))
    merged = changes.merge_upsert(spark.table(name), change_batch(spark, tables, 5, with_salary=False), KEY)
    return tbl.overwrite_table(spark, name, merged)


# --- schema rules on append ----------------------------------------------------------------------

def _rejected(spark: SparkSession, name: str, attempt) -> DataFrame:
    try:
        attempt()
    except tbl.SchemaMismatch:
        return spark.table(name).withColumn("rejected", F.lit(True))
    raise RuntimeError("the append was expected to be refused")


def append_reject_extra(spark: SparkSession, tables: str) -> DataFrame:
    """Batch 6 carries Max_Salary_USD, which the table lacks: refused, table unchanged."""
    name = _work_table(spark, "reject-extra", employment(spark, tables))
    batch = change_batch(spark, tables, 6, with_salary=True)
    return _rejected(spark, name, lambda: tbl.append_rows(spark, name, batch))


def append_reject_types(spark: SparkSession, tables: str) -> DataFrame:
    """Batch 1 as all-string columns conflicts with the table's types: refused."""
    name = _work_table(spark, "reject-types", employment(spark, tables))
    batch = change_batch(spark, tables, 1, with_salary=False)
    text = batch.select([F.col(c).cast("string").alias(c) for c in batch.columns])
    return _rejected(spark, name, lambda: tbl.append_rows(spark, name, text))


def append_pad_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Batch 1's first six columns appended by name; the other two read NULL."""
    name = _work_table(spark, "pad-missing", employment(spark, tables))
    batch = change_batch(spark, tables, 1, with_salary=False).select(schemas.EMPLOYMENT_COLUMNS[:6])
    return tbl.append_rows(spark, name, batch)


def append_merge_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Batch 6 appended with schema merging: Max_Salary_USD becomes the ninth column."""
    name = _work_table(spark, "merge-schema", employment(spark, tables))
    batch = change_batch(spark, tables, 6, with_salary=True)
    return tbl.append_rows(spark, name, batch, merge_schema=True)


def overwrite_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Batch 1 as text replaces rows and schema, but only when explicitly allowed."""
    name = _work_table(spark, "overwrite-schema", employment(spark, tables))
    batch = change_batch(spark, tables, 1, with_salary=False)
    text = batch.select([F.col(c).cast("string").alias(c) for c in batch.columns])
    try:
        tbl.overwrite_with_schema(spark, name, text)
    except tbl.SchemaMismatch:
        pass
    else:
        raise RuntimeError("a schema-changing overwrite was not refused")
    return tbl.overwrite_with_schema(spark, name, text, overwrite_schema=True)


# --- typed load -------------------------------------------------------------------------------

TYPED_EMPLOYMENT = [
    ("Education_Level", T.StringType()), ("Line_Number", T.LongType()), ("Employed", T.IntegerType()),
    ("Unemployed", T.IntegerType()), ("Industry", T.StringType()), ("Gender", T.StringType()),
    ("Date_Inserted", T.DateType()), ("dense_rank", T.IntegerType()),
]
STRING_LIMITS = {"Education_Level": 50, "Industry": 50, "Gender": 10}


def fit_reason(df: DataFrame):
    """Why a row does not fit the typed table, or NULL when it fits."""
    day = F.when(F.col("Date_Inserted").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.to_date(F.try_to_timestamp(F.col("Date_Inserted"), F.lit("yyyy-MM-dd"))))
    checks = [F.when(F.length(c) > n, F.lit(f"{c} longer than {n} characters"))
              for c, n in STRING_LIMITS.items()]
    checks.append(F.when(F.col("Date_Inserted").isNotNull() & day.isNull(),
                         F.lit("Date_Inserted is not a yyyy-mm-dd date")))
    return F.concat_ws("; ", *checks), day


def load_typed_employment(spark: SparkSession, tables: str) -> DataFrame:
    """Create the typed table, load the rows that fit, quarantine the rest with a reason."""
    ns = workspace.new_name("typed")
    tbl.create_namespace(spark, ns, workspace.new_run_dir(spark, "typed"))
    target, quarantine = f"{ns}.employment", f"{ns}.employment_quarantine"
    tbl.create_typed_table(spark, target, TYPED_EMPLOYMENT, varchar=STRING_LIMITS, if_not_exists=False)
    reason, day = fit_reason(employment(spark, tables))
    checked = employment(spark, tables).withColumns({"_reason": reason, "_day": day})
    checked = checked.withColumn("_reason", F.when(F.col("_reason") != "", F.col("_reason")))
    fits = checked.filter(F.col("_reason").isNull()).withColumn("Date_Inserted", F.col("_day"))
    fits.select([F.col(n).cast(t).alias(n) for n, t in TYPED_EMPLOYMENT]).write.insertInto(target)
    (checked.filter(F.col("_reason").isNotNull())
     .select(*schemas.EMPLOYMENT_COLUMNS, F.col("_reason").alias("reason"))
     .write.format("parquet").saveAsTable(quarantine))
    spark.catalog.refreshTable(target)
    return spark.table(target).select([F.col(n).cast("string" if n in STRING_LIMITS else t).alias(n)
                                       for n, t in TYPED_EMPLOYMENT])


# --- history -----------------------------------------------------------------------------------

def batches(spark: SparkSession, tables: str) -> list[tuple[int, str, _dt.datetime]]:
    """(batch_no, op, committed_at) of every change batch, in order (a few rows)."""
    rows = (tables_dir.read(spark, tables, "employment_changes")
            .groupBy("batch_no").agg(F.first("op").alias("op"), F.min("committed_at").alias("committed_at"))
            .orderBy("batch_no").collect())
    return [(r["batch_no"], r["op"], history.collected_instant(r["committed_at"])) for r in rows]


def apply_batch(table: history.VersionedTable, batch: DataFrame, op: str, committed_at) -> int:
    """Apply one change batch as the table's next version."""
    if op == "insert":
        return table.insert(batch, committed_at)
    if op == "delete":
        return table.delete_keys(batch, KEY, committed_at)
    if op == "update":
        return table.update_from(batch, KEY, committed_at)
    if op == "merge":
        return table.merge_from(batch, KEY, committed_at)
    raise ValueError(f"unknown change operation {op!r}")


def build_history(spark: SparkSession, tables: str, until: int | None = None, audit: list | None = None,
                  after: Callable[[history.VersionedTable, int], None] = lambda table, version: None) -> history.VersionedTable:
    """Version 0 from employment, then one version per change batch in order; ``after`` is called with each one made.

    A batch with two different rows for one key stops the job before its
    version: the versions committed so far stay readable, and the error is
    kept on the table (``stopped``) for jobs that need every batch applied.
    """
    table = history.VersionedTable.create(spark, workspace.new_run_dir(spark, "employment-history"),
                                          employment(spark, tables), committed_at=BASE_COMMIT)
    after(table, 0)
    for batch_no, op, committed_at in batches(spark, tables):
        if until is not None and batch_no > until:
            break
        rows = change_batch(spark, tables, batch_no)
        if op == "delete":
            rows = rows.select(KEY)
        if audit is not None:
            raw = (tables_dir.read(spark, tables, "employment_changes").filter(F.col("batch_no") == batch_no)
                   .select(schemas.EMPLOYMENT_COLUMNS + [SALARY]))
            latest = table.latest_version()
            counts = history.batch_audit(table.live_row_versions(latest, raw, KEY), raw, KEY, op)
            audit.append({"batch_no": batch_no, "op": op, **counts})
            if counts["conflicting_keys"] and op in ("update", "merge"):
                continue  # reported, not applied; later batches are audited against what was applied
        try:
            version = apply_batch(table, rows, op, committed_at)
        except changes.ConflictingSourceRows as err:
            table.stopped = err
            break
        after(table, version)
    return table


def all_batches_applied(table: history.VersionedTable) -> history.VersionedTable:
    """The table, if no change batch stopped the job; else the error that stopped it."""
    if table.stopped is not None:
        raise table.stopped
    return table


def employment_current(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the latest version after all change batches."""
    return all_batches_applied(build_history(spark, tables)).current()


def as_of_version(spark: SparkSession, tables: str, version: int = 7) -> DataFrame:
    return build_history(spark, tables, until=version).as_of(version)


def as_of_timestamp(spark: SparkSession, tables: str, instant: str = "2024-03-15") -> DataFrame:
    """Rows as they were at ``instant``; later change batches are not applied."""
    due = [no for no, _, at in batches(spark, tables) if at <= history.as_utc(instant)]
    return build_history(spark, tables, until=max(due, default=0)).as_of_timestamp(instant)


def table_history(spark: SparkSession, tables: str) -> DataFrame:
    return build_history(spark, tables).history()


def version_changes(spark: SparkSession, tables: str, version: int = 9) -> DataFrame:
    return build_history(spark, tables, until=version).changes(version)


def restore_version(spark: SparkSession, tables: str, version: int = 1) -> DataFrame:
    table = all_batches_applied(build_history(spark, tables))
    table.restore(version)
    return table.current()


def retention_preview(spark: SparkSession, tables: str, hours: float = 168.0,
                      now: str = "2024-04-20T00:00:00+00:00") -> DataFrame:
    return build_history(spark, tables).retention_preview(KEY, hours, now)


def retention_purge(spark: SparkSession, tables: str, hours: float = 0.0,
                    now: str = "2024-05-01T00:00:00+00:00", guard: bool = False) -> DataFrame:
    table = all_batches_applied(build_history(spark, tables))
    result = table.purge(hours, now, guard=guard)
    current_rows = table.current().count()
    schema = "purged BIGINT, oldest_readable_version INT, current_rows BIGINT"
    return spark.createDataFrame([(result["purged"], result["oldest_readable_version"], current_rows)], schema)


def compact_table(spark: SparkSession, tables: str) -> DataFrame:
    table = all_batches_applied(build_history(spark, tables))
    table.compact()
    return table.current()


def compaction_after_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Small files merged after every change batch: rows, files since the first load, and rows copied, per version."""
    report = []

    def merge(table: history.VersionedTable, version: int) -> None:
        if version:
            copied = table.merge_small_files()
            report.append((version, table.as_of(version).count(), table.files_since(1), copied))

    build_history(spark, tables, after=merge)
    return spark.createDataFrame(report, "version INT, row_count BIGINT, files INT, rows_rewritten BIGINT")


def employment_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Every added and removed row, as received by a reader that stops and starts while versions are made."""
    root = workspace.new_run_dir(spark, "change-feed")

    def follow(table: history.VersionedTable, version: int) -> None:
        if version % 4 == 0:
            change_feed.follow(spark, table.path, f"{root}/received", f"{root}/checkpoint")

    table = build_history(spark, tables, after=follow)
    for _ in range(2):  # the versions left, then nothing new
        change_feed.follow(spark, table.path, f"{root}/received", f"{root}/checkpoint")
    columns = T.StructType.fromDDL(f"{employment(spark, tables).schema.toDDL()}, {SALARY} INT")
    return change_feed.received(spark, f"{root}/received", columns)


def workforce_totals_by_version(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, employed and unemployed people, and the least and greatest Employed, per industry after every version."""
    root = workspace.new_run_dir(spark, "workforce-totals")

    def update(table: history.VersionedTable, version: int) -> None:
        before = spark.read.parquet(f"{root}/version={version - 1}") if version else None
        running_totals.updated_totals(before, table.changes(version), table.as_of(version), "Industry",
                                      ["Employed", "Unemployed"], "Employed").write.parquet(f"{root}/version={version}")

    build_history(spark, tables, after=update)
    return spark.read.parquet(root).select(
        "version", F.col("group").alias("Industry"), "lines", F.when(F.col("n_Employed") > 0, F.col("sum_Employed")).alias("employed"),
        F.when(F.col("n_Unemployed") > 0, F.col("sum_Unemployed")).alias("unemployed"),
        F.col("least").alias("smallest"), F.col("greatest").alias("largest"))


def file_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Files holding the current rows before and after the changes, a purge and a compaction: stage, file, rows, bytes.

    Each stage is stored as it is taken, since a purge replaces files.
    """
    table = all_batches_applied(build_history(spark, tables))
    profile = workspace.new_run_dir(spark, "file-profile")

    def take(stage: str, version: int | None = None) -> None:
        files = table.file_profile(version).withColumn("stage", F.lit(stage))
        files.select("stage", "file_path", "rows", "file_bytes").write.mode("append").parquet(profile)

    take("before changes", 0)
    take("after changes")
    table.purge(retain_hours=0.0, guard=False)
    take("after purge")
    table.compact()
    take("after compaction")
    return spark.read.parquet(profile)


def history_version_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and bytes of every version committed, to plan retention and compaction."""
    return build_history(spark, tables).version_sizes()


def line_change_reads(spark: SparkSession, tables: str) -> DataFrame:
    """For each line that an update, delete or merge names: how many of the table's data files a change of it would read.

    The table is written in the order of its keys, as a table with many small changes should be.
    Lines that it does not hold need no file, or rarely one.
    """
    ordered = employment(spark, tables).repartitionByRange(ORDERED_FILES, KEY)
    table = history.VersionedTable.create(spark, workspace.new_run_dir(spark, "ordered-employment"), ordered, BASE_COMMIT)
    table.index_keys(KEY)
    lines = tables_dir.read(spark, tables, "employment_changes").where("op <> 'insert'").select(KEY).dropna().distinct()
    reads = table.key_index(KEY).candidates(lines).groupBy(KEY).agg(F.count("*").alias("files_read"))
    return lines.join(reads, KEY, "left").select(
        KEY, F.lit(table.files_since(0)).alias("files"), F.coalesce("files_read", F.lit(0)).cast("int").alias("files_read"))


def change_batch_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per change batch: repeats, NULL keys, unknown or present keys and conflicting keys.

    Each batch is audited against the version before it; an update or merge
    batch with conflicting keys cannot be applied, so it is reported and
    skipped, and the batches after it are audited against what was applied.
    """
    audit: list[dict] = []
    build_history(spark, tables, audit=audit)
    schema = ("batch_no INT, op STRING, rows BIGINT, distinct_rows BIGINT, null_keys BIGINT, "
              "unknown_keys BIGINT, present_keys BIGINT, conflicting_keys BIGINT")
    cols = ["batch_no", "op", "rows", "distinct_rows", "null_keys", "unknown_keys", "present_keys",
            "conflicting_keys"]
    return spark.createDataFrame([tuple(a[c] for c in cols) for a in audit], schema)


def adopt_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Write employment (Line_Number renamed LNo) as plain Parquet, then adopt it as version 0."""
    folder = workspace.new_run_dir(spark, "plain-parquet")
    employment(spark, tables).withColumnRenamed(KEY, "LNo").write.parquet(folder)
    table = history.VersionedTable.create(spark, f"{folder}-history", spark.read.parquet(folder),
                                          operation="convert")
    if [e["version"] for e in table.entries()] != [0]:
        raise RuntimeError("adopting a dataset must record exactly version 0")
    return table.as_of(0)

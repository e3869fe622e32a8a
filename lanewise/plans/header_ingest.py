"""Incremental ingest of landed CSV files bound by their own headers, with schema drift.

A checkpointed stream of landed lines hands each micro-batch (the lines of
the files that arrived since the last run) to ``foreachBatch``.  The batch's
files are grouped by header, read under that header's layout, and written to
the batch's own ``batch_id=N`` folder, so a retried batch replaces its own
output instead of doubling it.  Files are never re-read: the stream's
checkpoint records which files each batch took.

Schema drift (files whose headers add, drop, reorder or re-case columns) is
decided on the distinct headers only, in the order their first file landed.
The schema's versions are kept as JSON lines next to the output and are read
back at the start of every batch, so they survive restarts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timezone
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise import schemas, workspace
from lanewise.functions import parsing
from lanewise.sources import landed
from lanewise.streaming import sinks

ADD_NEW_COLUMNS = "addNewColumns"
RESCUE = "rescue"
FAIL_ON_NEW_COLUMNS = "failOnNewColumns"
NONE = "none"
RESCUED = "_rescued_data"
SCHEMA_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("first_file", T.StringType()),
])


class NewColumnsError(RuntimeError):
    """A file brought columns outside the schema while new columns are refused."""


def _batch_dir(output: str, epoch: int) -> str:
    return f"{output}/batch_id={epoch}"


def _write_batch_output(rows: DataFrame, output: str, epoch: int) -> None:
    """Write one micro-batch's rows to its own folder; a retried batch replaces its earlier attempt."""
    target = _batch_dir(output, epoch)
    workspace.set_aside(rows.sparkSession, target, f"{output}/_abandoned")
    rows.write.parquet(target)


def read_output(spark: SparkSession, output: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows an ingest wrote, under ``schema`` when given (missing columns read NULL)."""
    reader = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])) \
        if schema is not None else spark.read
    return reader.parquet(output).drop("batch_id")


# --- fixed layouts: traffic and roads ------------------------------------------------------

TRAFFIC_DL_COLUMNS = [schemas.header_to_column(h) for h in schemas.TRAFFIC_HEADERS]
ROADS_DL_COLUMNS = [schemas.header_to_column(h) for h in schemas.ROAD_HEADERS]
#: UTC month in which the file that holds a row landed, kept beside the columns of a raw table.
LANDING_MONTH = "landing_month"


def no_rows(spark: SparkSession, columns: list[str]) -> DataFrame:
    return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns]))


def bind_batch(lines: DataFrame, columns: list[str], landing_times: DataFrame | None = None,
               landing_month: bool = False) -> DataFrame:
    """Bind one batch of landed lines to ``columns`` (all STRING) by each file's header; ``landing_month`` adds that column."""
    parts = [no_rows(lines.sparkSession, columns + [LANDING_MONTH] * landing_month)]
    for header, files in landed.by_header(landed.landed_files(lines, landing_times)).items():
        names = [schemas.header_to_column(f) for f in landed.header_fields(header)]
        bound = [(landed.field(names.index(c)) if c in names else F.lit(None).cast("string")).alias(c) for c in columns]
        if not landing_month:
            parts.append(landed.read_fields(lines.sparkSession, files).select(bound))
            continue
        # Files come in landing order, so those of a month stand together.
        for month, group in groupby(files, lambda f: f.landed_at.astimezone(timezone.utc).strftime("%Y-%m")):
            parts.append(landed.read_fields(lines.sparkSession, list(group)).select(*bound, F.lit(month).alias(LANDING_MONTH)))
    return landed.union_all(parts)


def ingest_by_header(lines: DataFrame, output: str, checkpoint: str, columns: list[str],
                     landing_times: DataFrame | None = None) -> None:
    """Incrementally load landed files into ``output``, fields bound by header, all STRING.

    ``landing_times`` (file_path, landed_at) overrides the files' modification
    times as their landing times, where those are known separately.
    """
    def write_batch(batch: DataFrame, epoch: int) -> None:
        _write_batch_output(bind_batch(batch, columns, landing_times, landing_month=True), output, epoch)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    sinks.run_to_end(writer.trigger(availableNow=True).start())


# --- drifting population files ---------------------------------------------------------------

@dataclass
class DriftOptions:
    mode: str = ADD_NEW_COLUMNS
    hints: dict[str, str] = field(default_factory=dict)   # column -> Spark type of a typed column
    rescue: bool = True                                    # keep a _rescued_data column

    def hint(self, column: str) -> str | None:
        """The type hinted for a column; names match without regard to case."""
        return {name.lower(): hint for name, hint in self.hints.items()}.get(column.lower())


class SchemaLog:
    """Numbered column lists of a source, kept as JSON lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def versions(self) -> list[dict]:
        if not workspace.path_exists(self.spark, self.path):
            return []
        rows = self.spark.read.schema(SCHEMA_LOG_SCHEMA).json(self.path).collect()
        return sorted((r.asDict() for r in rows), key=lambda r: r["version"])

    def record(self, entries: list[dict]) -> None:
        if entries:
            rows = [(e["version"], e["columns"], e["first_file"]) for e in entries]
            self.spark.createDataFrame(rows, SCHEMA_LOG_SCHEMA).coalesce(1).write.mode("append").json(self.path)


def evolve(known: list[str], headers_in_order: list[tuple[str, object, str]], mode: str):
    """Walk the distinct headers in landing order; return (new versions, columns, cutoff, new names).

    ``known`` is the current column list (empty before the first file).  The
    first file's header makes version 0.  In add mode a header with unseen
    names (compared without case) makes the next version; in fail mode it is
    the cutoff: it and later files are not loaded.
    """
    columns = list(known)
    versions, cutoff, refused = [], None, []
    for header, landed_at, first_file in headers_in_order:
        fields = landed.header_fields(header)
        if not columns:
            columns = _first_spellings(fields)
            versions.append({"version": 0, "columns": list(columns), "first_file": first_file})
            continue
        seen = {c.lower() for c in columns}
        new = [f for f in _first_spellings(fields) if f.lower() not in seen]
        if not new:
            continue
        if mode == ADD_NEW_COLUMNS:
            columns = columns + new
            versions.append({"version": None, "columns": list(columns), "first_file": first_file})
        elif mode == FAIL_ON_NEW_COLUMNS:
            cutoff, refused = (landed_at, first_file), new
            break
    return versions, columns, cutoff, refused


def _first_spellings(fields: list[str]) -> list[str]:
    out, seen = [], set()
    for f in fields:
        if f.lower() not in seen:
            seen.add(f.lower())
            out.append(f)
    return out


def _typed(raw, type_name: str | None):
    if type_name is None:
        return raw
    if type_name in ("int", "bigint", "smallint", "tinyint"):
        return parsing.parse_integer(raw, type_name)
    return raw.try_cast(type_name)


def drift_batch(lines: DataFrame, known: list[str], options: DriftOptions,
                landing_times: DataFrame | None = None):
    """Rows of one batch under the drift mode; returns (rows, versions to record, columns, error)."""
    files = landed.landed_files(lines, landing_times)
    order = [(header, group[0].landed_at, group[0].name) for header, group in landed.by_header(files).items()]
    versions, columns, cutoff, refused = evolve(known, order, options.mode)
    if options.mode in (RESCUE, NONE, FAIL_ON_NEW_COLUMNS) and known:
        columns = list(known)
    error = None
    if cutoff is not None:
        files = [f for f in files if (f.landed_at, f.name) < cutoff]
        error = NewColumnsError(f"new columns {', '.join(refused)} in {cutoff[1]}; the schema is "
                                f"{', '.join(columns)}")
    parts = [no_rows(lines.sparkSession, []).select(_bound([], columns, options))]
    for header, group in landed.by_header(files).items():
        fields = landed.header_fields(header)
        parts.append(landed.read_fields(lines.sparkSession, group).select(_bound(fields, columns, options)))
    return landed.union_all(parts), versions, columns, error


def _bound(fields: list[str], columns: list[str], options: DriftOptions) -> list[Column]:
    """The output columns for files with the header ``fields``; names match without regard to case."""
    lower = [f.lower() for f in fields]
    out, kept_aside = [], []
    for name in columns:
        at = lower.index(name.lower()) if name.lower() in lower else None
        raw = F.lit(None).cast("string") if at is None else landed.field(at)
        hint = options.hint(name)
        value = _typed(raw, hint)
        out.append(value.alias(name))
        if hint is not None and at is not None:
            kept_aside.append((fields[at], F.when(value.isNull(), raw)))
    if options.mode == RESCUE:
        have = {c.lower() for c in columns}
        kept_aside += [(f, landed.field(i)) for i, f in enumerate(fields) if f.lower() not in have]
    return out + ([_rescued(kept_aside).alias(RESCUED)] if options.rescue else [])


def _rescued(entries: list[tuple[str, Column]]) -> Column:
    """JSON object of the values a row could not keep, keys sorted, NULL when there is none."""
    if not entries:
        return F.lit(None).cast("string")
    pairs = [x for name, value in sorted(entries, key=lambda e: e[0]) for x in (F.lit(name), value)]
    kept = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    return F.when(F.size(kept) > 0, F.to_json(kept))


def ingest_drifting(lines: DataFrame, output: str, checkpoint: str, schema_log: str,
                    options: DriftOptions, landing_times: DataFrame | None = None) -> None:
    """Incrementally load drifting CSV files into ``output`` under the drift mode."""
    def write_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        log = SchemaLog(spark, schema_log)
        history = log.versions()
        known = history[-1]["columns"] if history else []
        rows, versions, columns, error = drift_batch(batch, known, options, landing_times)
        next_version = (history[-1]["version"] + 1) if history else 0
        for v in versions:
            v["version"] = next_version
            next_version += 1
        log.record(versions)
        _write_batch_output(rows, output, epoch)
        if error is not None:
            raise error

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    try:
        sinks.run_to_end(writer.trigger(availableNow=True).start())
    except Exception as err:
        text = str(err)
        if "NewColumnsError: " in text:
            raise NewColumnsError(text.split("NewColumnsError: ", 1)[1].splitlines()[0]) from None
        raise


def output_schema(spark: SparkSession, schema_log: str, options: DriftOptions) -> T.StructType:
    """The target table's schema: latest recorded columns, typed by the hints."""
    versions = SchemaLog(spark, schema_log).versions()
    columns = versions[-1]["columns"] if versions else []
    if options.mode in (RESCUE, NONE, FAIL_ON_NEW_COLUMNS) and versions:
        columns = versions[0]["columns"]
    fields = []
    for c in columns:
        hint = options.hint(c)
        fields.append(T.StructField(c, T.DataType.fromDDL(hint) if hint else T.StringType()))
    if options.rescue:
        fields.append(T.StructField(RESCUED, T.StringType()))
    return T.StructType(fields)


# --- type inference ----------------------------------------------------------------------------

_INTEGER = r"^[+-]?[0-9]+$"


def infer_types(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Narrowest of INT, BIGINT, DOUBLE, STRING that holds every non-empty value of each column.

    One aggregate pass over all rows; numbers may not carry white space.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        present = v.isNotNull() & (v != "")
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & ~(v.rlike(_INTEGER) & v.try_cast("int").isNotNull())).alias(f"i{i}"),
            F.count_if(present & ~(v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull())).alias(f"l{i}"),
            F.count_if(present & ~v.rlike(parsing.DECIMAL_TEXT)).alias(f"d{i}"),
        ]
    stats = rows.agg(*aggs)
    parts = []
    for i, c in enumerate(columns):
        kind = (F.when(F.col(f"n{i}") == 0, "STRING").when(F.col(f"i{i}") == 0, "INT")
                .when(F.col(f"l{i}") == 0, "BIGINT").when(F.col(f"d{i}") == 0, "DOUBLE").otherwise("STRING"))
        parts.append(F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                              kind.alias("inferred_type")))
    return stats.select(F.explode(F.array(*parts)).alias("t")).select("t.*")

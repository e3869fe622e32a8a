"""A table with numbered, timestamped versions, kept as three Parquet datasets.

``rows``     every row version ever written, partitioned by ``_v`` (the version
             that wrote it) and keyed by ``(_v, _rid)``;
``retired``  ``(_v, _rid)`` of row versions a later version replaced or removed,
             partitioned by ``_retired_v``;
``log``      one row per version: time, operation, rows added and removed, the
             schema, and the first version every live row of it was written at
             or after (``base_version``, moved forward by compaction).

A version's rows are the row versions written up to it, less those retired up
to it: a partition-pruned scan and an anti-join on the row key.  A change
appends to ``rows`` and ``retired`` first and to ``log`` last, so the rows of
a change that fails before its log entry are never read.  Updates, deletes and
upserts only touch rows whose key occurs in the change (a semi-join), so the
cost of a change grows with the change, not with the table's history.  After
``index_keys`` they also read only the data files that may hold such a key.

Small changes leave small files.  ``merge_small_files`` puts the rows of neighbouring
versions together in the folder of the first of them, where ``_version`` tells which
version wrote a row.  Row keys and the log stay, so every version reads as before.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise import workspace
from lanewise.operators.changes import conflicting_keys, require_unique_source
from lanewise.operators.file_index import FileIndex

ROW_KEY = ["_v", "_rid"]
LOG_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("rows_added", T.LongType()),
    T.StructField("rows_removed", T.LongType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("base_version", T.IntegerType()),
])
PURGE_SCHEMA = T.StructType([
    T.StructField("purged_at", T.TimestampType()),
    T.StructField("retain_hours", T.DoubleType()),
    T.StructField("purged", T.LongType()),
    T.StructField("oldest_readable_version", T.IntegerType()),
])
DEFAULT_RETENTION_HOURS = 168.0
TARGET_FILE_BYTES = 128 * 1024 * 1024


class VersionError(ValueError):
    """A version that does not exist, or whose rows were purged."""


class RetentionGuard(ValueError):
    """A purge with a retention shorter than the safety guard allows."""


def collected_instant(ts: _dt.datetime) -> _dt.datetime:
    """A timestamp collected from Spark (naive, in the Python process's local time) as a UTC instant."""
    return ts.astimezone(_dt.timezone.utc)


def as_utc(ts) -> _dt.datetime:
    if isinstance(ts, str):
        text = ts.strip().replace("Z", "+00:00")
        ts = _dt.datetime.fromisoformat(text) if "T" in text or ":" in text else \
            _dt.datetime.combine(_dt.date.fromisoformat(text), _dt.time())
    elif isinstance(ts, _dt.date) and not isinstance(ts, _dt.datetime):
        ts = _dt.datetime.combine(ts, _dt.time())
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return ts.astimezone(_dt.timezone.utc)


class VersionedTable:
    """Row history of one table stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows_path = f"{self.path}/rows"
        self.retired_path = f"{self.path}/retired"
        self.log_path = f"{self.path}/log"
        self.purge_path = f"{self.path}/purges"
        self._log_cache: list[dict] | None = None
        self._oldest_cache: int | None = None
        self.stopped: Exception | None = None
        workspace.finish_swaps(spark, self.rows_path)  # of a purge or merge that was stopped
        self._set_aside_merged()

    # --- creation --------------------------------------------------------------------------

    @classmethod
    def create(cls, spark: SparkSession, path: str, df: DataFrame, committed_at=None,
               operation: str = "load") -> "VersionedTable":
        """Start a history whose version 0 holds ``df``'s rows."""
        table = cls(spark, path)
        if workspace.path_exists(spark, table.log_path):
            raise VersionError(f"{path} already has a history")
        table._commit(operation, as_utc(committed_at or workspace.utc_now()), df.schema,
                      added=df, retired=None, base_version=0, expected_version=0)
        return table

    # --- the log ---------------------------------------------------------------------------

    def log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def entries(self) -> list[dict]:
        """The log on the driver: one small row per version."""
        if self._log_cache is None:
            entries = [r.asDict() for r in self.log().collect()]
            for e in entries:
                e["committed_at"] = collected_instant(e["committed_at"])
            self._log_cache = sorted(entries, key=lambda r: r["version"])
        return self._log_cache

    def latest_version(self) -> int:
        return self.entries()[-1]["version"]

    def entry(self, version: int) -> dict:
        for e in self.entries():
            if e["version"] == version:
                return e
        raise VersionError(f"version {version} does not exist (latest is {self.latest_version()})")

    def schema_at(self, version: int) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.entry(version)["schema_json"]))

    def _all_columns(self) -> T.StructType:
        """Union of the columns of every version, in order of first appearance."""
        seen, fields = set(), []
        for e in self.entries():
            for f in T.StructType.fromJson(json.loads(e["schema_json"])).fields:
                if f.name.lower() not in seen:
                    seen.add(f.name.lower())
                    fields.append(f)
        return T.StructType(fields)

    def oldest_readable_version(self) -> int:
        if self._oldest_cache is None:
            if not workspace.path_exists(self.spark, self.purge_path):
                self._oldest_cache = 0
            else:
                row = self.spark.read.schema(PURGE_SCHEMA).parquet(self.purge_path).agg(
                    F.max("oldest_readable_version")).first()
                self._oldest_cache = row[0] or 0
        return self._oldest_cache

    # --- the key index -----------------------------------------------------------------------

    def key_index(self, key: str) -> FileIndex:
        return FileIndex(self.spark, self.rows_path, f"{self.path}/index/{key}", key)

    def index_keys(self, key: str) -> None:
        """From now on, find rows by ``key`` through an index of the data files.  It pays where a
        change names few keys, above all if the rows were written in the order of their keys."""
        self.key_index(key).refresh(self._all_columns()[key].dataType.simpleString())

    def files_with(self, keys: DataFrame, key: str) -> list[str] | None:
        """Names of the data files that may hold one of ``keys``; None without an index on ``key``."""
        if not workspace.path_exists(self.spark, f"{self.path}/index/{key}/files"):
            return None
        self.index_keys(key)  # files written since
        return self.key_index(key).files_with(keys)

    # --- reading ---------------------------------------------------------------------------

    def _rows(self, first: int = 0, last: int | None = None, files: list[str] | None = None) -> DataFrame:
        """Row versions written from ``first`` to ``last`` (the latest by default), and ``_folder``, whose ``_v`` they lie under.

        Folders that start after ``last`` are not read; none reaches over a version that later ones build on alone.
        With ``files`` only the data files of these names are read.
        """
        schema = T.StructType(self._all_columns().fields).add("_rid", "long").add("_version", "integer").add("_v", "integer")
        last = self.latest_version() if last is None else last
        rows = self.spark.read.schema(schema).parquet(self.rows_path).where(F.col("_v").between(self._folder_of(first), last))
        if files is not None:
            rows = rows.where(F.col("_metadata.file_name").isin(files))
        rows = rows.withColumns({"_folder": F.col("_v"), "_v": F.coalesce("_version", "_v")}).drop("_version")
        return rows.where(F.col("_v").between(first, last))

    def _merged(self) -> list[tuple[int, int, str]]:
        """(first, last, folder of the replaced files) of every merge: a few names, however long the table."""
        names = workspace.folder_names(self.spark, f"{self.path}/_merged")
        return [(*map(int, name.split("-")[:2]), f"{self.path}/_merged/{name}") for name in names]

    def _folder_of(self, version: int) -> int:
        """The version whose folder holds the rows that ``version`` wrote."""
        return min([first for first, last, _ in self._merged() if first <= version <= last], default=version)

    def _set_aside_merged(self) -> None:
        """Move folders out of the way whose rows a merge has put into another one."""
        merged = self._merged()
        for name in workspace.folder_names(self.spark, self.rows_path) if merged else []:
            version = int(name.removeprefix("_v=")) if name.startswith("_v=") else -1
            for aside in [aside for first, last, aside in merged if first < version <= last][:1]:
                workspace.move(self.spark, f"{self.rows_path}/{name}", f"{aside}/{name}")

    def _retired(self) -> DataFrame:
        schema = T.StructType([T.StructField("_v", T.IntegerType()), T.StructField("_rid", T.LongType()),
                               T.StructField("_retired_v", T.IntegerType())])
        if not workspace.path_exists(self.spark, self.retired_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.retired_path)

    def _check_readable(self, version: int) -> None:
        self.entry(version)
        oldest = self.oldest_readable_version()
        if version < oldest:
            raise VersionError(f"version {version} was purged; the oldest readable version is {oldest}")

    def live_row_versions(self, version: int, keys: DataFrame | None = None,
                          key: str | None = None) -> DataFrame:
        """Rows of ``version`` with their row keys (``_v``, ``_rid``).

        With ``keys`` only rows whose ``key`` is listed are read: the semi-join
        runs before the anti-join on retired row keys, so a change that names
        few keys never joins the whole table against its retirements.
        """
        self._check_readable(version)
        base = self.entry(version)["base_version"]
        files = None if keys is None else self.files_with(keys, key)
        rows = self._rows(base, version, files).drop("_folder")
        if keys is not None:
            rows = rows.join(keys.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_semi")
        gone = self._retired().filter(F.col("_retired_v").between(base, version)).select(ROW_KEY)
        return rows.join(gone, ROW_KEY, "left_anti")

    def as_of(self, version: int) -> DataFrame:
        """The table's rows exactly as they were at ``version``, with that version's columns."""
        cols = [f.name for f in self.schema_at(version).fields]
        return self.live_row_versions(version).select(cols)

    def version_at(self, instant) -> int:
        """The latest version committed at or before ``instant`` (ISO text, date or datetime)."""
        t = as_utc(instant)
        eligible = [e["version"] for e in self.entries()
                    if as_utc(e["committed_at"]) <= t]
        if not eligible:
            raise VersionError(f"no version committed at or before {t.isoformat()}")
        return max(eligible)

    def as_of_timestamp(self, instant) -> DataFrame:
        return self.as_of(self.version_at(instant))

    def current(self) -> DataFrame:
        return self.as_of(self.latest_version())

    def history(self) -> DataFrame:
        """Every version, newest first."""
        return (self.log().select("version", "committed_at", "operation", "rows_added", "rows_removed")
                .orderBy(F.desc("version")))

    def changes(self, version: int) -> DataFrame:
        """Row versions that ``version`` added and removed, labelled 'added' / 'removed'.

        Raises for versions up to the newest that lost rows to a purge, since some of theirs may be gone.
        """
        e = self.entry(version)
        if version <= self.oldest_readable_version() and self.oldest_readable_version() > 0:
            raise VersionError(f"rows that version {version} changed were purged")
        cols = [f.name for f in self._all_columns().fields]
        if e["rows_added"] == 0 and e["rows_removed"] == 0:
            return self._rows().limit(0).select(F.lit("added").alias("change"), *cols)
        added = self._rows(version, version).select(F.lit("added").alias("change"), *cols)
        gone = self._retired().filter(F.col("_retired_v") == version).select(ROW_KEY)
        removed = (self._rows(last=version - 1).join(gone, ROW_KEY, "left_semi")
                   .select(F.lit("removed").alias("change"), *cols))
        return added.unionByName(removed)

    # --- writing ---------------------------------------------------------------------------

    def _set_aside_leftovers(self, folder: str, partition: str) -> None:
        """Move files of a change that failed before its log entry out of the way."""
        target = f"{folder}/{partition}"
        if workspace.path_exists(self.spark, target):
            workspace.move(self.spark, target, f"{self.path}/_abandoned/{uuid.uuid4().hex[:12]}")

    def _commit(self, operation: str, committed_at: _dt.datetime, schema: T.StructType,
                added: DataFrame | None, retired: DataFrame | None, base_version: int | None = None,
                expected_version: int | None = None, data_change: bool = True) -> int:
        version = (expected_version if expected_version is not None else self.latest_version() + 1)
        n_added = n_removed = 0
        if added is not None:
            self._set_aside_leftovers(self.rows_path, f"_v={version}")
            rows = added.select([F.col(f.name) for f in schema.fields]).withColumns(
                {"_rid": F.monotonically_increasing_id(), "_v": F.lit(version)})
            n_added = _write_counted(rows, self.rows_path, "_v")
        if retired is not None:
            self._set_aside_leftovers(self.retired_path, f"_retired_v={version}")
            keys = retired.select(ROW_KEY).withColumn("_retired_v", F.lit(version))
            n_removed = _write_counted(keys, self.retired_path, "_retired_v")
        if base_version is None:
            base_version = self.entry(version - 1)["base_version"] if version > 0 else 0
        entry = (version, committed_at, operation, n_added if data_change else 0,
                 n_removed if data_change else 0, schema.json(), base_version)
        self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        if self._log_cache is not None:
            self._log_cache = self._log_cache + [dict(zip(LOG_SCHEMA.fieldNames(), entry))]
        return version

    def _latest_schema(self) -> T.StructType:
        return self.schema_at(self.latest_version())

    def _widened(self, incoming: T.StructType) -> T.StructType:
        current = self._latest_schema()
        have = {f.name.lower() for f in current.fields}
        return T.StructType(current.fields + [f for f in incoming.fields if f.name.lower() not in have])

    def insert(self, rows: DataFrame, committed_at=None, operation: str = "insert") -> int:
        """Append rows (by name; missing columns NULL; new columns widen the schema)."""
        schema = self._widened(rows.schema)
        return self._commit(operation, as_utc(committed_at or workspace.utc_now()), schema,
                            added=_align(rows, schema), retired=None)

    def delete_keys(self, keys: DataFrame, key: str, committed_at=None) -> int:
        """Remove every current row whose ``key`` is listed; unknown keys are ignored."""
        hit = self.live_row_versions(self.latest_version(), keys, key)
        return self._commit("delete", as_utc(committed_at or workspace.utc_now()), self._latest_schema(),
                            added=None, retired=hit)

    def update_from(self, source: DataFrame, key: str, committed_at=None, operation: str = "update",
                    insert_unmatched: bool = False) -> int:
        """Give every current row whose key matches a source row that row's values.

        With ``insert_unmatched`` (an upsert) source rows matching no current
        row, NULL keys included, are appended.  Two different source rows for
        one key raise before anything is written.
        """
        schema = self._widened(source.schema)
        src = _align(source, schema).dropDuplicates()
        require_unique_source(src, key, distinct=True)
        keyed = src.filter(F.col(key).isNotNull())
        # The rows a change touches are computed once and reused by both writes;
        # they are as many as the change names, not as many as the table holds.
        hit = self.live_row_versions(self.latest_version(), keyed, key).select(ROW_KEY + [key]).persist()
        try:
            replacements = hit.select(key).join(keyed, key, "inner")
            added = replacements.select([f.name for f in schema.fields])
            if insert_unmatched:
                present = hit.select(key).distinct()
                added = added.unionByName(
                    src.join(present, key, "left_anti").select([f.name for f in schema.fields]))
            return self._commit(operation, as_utc(committed_at or workspace.utc_now()), schema,
                                added=added, retired=hit)
        finally:
            hit.unpersist()

    def merge_from(self, source: DataFrame, key: str, committed_at=None) -> int:
        return self.update_from(source, key, committed_at, operation="merge", insert_unmatched=True)

    def restore(self, version: int, committed_at=None) -> int:
        """Make ``version``'s rows current again as a new version; history is untouched."""
        old = self.live_row_versions(version)
        now = self.live_row_versions(self.latest_version())
        schema = self.schema_at(version)
        back = old.join(now.select(ROW_KEY), ROW_KEY, "left_anti")
        drop = now.join(old.select(ROW_KEY), ROW_KEY, "left_anti")
        return self._commit("restore", as_utc(committed_at or workspace.utc_now()), schema,
                            added=back.select([f.name for f in schema.fields]), retired=drop)

    def compact(self, committed_at=None, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
        """Rewrite the current rows into few files as a new version with no data change.

        Later reads only scan partitions from this version on; earlier versions
        still read their own files, so every version reads as before.
        """
        latest = self.latest_version()
        live = self.live_row_versions(latest)
        base = self.entry(latest)["base_version"]
        stored = (self._rows(base)
                  .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
                  .distinct().agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes")).first())
        files = max(1, min(math.ceil((stored["bytes"] or 0) / target_file_bytes), stored["files"] - 1))
        schema = self._latest_schema()
        version = latest + 1
        return self._commit("compact", as_utc(committed_at or workspace.utc_now()), schema,
                            added=live.select([f.name for f in schema.fields]).repartition(files),
                            retired=live.select(ROW_KEY), base_version=version,
                            expected_version=version, data_change=False)

    def merge_small_files(self, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
        """Merge the newest small files; returns how many rows were copied for it.

        From the newest version back, each folder joins that holds no more rows than those taken so far.
        What stays then at least doubles from folder to folder, so files are few, and a row is copied about as
        often as its folder can double.  Folders of ``target_file_bytes`` or more and that of the base version
        are left alone.  Replaced files are kept under ``_merged/`` for the operator to reclaim.
        """
        base = self.entry(self.latest_version())["base_version"]
        files = (self._rows(base + 1).groupBy("_folder", F.col("_metadata.file_path"), F.col("_metadata.file_size").alias("bytes")).count()
                 .groupBy("_folder").agg(F.sum("count").alias("rows"), F.sum("bytes").alias("bytes"), F.count("*").alias("files")))
        taken, rows, size, n_files = [], 0, 0, 0
        for folder in files.orderBy(F.desc("_folder")).collect():  # a row for each folder
            if folder["bytes"] >= target_file_bytes or taken and folder["rows"] > rows:
                break
            taken.append(folder["_folder"])
            rows, size, n_files = rows + folder["rows"], size + folder["bytes"], n_files + folder["files"]
        wanted = math.ceil(size / target_file_bytes)
        if n_files <= max(wanted, 1):
            return 0
        first, last = taken[-1], self.latest_version()
        merged = self._rows(first, last).drop("_folder").withColumnRenamed("_v", "_version")
        staged = workspace.new_run_dir(self.spark, "merge")
        merged.repartition(wanted).write.parquet(staged)
        aside = f"{self.path}/_merged/{first}-{last}-{uuid.uuid4().hex[:12]}"
        workspace.swap_in(self.spark, staged, f"{self.rows_path}/_v={first}", aside=f"{aside}/_v={first}")
        self._set_aside_merged()
        return rows

    # --- retention -------------------------------------------------------------------------

    def expired_row_versions(self, retain_hours: float = DEFAULT_RETENTION_HOURS, now=None) -> DataFrame:
        """Row versions still stored that a version committed at or before ``now - retain_hours`` retired."""
        cutoff = as_utc(now or workspace.utc_now()) - _dt.timedelta(hours=retain_hours)
        old_enough = [e["version"] for e in self.entries() if as_utc(e["committed_at"]) <= cutoff]
        retired = self._retired().filter(F.col("_retired_v").isin(old_enough) if old_enough else F.lit(False))
        return retired.join(self._rows().select(ROW_KEY), ROW_KEY, "left_semi").withColumnRenamed(
            "_retired_v", "removed_in_version")

    def retention_preview(self, key: str, retain_hours: float = DEFAULT_RETENTION_HOURS, now=None) -> DataFrame:
        """What a purge would remove: key, added_in_version, removed_in_version.  Changes nothing."""
        expired = self.expired_row_versions(retain_hours, now)
        return (self._rows().join(expired, ROW_KEY, "inner")
                .select(F.col(key), F.col("_v").alias("added_in_version"), "removed_in_version"))

    def purge(self, retain_hours: float = DEFAULT_RETENTION_HOURS, now=None, guard: bool = True) -> dict:
        """Remove expired row versions from the stored rows.

        With the guard on, a retention under the default is refused.  Current
        rows never change; versions older than the newest version that retired
        a purged row can no longer be read.  Only partitions holding purged
        rows are rewritten, each staged and swapped in; replaced files are
        kept under ``_purged/`` for the operator to reclaim.
        """
        if guard and retain_hours < DEFAULT_RETENTION_HOURS:
            raise RetentionGuard(f"retention of {retain_hours} hours is below the {DEFAULT_RETENTION_HOURS}"
                                 " hour guard; turn the guard off to allow it")
        expired = self.expired_row_versions(retain_hours, now).cache()
        try:
            stats = expired.agg(F.count(F.lit(1)).alias("n"), F.max("removed_in_version").alias("newest")).first()
            purged, newest = stats["n"], stats["newest"] or 0
            folders = self._rows().join(expired, ROW_KEY, "left_semi").select("_folder").distinct().collect()
            # Recorded first: should the purge stop midway, no version is read that lost rows.
            oldest = max(newest, self.oldest_readable_version())
            self.spark.createDataFrame(
                [(as_utc(now or workspace.utc_now()), float(retain_hours), int(purged), int(oldest))],
                PURGE_SCHEMA).coalesce(1).write.mode("append").parquet(self.purge_path)
            self._oldest_cache = None
            for v in sorted(r["_folder"] for r in folders):
                part = f"{self.rows_path}/_v={v}"
                rows = self.spark.read.parquet(part)
                written_by = F.col("_version") if "_version" in rows.columns else F.lit(v)
                keep = rows.withColumn("_v", written_by).join(expired.select(ROW_KEY), ROW_KEY, "left_anti").drop("_v")
                staged = workspace.new_run_dir(self.spark, "purge")
                keep.write.parquet(staged)
                workspace.swap_in(self.spark, staged, part, aside=f"{self.path}/_purged/{uuid.uuid4().hex[:12]}")
        finally:
            expired.unpersist()  # else a retry would be given the rows of the stopped attempt
        return {"purged": int(purged), "oldest_readable_version": int(newest)}

    # --- files -----------------------------------------------------------------------------

    def version_sizes(self) -> DataFrame:
        """Per version its ``row_count``, the ``rows_written`` by it and the ``bytes_written`` still stored.

        Rows come from the log; sizes from the data files' own metadata, so no row is read.  Merged files
        count for the first version in them.
        """
        files = self._rows().select(F.col("_folder").alias("version"), F.col("_metadata.file_path").alias("path"),
                                    F.col("_metadata.file_size").alias("bytes")).distinct()
        stored = files.groupBy("version").agg(F.sum("bytes").alias("bytes"))
        so_far = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)  # one row per version
        counts = self.log().select("version", F.sum(F.col("rows_added") - F.col("rows_removed")).over(so_far).alias("row_count"),
                                   F.col("rows_added").alias("rows_written"))
        return counts.join(stored, "version", "left").select(
            "version", "row_count", "rows_written", F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes_written"))

    def files_since(self, version: int) -> int:
        """How many data files hold rows that ``version`` or a later one wrote."""
        return self._rows(version).select("_metadata.file_path").distinct().count()

    def file_profile(self, version: int | None = None) -> DataFrame:
        """Data files holding a version's rows (latest by default): path, rows, bytes."""
        version = self.latest_version() if version is None else version
        self._check_readable(version)
        base = self.entry(version)["base_version"]
        rows = self._rows(base, version).select("_v", "_rid", F.col("_metadata.file_path").alias("file_path"),
                                                F.col("_metadata.file_size").alias("file_bytes"))
        gone = self._retired().filter(F.col("_retired_v").between(base, version)).select(ROW_KEY)
        return (rows.join(gone, ROW_KEY, "left_anti")
                .groupBy("file_path", "file_bytes").agg(F.count(F.lit(1)).alias("rows"))
                .select("file_path", "rows", "file_bytes"))


def _write_counted(df: DataFrame, path: str, partition_by: str) -> int:
    """Append ``df`` partitioned by one column; the write job itself counts the rows."""
    from pyspark.sql import Observation
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy(partition_by).parquet(path)
    return int(obs.get.get("rows", 0))


def _align(df: DataFrame, schema: T.StructType) -> DataFrame:
    have = {c.lower(): c for c in df.columns}
    return df.select([(F.col(have[f.name.lower()]) if f.name.lower() in have else F.lit(None))
                      .cast(f.dataType).alias(f.name) for f in schema.fields])


def batch_audit(current: DataFrame, batch: DataFrame, key: str, op: str) -> dict:
    """Counts that tell whether a change batch is safe to apply to ``current``.

    rows, distinct_rows, null_keys, unknown_keys (update/delete: listed keys not
    present), present_keys (insert/merge: keys already present) and
    conflicting_keys (keys held by several different rows).  Each count is one
    aggregate job; only the counts come back to the driver.
    """
    distinct = batch.dropDuplicates()
    keys = distinct.select(key).filter(F.col(key).isNotNull()).distinct()
    present = keys.join(current.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_semi")
    sizes = distinct.agg(F.count(F.lit(1)).alias("distinct_rows"),
                         F.count_if(F.col(key).isNull()).alias("null_keys")).first()
    n_keys, n_present = keys.count(), present.count()
    return {
        "rows": batch.count(),
        "distinct_rows": sizes["distinct_rows"],
        "null_keys": sizes["null_keys"],
        "unknown_keys": n_keys - n_present if op in ("update", "delete") else 0,
        "present_keys": n_present if op in ("insert", "merge") else 0,
        "conflicting_keys": conflicting_keys(distinct, key, distinct=True).count(),
    }

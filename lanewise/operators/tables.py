"""Namespaces, typed tables, batch writes and schema rules on append.

Tables are Parquet datasets registered in the session catalog as
``{env}_{layer}.{table}``.  Overwrites that read their own target are staged:
the new rows are written to a fresh folder first and only then made current,
so a failure never leaves a table empty or half written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise import workspace


class SchemaMismatch(ValueError):
    """An append whose columns or types do not fit the target table."""


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.replace("`", "").split("."))


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace at ``location`` if it does not exist (idempotent)."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(namespace)} LOCATION '{location}'")


def create_layers(spark: SparkSession, env: str, root: str,
                  layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> list[str]:
    """One namespace per layer, ``{env}_{layer}`` stored at ``{root}/{layer}``."""
    out = []
    for layer in layers:
        ns = f"{env}_{layer}"
        create_namespace(spark, ns, f"{root}/{layer}")
        out.append(ns)
    return out


def ddl_columns(fields: list[tuple[str, T.DataType]], varchar: dict[str, int] | None = None) -> str:
    parts = []
    for name, dtype in fields:
        if varchar and name in varchar:
            parts.append(f"`{name}` VARCHAR({varchar[name]})")
        else:
            parts.append(f"`{name}` {dtype.simpleString().upper()}")
    return ", ".join(parts)


def create_typed_table(spark: SparkSession, table: str, fields: list[tuple[str, T.DataType]],
                       varchar: dict[str, int] | None = None, if_not_exists: bool = True) -> None:
    """Create an empty Parquet table with the given columns; strings may be bounded."""
    guard = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(f"CREATE TABLE {guard}{quote(table)} ({ddl_columns(fields, varchar)}) USING parquet")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table.replace("`", ""))


def widen_table(spark: SparkSession, table: str, fields: list[tuple[str, T.DataType]]) -> list[str]:
    """Add the columns a table lacks at its end (once); returns the added names."""
    have = {f.name.lower() for f in spark.table(table).schema.fields}
    new = [(n, t) for n, t in fields if n.lower() not in have]
    if new:
        spark.sql(f"ALTER TABLE {quote(table)} ADD COLUMNS ({ddl_columns(new)})")
    return [n for n, _ in new]


def temp_view(df: DataFrame, name: str) -> str:
    """Expose a DataFrame to SQL under ``name`` for this session."""
    df.createOrReplaceTempView(name)
    return name


def create_table_as(spark: SparkSession, table: str, query: str) -> DataFrame:
    """CREATE TABLE ... USING parquet AS SELECT ..., then read it by name."""
    spark.sql(f"CREATE TABLE {quote(table)} USING parquet AS {query}")
    return spark.table(table)


def save_table(df: DataFrame, table: str) -> DataFrame:
    """Create a named table from the rows; fails if the name exists, leaving it unchanged."""
    df.write.format("parquet").mode("errorifexists").saveAsTable(table)
    return df.sparkSession.table(table)


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")


def reset_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Drop a namespace with everything in it, then create it again, empty.

    The namespace folder (tables and the checkpoints of the sinks writing
    into them) is first moved aside as ``<location>.retired-<id>``, so the
    checkpoints are retired together with the tables and nothing is deleted.
    """
    workspace.set_aside(spark, location, f"{location.rstrip('/')}.retired")
    spark.sql(f"DROP DATABASE IF EXISTS {quote(namespace)} CASCADE")
    create_namespace(spark, namespace, location)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write rows to a Parquet folder.

    ``errorifexists`` (default) refuses an existing folder and leaves it untouched;
    ``overwrite`` leaves exactly the new rows and schema.  Overwrites are
    staged (see ``rewrite_in_place``), so they work even when the rows are
    read from the folder itself, and the old content is kept aside.
    """
    if mode == "overwrite":
        return rewrite_in_place(df.sparkSession, df, path)
    if mode == "errorifexists" and workspace.path_exists(df.sparkSession, path):
        raise FileExistsError(f"{path} already exists")  # Spark would refuse it too, but only after shuffling the rows
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def rewrite_in_place(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the folder ``path`` with ``df``, which may read from it.

    The rows are written to a staging folder first, then swapped in by
    renames.  If the job dies between them, ``read_replaceable`` puts the new rows
    in place, so it always finds all old rows or all new ones.
    """
    staged = workspace.new_run_dir(spark, "staged")
    df.write.parquet(staged)
    workspace.swap_in(spark, staged, path)
    return spark.read.parquet(path)


def read_replaceable(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder that jobs replace in place, first finishing a replacement that was stopped midway."""
    workspace.finish_swap(spark, path)
    return spark.read.parquet(path)


def rewrite_filtered(spark: SparkSession, path: str, condition) -> DataFrame:
    """Replace a Parquet dataset by the subset of its rows that meet ``condition``."""
    return rewrite_in_place(spark, read_replaceable(spark, path).filter(condition), path)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").filter(F.col("col_name") == "Location")
    return rows.select("data_type").first()[0]


def overwrite_table(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Replace all rows of a table, even from a query that reads the same table.

    The new rows go to a fresh folder and the table is then pointed at it in
    one catalog change; readers see the old rows or the new ones, never none.
    """
    staged = workspace.new_run_dir(spark, "table")
    df.write.parquet(staged)
    spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{staged}'")
    spark.catalog.refreshTable(table.replace("`", ""))
    return spark.table(table)


def check_append(target: T.StructType, incoming: T.StructType, merge_schema: bool = False) -> list[T.StructField]:
    """Schema rules of an append, by column name.

    Unknown columns are refused unless ``merge_schema`` (then they are returned
    to be added); a column whose type differs from the table's is refused.
    Missing columns are allowed and read NULL.
    """
    by_name = {f.name.lower(): f for f in target.fields}
    extra, conflicts = [], []
    for f in incoming.fields:
        have = by_name.get(f.name.lower())
        if have is None:
            extra.append(f)
        elif have.dataType != f.dataType:
            conflicts.append(f"{f.name}: table {have.dataType.simpleString()}, rows {f.dataType.simpleString()}")
    if conflicts:
        raise SchemaMismatch("conflicting column types: " + "; ".join(conflicts))
    if extra and not merge_schema:
        raise SchemaMismatch("columns not in the table: " + ", ".join(f.name for f in extra))
    return extra


def append_rows(spark: SparkSession, table: str, df: DataFrame, merge_schema: bool = False) -> DataFrame:
    """Append by name under the schema rules; pads missing columns with NULL."""
    target = spark.table(table).schema
    extra = check_append(target, df.schema, merge_schema)
    if extra:
        widen_table(spark, table, [(f.name, f.dataType) for f in extra])
        target = spark.table(table).schema
    have = {f.name.lower(): f.name for f in df.schema.fields}
    aligned = df.select([
        (F.col(have[f.name.lower()]) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields
    ])
    aligned.write.insertInto(table.replace("`", ""))
    spark.catalog.refreshTable(table.replace("`", ""))
    return spark.table(table)


def overwrite_with_schema(spark: SparkSession, table: str, df: DataFrame,
                          overwrite_schema: bool = False) -> DataFrame:
    """Replace rows; a different schema is accepted only with ``overwrite_schema``."""
    target = spark.table(table).schema
    same = [(f.name.lower(), f.dataType) for f in target.fields] == \
           [(f.name.lower(), f.dataType) for f in df.schema.fields]
    if not same and not overwrite_schema:
        raise SchemaMismatch("overwrite changes the schema; allow it explicitly")
    if same:
        return overwrite_table(spark, table, df)
    staged = workspace.new_run_dir(spark, "table")
    df.write.parquet(staged)
    name = table.replace("`", "")
    namespace = name.rsplit(".", 1)[0] + "." if "." in name else ""
    replacement = namespace + workspace.new_name("replacement")
    spark.catalog.createTable(replacement, path=staged, source="parquet")
    spark.sql(f"DROP TABLE {quote(table)}")
    spark.sql(f"ALTER TABLE {quote(replacement)} RENAME TO {quote(name)}")
    return spark.table(table)

"""lanewise: incremental bronze/silver/gold processing of landed road-traffic files on Spark.

The package turns landing CSV files into clean, queryable Parquet tables with
Structured Streaming, applies data-quality rules, and keeps a row history for
tables that change (insert, update, delete, upsert, as-of reads, retention and
compaction). Every job is a DataFrame or Spark SQL plan; nothing is collected
to the driver except schemas, file names and counts.
"""

__all__ = ["schemas", "workspace"]

"""Totals per group of a changing table, kept up to date from its added and removed rows.

Counts and sums take changes with their sign.  A least or greatest value can only
be wrong after its own removal, so the table is read again for those groups alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise import workspace


def signed_totals(changes: DataFrame, by: str, sums: list[str], extreme: str) -> DataFrame:
    """What ``changes`` (labelled 'added' or 'removed' in ``change``) do to each group."""
    sign = F.when(F.col("change") == "added", 1).otherwise(-1)
    found = [F.sum(sign).alias("lines")]
    for c in sums:
        found += [F.sum(sign * F.col(c)).alias(f"sum_{c}"), F.sum(F.when(F.col(c).isNotNull(), sign)).alias(f"n_{c}")]
    for change in ("added", "removed"):
        value = F.when(F.col("change") == change, F.col(extreme))
        found += [F.min(value).alias(f"{change}_least"), F.max(value).alias(f"{change}_greatest")]
    return changes.groupBy(F.col(by).alias("group")).agg(*found)


def updated_totals(totals: DataFrame | None, changes: DataFrame, rows: DataFrame, by: str, sums: list[str], extreme: str) -> DataFrame:
    """``totals`` after ``changes``, which made the table hold ``rows``; without ``totals``, those of a table that was empty.

    Per value of ``by`` (``group``, NULL being one of its own): ``lines``, for each of ``sums`` its ``sum_`` and the
    number ``n_`` of values in it, and the ``least`` and ``greatest`` value of ``extreme``.  Groups without rows are left out.
    """
    spark = changes.sparkSession
    new = signed_totals(changes, by, sums, extreme)
    if totals is None:
        totals = new.limit(0).select("group", "lines", *[f"{k}_{c}" for c in sums for k in ("sum", "n")],
                                     F.col("added_least").alias("least"), F.col("added_greatest").alias("greatest"))
    old, new = totals.alias("old"), new.alias("new")
    both = old.join(new, F.col("old.group").eqNullSafe(F.col("new.group")) & F.col("old.lines").isNotNull(), "full_outer")
    lost = F.coalesce((F.col("removed_least") <= F.col("least")) | (F.col("removed_greatest") >= F.col("greatest")), F.lit(False))
    added = [(F.coalesce(f"old.{c}", F.lit(0)) + F.coalesce(f"new.{c}", F.lit(0))).alias(c)
             for c in ("lines", *[f"{k}_{c}" for c in sums for k in ("sum", "n")])]
    merged = both.select(F.coalesce("old.group", "new.group").alias("group"), *added, F.least("least", "added_least").alias("least"),
                         F.greatest("greatest", "added_greatest").alias("greatest"), lost.alias("lost")).where("lines > 0")
    staged = workspace.new_run_dir(spark, "merged-totals")
    merged.write.parquet(staged)
    merged = spark.read.schema(merged.schema).parquet(staged)
    again = merged.where("lost").select("group")
    counted = (rows.join(again, F.col(by).eqNullSafe(F.col("group")), "left_semi").groupBy(F.col(by).alias("again"))
               .agg(F.min(extreme).alias("new_least"), F.max(extreme).alias("new_greatest")))
    done = merged.join(counted, F.col("group").eqNullSafe(F.col("again")), "left")
    return done.select("group", *[c for c in merged.columns if c not in ("group", "least", "greatest", "lost")],
                       F.when(F.col("lost"), F.col("new_least")).otherwise(F.col("least")).alias("least"),
                       F.when(F.col("lost"), F.col("new_greatest")).otherwise(F.col("greatest")).alias("greatest"))

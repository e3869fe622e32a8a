"""An index that tells which data files may hold given keys.

Keys are hashed to bits, and the bits are kept in buckets.  For each file and
bucket the index holds the bits set and the smallest and largest key in it.  A
file may hold a key only if all the key's bits are set and the key lies within
the range of each of their buckets.  So no file that holds a key is missed, and
others are rarely named.  Larger files have more bits: one for every
``BYTES_PER_BIT`` bytes, rounded up to a power of two buckets.

Data files never change, so each is read once, when it is first seen.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import workspace

BUCKET_BITS = 8 * 4096  # what bitmap_construct_agg holds
BYTES_PER_BIT = 4
SEEDS = (0, 1, 2)
BIT_IS_SET = "conv(hex(substring(bits, cast(at div 8 + 1 AS INT), 1)), 16, 10) & shiftleft(1, cast(at % 8 AS INT)) != 0"


def buckets_for(file_bytes: Column) -> Column:
    """How many buckets of bits a file of this size gets: a power of two."""
    wanted = F.greatest(F.ceil(file_bytes / (BYTES_PER_BIT * BUCKET_BITS)), F.lit(1))
    return F.pow(F.lit(2), F.ceil(F.log2(wanted))).cast("bigint")


def with_bits(keys: DataFrame, key: str) -> DataFrame:
    """A row for each key and seed, with the ``bucket`` and the bit (``at``) among ``buckets`` buckets."""
    seeded = keys.withColumn("seed", F.explode(F.lit(list(SEEDS))))
    slot = F.pmod(F.xxhash64("seed", key), F.col("buckets") * BUCKET_BITS)
    return seeded.withColumns({"bucket": F.bitmap_bucket_number(slot), "at": F.bitmap_bit_position(slot)})


class FileIndex:
    """Index on column ``key`` of the Parquet files under ``data``, stored under ``path``."""

    def __init__(self, spark: SparkSession, data: str, path: str, key: str):
        self.spark, self.data, self.path, self.key = spark, data.rstrip("/"), path.rstrip("/"), key

    def present_files(self, key_type: str) -> set[str]:
        """Names of the data files there are now, by listing folders only."""
        files = self.spark.read.schema(f"`{self.key}` {key_type}").parquet(self.data).inputFiles()
        return {unquote(name.rsplit("/", 1)[1]) for name in files}

    def refresh(self, key_type: str) -> int:
        """Add the files that are not in the index yet; returns how many."""
        new = self.present_files(key_type)
        if workspace.path_exists(self.spark, f"{self.path}/files"):
            new -= {r["file"] for r in self.spark.read.parquet(f"{self.path}/files").collect()}
        if not new:
            return 0
        rows = self.spark.read.schema(f"`{self.key}` {key_type}").parquet(self.data).where(
            F.col("_metadata.file_name").isin(list(new)) & F.col(self.key).isNotNull())
        keys = rows.select(self.key, F.col("_metadata.file_name").alias("file"),
                           buckets_for(F.col("_metadata.file_size")).alias("buckets"))
        bits = with_bits(keys, self.key).groupBy("file", "buckets", "bucket").agg(
            F.bitmap_construct_agg("at").alias("bits"), F.min(self.key).alias("low"), F.max(self.key).alias("high"))
        bits.write.mode("append").parquet(f"{self.path}/bits")
        # Written last: a file whose bits were not all stored is read again, and doubled bits do no harm.
        self.spark.createDataFrame([(name,) for name in sorted(new)], "file STRING").coalesce(1).write.mode(
            "append").parquet(f"{self.path}/files")
        return len(new)

    def candidates(self, keys: DataFrame) -> DataFrame:
        """Pairs of a key and the name (``file``) of an indexed file that may hold it.

        ``keys`` has a column named like the indexed one; NULLs are in no file.
        """
        bits = self.spark.read.parquet(f"{self.path}/bits")
        sizes = [r["buckets"] for r in bits.select("buckets").distinct().collect()]  # powers of two, so few
        wanted = keys.select(F.col(self.key).cast(bits.schema["low"].dataType).alias(self.key)).where(
            F.col(self.key).isNotNull()).distinct()
        wanted = with_bits(wanted.withColumn("buckets", F.explode(F.lit(sizes or [1]))), self.key)
        hits = (bits.join(wanted, ["buckets", "bucket"])
                .where(F.expr(BIT_IS_SET) & F.col(self.key).between(F.col("low"), F.col("high"))))
        found = hits.groupBy(self.key, "file").agg(F.count_distinct("seed").alias("seeds"))
        return found.where(F.col("seeds") == len(SEEDS)).select(self.key, "file")

    def files_with(self, keys: DataFrame) -> list[str]:
        """Names of the indexed files that may hold one of ``keys``."""
        return [r["file"] for r in self.candidates(keys).select("file").distinct().collect()]

"""Counting each document's tokens in flat token files that have no index.

A file is nothing but token ids, with an end-of-document id after each document.
Files of any size are read in blocks, each searched for the end id at once; a
document that runs over several blocks is put together by a running maximum of
the last end before each block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.llm.scratch import stage


def token_counts(spark: SparkSession, folder: str, end_id: int, id_type: str = "<u2",
                 block_tokens: int = 4 << 20) -> DataFrame:
    """``file``, ``position`` (from 0) and ``n_tokens`` of each document in the files of ``folder``.

    The end id is not counted; two in a row enclose an empty document.  Tokens
    after the last end id are a document of their own.  Empty files hold none.
    ``folder`` may be in any store that both Spark and Arrow can open.
    """
    width = np.dtype(id_type).itemsize
    files = spark.read.format("binaryFile").load(folder).where(f"length >= {width}").select("path", "length")
    blocks = files.select("path", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.expr(f"(length div {width} - 1) div {block_tokens}"))).alias("block"))
    n_blocks = blocks.count()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for path, length, block in rows.itertuples(index=False):
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
                start = block * block_tokens
                n = min(block_tokens, length // width - start)
                with store.open_input_file(name) as f:
                    f.seek(start * width)
                    ids = np.frombuffer(f.read(n * width), id_type)
                ends = np.flatnonzero(ids == end_id)
                if start + n == length // width and ids[-1] != end_id:
                    ends = np.append(ends, n)
                yield pd.DataFrame({"path": [path], "block": [block], "n_ends": [len(ends)],
                                    "first_end": [int(ends[0]) + start if len(ends) else None],
                                    "last_end": [int(ends[-1]) + start if len(ends) else None],
                                    "inner": [(np.diff(ends) - 1).astype(np.int64)]}).astype(
                                        {"first_end": "Int64", "last_end": "Int64"})

    found = stage(blocks.repartition(max(1, n_blocks)).mapInPandas(
        search, "path string, block long, n_ends long, first_end long, last_end long, inner array<long>"), "token-blocks")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    joined = found.select("path", "block", "first_end", F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)).alias("before"),
                          (F.coalesce(F.max("last_end").over(earlier), F.lit(-1)) + 1).alias("begin"))
    lengths = F.concat(F.array(F.col("first_end") - F.col("begin")), F.col("inner"))
    return (found.select("path", "block", "inner").join(joined.where("first_end IS NOT NULL"), ["path", "block"])
            .select("path", "before", F.posexplode(lengths).alias("nth", "n_tokens"))
            .select(F.col("path").alias("file"), (F.col("before") + F.col("nth")).alias("position"), "n_tokens"))

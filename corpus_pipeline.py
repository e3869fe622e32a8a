"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  All but the last
return them with the columns they came with, whatever these are called.  Texts
count whole, however long; an empty table passes every stage as one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.llm import language, packing, quality, simhash, substrings
from lanewise.llm.scratch import stage
from lanewise.tables_dir import read

#: Standard deviations below what is usual in its likeliest language from which a text counts as in another one.
STRANGE = -5.5


def judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` whose ``text`` meets ``condition`` on the columns that ``judge`` adds."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document")
    kept = judge(docs.select(others, "text")).where(condition)
    return kept.select([F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach.

    Missing texts and those without letters go, as do texts that no learned language makes likely.
    """
    model = language.fit_on(docs, language.vocabulary_path())
    return judged(docs, lambda texts: language.identify(texts, model),
                  f"lang_pred != '{language.UNKNOWN}' AND lang_score >= 0.5 AND lang_usual >= {STRANGE}")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good text; a missing text is judged as an empty one."""
    model = quality.fit_on(docs, read(spark, tables_dir, "labels"))
    return judged(docs, lambda texts: quality.rate(texts, model), "quality_score >= 0.3")


def no_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies, by ``doc_id``.

    Rows with that id all stay, but of those with equal fingerprints only one.  Documents without an id are all kept.
    """
    # Rows that share an id are told apart by their texts' CRC-32.
    keyed = docs.select(F.col("doc_id").alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(-1)).alias("key"))
    marks = simhash.near_duplicates(keyed.select("document.doc_id", "document.text", "key"), keep=("key",))
    first = F.min("key").over(Window.partitionBy("doc_id", "fingerprint"))
    later = marks.withColumn("first", first).where("doc_id > component_id OR key > first").select(F.col("doc_id").alias("id"), "key")
    kept = keyed.join(later.distinct(), ["id", "key"], "left_anti")
    again = F.row_number().over(Window.partitionBy("id", "key").orderBy("id"))
    return kept.withColumn("again", again).where("again = 1 OR id IS NULL").select("document.*")


def no_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one holds.

    Those left empty go, and so do missing texts; ``n_chars``, where there is one, is counted anew.
    """
    kept = substrings.without_repeats(docs).where("text != ''")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select([F.col(f"`{c}`") for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of the documents and their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", no_near_duplicates),
    ("repeated passages", no_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = read(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

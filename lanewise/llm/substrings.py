"""Removing long passages that an earlier document already holds, exactly, however many documents share them.

Texts are recompressed: runs of a word and then, round by round, pairs of
neighbours get new names.  A name is a hash of what it stands for and so the
same in every document, and whether two neighbours pair up depends on them
alone, so equal passages get equal names but near their ends.  For every name it
is known which words it depends on.  Each window of words is filed under the
highest name that the window alone determines; only windows whose name occurs
in several documents can repeat, and only these are compared in full.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from lanewise.llm.hashing import Stretches, mixed
from lanewise.llm.scratch import stage
from lanewise.tables_dir import read

ROUNDS = 9
#: Words named at a time, unless one text has more.
BATCH = 200_000
WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
KEY = ["doc_id", "text_key"]


def word_hashes(text: str) -> np.ndarray:
    words = text.encode("utf-8", "replace").split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def rounds(words: np.ndarray, doc: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """After each round the names and, for each, the first and last-but-one-past word it depends on.

    What depends on a neighbour beyond the document's ends reaches beyond them.
    """
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(words))
    names, first, last, doc = mixed(words[start], end - start), start - 1, end + 1, doc[start]
    yield names, first, last
    for turn in range(1, ROUNDS):
        leads = mixed(names, turn) >> np.uint64(63) == 1
        same = doc[1:] == doc[:-1]
        pairs = np.flatnonzero(leads[:-1] & ~leads[1:] & same)
        names, older = names.copy(), first
        names[pairs] = mixed(names[pairs], names[pairs + 1])
        first, last = first.copy(), last.copy()
        # A leading name looks at what follows it, any other at what precedes it.
        first[1:] = np.where(~leads[1:] & same, older[:-1], first[1:])
        last[:-1] = np.where(leads[:-1] & same, last[1:], last[:-1])
        kept = np.ones(len(names), bool)
        kept[pairs + 1] = False
        names, first, last, doc = names[kept], first[kept], last[kept], doc[kept]
        yield names, first, last


def filed_windows(texts: list[np.ndarray], window: int) -> pd.DataFrame:
    """Stretches of consecutive windows filed under one name: text number, first window, how many, name and content."""
    sizes = np.array([len(t) for t in texts])
    words, doc = np.concatenate(texts), np.repeat(np.arange(len(texts)), sizes)
    begins = np.cumsum(sizes) - sizes
    at = np.arange(len(words))
    at = at[at + window <= np.repeat(begins + sizes, sizes)]
    chosen, name = np.full(len(at), -1, np.int64), np.zeros(len(at), np.uint64)
    open_ = np.arange(len(at))
    for turn, (names, first, last) in reversed(list(enumerate(rounds(words, doc)))):
        found = np.searchsorted(first, at[open_])
        fits = found < len(first)
        fits[fits] = last[found[fits]] <= at[open_[fits]] + window
        own = open_[fits]
        chosen[own], name[own] = found[fits] * ROUNDS + turn, names[found[fits]]
        open_ = open_[~fits]
    stretch = Stretches(words)
    # Windows that determine no name, as within a long run of one word, are filed under their content.
    name[open_] = stretch(at[open_], at[open_] + window)
    new = np.ones(len(at), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (name[1:] != name[:-1]) | (at[1:] != at[:-1] + 1)
    start = np.flatnonzero(new)
    n = np.diff(np.append(start, len(at)))
    content = np.where(chosen[start] < 0, name[start], stretch(at[start], at[start] + n - 1 + window))
    text = doc[at[start]]
    return pd.DataFrame({"text": text, "first": (at[start] - begins[text]).astype(np.int32), "n": n.astype(np.int32),
                         "name": name[start].view(np.int64), "content": content.view(np.int64)})


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per document (``doc_id``, ``text_key``) its ``spans``: (first, n) windows that also stand in one of smaller id.

    Documents without such a window are left out, as are those without an id.
    ``text_key`` is the CRC-32 of the text and tells rows apart that share an id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            held, size = [], 0
            for i, (doc, text) in enumerate(zip(rows["doc_id"], rows["text"])):
                words = word_hashes(text)
                if len(words) >= window:
                    held.append((doc, crc32(text.encode("utf-8", "replace")), words))
                    size += len(words)
                if held and (size > BATCH or i == len(rows) - 1):
                    found = filed_windows([w for _, _, w in held], window)
                    ids, keys = (np.array([h[k] for h in held], np.int64)[found.pop("text") if k else found["text"]]
                                 for k in (0, 1))
                    yield found.assign(doc_id=ids, text_key=keys)
                    held, size = [], 0

    filed = stage(docs.mapInPandas(file, "first int, n int, name long, content long, doc_id long, text_key long"), "windows")
    names = filed.groupBy("name").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    shared = stage(filed.join(stage(names.select("name"), "names"), "name"), "shared-windows")
    # The first document with a stretch of windows stands for all with the same.
    leaders = stage(shared.groupBy("name", "content").agg(F.min("doc_id").alias("leader")), "stretches")
    ranked = stage(shared.join(leaders, ["name", "content"]), "ranked-windows")
    whole = ranked.where("doc_id > leader").select(*KEY, "first", "n")
    # Stretches of one name that differ may still share windows: compare their leaders' windows one by one.
    several = leaders.groupBy("name").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b")
    unsure = ranked.where("doc_id = leader").join(stage(several.select("name"), "names"), "name")
    unsure = unsure.groupBy(*KEY).agg(F.collect_list(F.struct("first", "n")).alias("spans"))

    def hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for doc, key, text, spans in rows[[*KEY, "text", "spans"]].itertuples(index=False):
                words = word_hashes(text)
                at = np.unique(np.concatenate([np.arange(s["first"], s["first"] + s["n"]) for s in spans]))
                one, two = (Stretches(words, lane)(at, at + window).view(np.int64) for lane in (0, 1))
                yield pd.DataFrame({"doc_id": doc, "text_key": key, "first": at.astype(np.int32), "one": one, "two": two})

    texts = docs.withColumn("text_key", F.crc32(F.col("text").cast("binary")))
    single = stage(texts.join(stage(unsure, "unsure-windows"), KEY).mapInPandas(
        hash_windows, "doc_id long, text_key long, first int, one long, two long"), "single-windows")
    least = stage(single.groupBy("one", "two").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b"),
                  "window-leaders")
    single = single.join(least, ["one", "two"]).where("doc_id > a").select(*KEY, "first", F.lit(1).alias("n"))
    return whole.unionByName(single).groupBy(*KEY).agg(F.collect_list(F.struct("first", "n")).alias("spans"))


def kept_words(text: str | None, spans: list | None, window: int) -> tuple[list[bytes], int]:
    """The words outside all spans, each with the white space after it, and how many words there were."""
    words = WORD.findall((text or "").encode("utf-8", "replace"))
    if spans is None:
        return words, len(words)
    covered = np.zeros(len(words) + 1, np.int64)
    for s in spans:
        covered[s["first"]] += 1
        covered[s["first"] + s["n"] - 1 + window] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)], len(words)


def _with_spans(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``text``, ``row`` (all columns of ``docs``) and the repeated ``spans`` or NULL."""
    spans = stage(repeated_windows(docs, window), "spans").withColumnRenamed("doc_id", "id")
    docs = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    same = (F.col("doc_id") == F.col("id")) & (F.crc32(F.col("text").cast("binary")) == F.col("text_key"))
    return docs.join(spans, same, "left").select("doc_id", "row", "text", "spans")


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with every word cut from ``text`` that stands in a window some document of smaller id also holds.

    Texts that change keep the white space after each word left; other rows,
    NULL and empty texts among them, stay as they are.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [t if s is None else b"".join(kept_words(t, s, window)[0]).decode()
                     for t, s in zip(rows.column("text").to_pylist(), rows.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    joined = _with_spans(docs, window)
    done = joined.mapInArrow(cut, StructType([joined.schema["row"], joined.schema["text"]]))
    return done.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def corpus_repeats(spark: SparkSession, tables_dir: str, window: int = 50) -> DataFrame:
    """Per document its words, how many repeat an earlier document, and the SHA-256 of the words kept."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for doc, text, spans in rows[["doc_id", "text", "spans"]].itertuples(index=False):
                kept, n = kept_words(text, spans, window)
                found.append((doc, n, n - len(kept), hashlib.sha256(b" ".join(w.rstrip(b" \t\n\r\x0b\x0c") for w in kept)).hexdigest()))
            yield pd.DataFrame(found, columns=["doc_id", "n_words", "n_removed", "kept_sha256"]).astype({"doc_id": "Int64"})

    return _with_spans(docs, window).drop("row").mapInPandas(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")

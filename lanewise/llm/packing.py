"""Packing tokenised documents into fixed-length training sequences.

Only lengths matter to packing, and there are at most as many lengths as a
sequence has tokens.  So the plan is made once, on the number of pieces of each
length, and says how many sequences get which lengths; every piece then finds
its place by its rank among the pieces of its length.  The plan first fixes
sets that provably dominate every alternative (Martello and Toth), then packs
the rest best-fit, longest first.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.llm.fragments import encoder, read_tokenizer
from lanewise.llm.scratch import stage
from lanewise.tables_dir import read

#: Groups in which pieces are ranked, for each shuffle partition; a length has its share of them, so none is a hot key.
GROUPS = 4


def dominating_sets(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Take from ``counts`` the (times, lengths) sets that some optimal packing contains.

    A piece alone or with one partner dominates all other sets with that piece if
    whatever else could join it fits into the partner's place.
    """
    fixed = []
    for longest in sorted(counts, reverse=True):
        while counts.get(longest):
            room = size - longest
            there = sorted(k for k, n in counts.items() if n - (k == longest) > 0 and k <= room)
            if not there:
                fixed.append((counts.pop(longest), [longest]))
                break
            partner = there[-1]
            low = there[0]
            next_low = low if counts[low] - (low == longest) > 1 else (there[1] if len(there) > 1 else size)
            if partner != room and low + next_low <= room:
                triple = 3 * low <= room
                if triple or max((a + there[i - 1] for a in there if (i := bisect_left(there, room - a + 1))),
                                 default=0) > partner:
                    break
            times = counts[longest] // 2 if partner == longest else min(counts[longest], counts[partner])
            fixed.append((times, [longest, partner]))
            for k in (longest, partner):
                counts[k] -= times
                if not counts[k]:
                    del counts[k]
    return fixed


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Pack longest first, each piece into the fullest sequence that holds it, equal sequences together."""
    rooms: list[int] = []
    bins: dict[int, list[list]] = {}

    def put(times: int, lengths: list[int]) -> None:
        room = size - sum(lengths)
        if room not in bins:
            bins[room] = []
            insort(rooms, room)
        bins[room].append([times, lengths])

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = size // length
                if left >= each:
                    put(left // each, [length] * each)
                if left % each:
                    put(1, [length] * (left % each))
                break
            room = rooms[at]
            times, lengths = bins[room].pop()
            if times > left:
                bins[room].append([times - left, lengths])
            if not bins[room]:
                del bins[room], rooms[at]
            put(min(times, left), [*lengths, length])
            left -= min(times, left)
    return [(times, lengths) for same in bins.values() for times, lengths in same]


def plan_sequences(counts: dict[int, int], size: int) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, first sequence, pieces a sequence, offset of the first)."""
    counts = {k: n for k, n in counts.items() if n}
    patterns = dominating_sets(counts, size) + best_fit(counts, size)
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, lengths in patterns:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            places.setdefault(length, []).append((used.get(length, 0), sequence, each, offset))
            used[length] = used.get(length, 0) + times * each
            offset += each * length
        sequence += times
    return {k: np.array(v, np.int64) for k, v in places.items()}


def cut_pieces(docs: DataFrame, tokenizer_path: str, size: int, end_id: int) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those longer than ``size``.

    Only the first piece of a document may then be shorter than ``size``.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = encoder(tokenizer)
        for rows in batches:
            out = []
            for doc, text in zip(rows["doc_id"], rows["text"]):
                ids = np.append(codec.encode(text), np.uint32(end_id)).astype("<u4")
                ends = [*range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                for i, (a, b) in enumerate(zip([0, *ends], ends)):
                    out.append((doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            made = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield made.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Give each row of ``pieces`` (``doc_id``, ``piece``, a ``length`` of 1 to ``size``) a ``sequence_id`` and an ``offset``.

    All pieces are packed together, whatever task they come from.  Repeated rows
    are packed as often as they occur; an empty table stays empty.  Columns of
    ``pieces`` with the two new names are replaced, all others stay.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Full pieces need no partner and no rank: each is a sequence of its own, numbered below zero.
    full = pieces.where(F.col("length") == size).withColumns(
        {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    rest = pieces.where(F.col("length") < size)
    counts = {r["length"]: r["count"] for r in rest.groupBy("length").count().collect()}
    most = GROUPS * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = np.array([1 + counts.get(k, 0) * most // max(1, sum(counts.values())) for k in range(size)])
    begin = np.cumsum(groups) - groups
    group = F.element_at(F.lit(begin.tolist()), F.col("length").cast("int") + 1) + F.pmod(
        F.xxhash64("doc_id", "piece"), F.element_at(F.lit(groups.tolist()), F.col("length").cast("int") + 1))
    row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns])
    rest = rest.select(row.alias("row"), "length", group.alias("group"))
    # One row for each group: at most a few for each partition, and one for each length.
    held = np.zeros(int(groups.sum()), np.int64)
    for r in rest.groupBy("group").count().collect():
        held[r["group"]] = r["count"]
    before = np.cumsum(held) - held
    first = before - np.repeat(before[begin], groups)
    places = plan_sequences(counts, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            length, group, rank = (rows.column(c).to_numpy() for c in ("length", "group", "rank"))
            rank = first[group] + rank - 1
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for k in np.unique(length):
                own, table = np.flatnonzero(length == k), places[k]
                place = table[np.searchsorted(table[:, 0], rank[own], "right") - 1]
                nth = rank[own] - place[:, 0]
                sequence[own] = place[:, 1] + nth // place[:, 2]
                offset[own] = place[:, 3] + nth % place[:, 2] * k
            yield pa.record_batch({"row": rows.column("row"), "sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    ranked = rest.withColumn("rank", F.row_number().over(
        Window.partitionBy("group").orderBy("row.doc_id", "row.piece", F.xxhash64("row"))))
    placed = ranked.mapInArrow(run, StructType([rest.schema["row"]]).add("sequence_id", "long").add("offset", "long"))
    return full.unionByName(placed.select(*[F.col(f"row.`{c}`") for c in pieces.columns], "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences; a missing text is an empty one.

    A text of any length is tokenised whole. Repeated rows are packed as often as they occur, an empty table gives no rows.
    """
    return pack(stage(cut_pieces(docs, tokenizer_path, size, end_id), "pieces"), size)


def packed_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of 2048 tokens with the byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))

"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Sorted fingerprints are a binary trie: a node is a stretch that shares a prefix.
Pairs of nodes are walked down together, counting the bits in which their
prefixes differ, and dropped once these are too many.  The trie is cut into
subtrees of bounded size, and a fingerprint visits only those within reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lanewise.llm.components import components, local_roots
from lanewise.llm.scratch import stage
from lanewise.llm.texts import with_computed
from lanewise.tables_dir import read

#: Bits by which fingerprints are counted to lay out subtrees: at most 2**16 counts reach the driver.
COUNTED_BITS = 16
SUBTREES, LEAST_ROWS, MOST_ROWS = 64, 1024, 1 << 16
#: Node pairs walked at a time, and pairs of fingerprints few enough to compare at once.
WALKED, COMPARED = 1 << 18, 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles.

    Words are split at ASCII white space with A-Z lower-cased; a text with fewer
    words than a shingle is one shingle, and one without words has no bit set.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = [b" ".join(x) for x in zip(*(words[i:] for i in range(shingle)))] or [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(r, 42) for r in runs), np.uint64, len(runs))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def linked(left: np.ndarray, right: np.ndarray, most: int, masks: np.ndarray | None = None) -> Iterator[tuple]:
    """Index pairs of two sorted arrays of 64-bit prefixes that differ in at most ``most`` bits.

    ``masks`` say which bits of ``right`` count, where it holds prefixes of
    different lengths that do not contain each other.
    """
    todo = [np.array([[0], [len(left)], [0], [len(right)], [0], [0]], np.int64)]
    while todo:
        nodes = todo.pop()
        if nodes.shape[1] > WALKED:
            half = nodes.shape[1] // 2
            todo += [nodes[:, :half], nodes[:, half:]]
            continue
        a, b, c, d, depth, bits = nodes
        small = ((b - a) * (d - c) <= COMPARED) | (depth == 64) | ((d - c == 1) if masks is not None else False)
        if small.any():
            yield from _compared(left, right, most, masks, nodes[:, small])
            a, b, c, d, depth, bits = nodes = nodes[:, ~small]
        if not nodes.shape[1]:
            continue
        bit = np.uint64(1) << (63 - depth).astype(np.uint64)
        # Where the one-branch begins: the first value from the node's prefix followed by a one.
        middle = [lo + _first_one(values, lo, hi, bit) for values, lo, hi in ((left, a, b), (right, c, d))]
        parts = []
        for one in (0, 1):
            for other in (0, 1):
                ends = (middle[0], b) if one else (a, middle[0])
                ends += (middle[1], d) if other else (c, middle[1])
                parts.append(np.stack([*ends, depth + 1, bits + (one != other)]))
        parts = np.concatenate(parts, axis=1)
        todo.append(parts[:, (parts[0] < parts[1]) & (parts[2] < parts[3]) & (parts[5] <= most)])


def _first_one(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: np.ndarray) -> np.ndarray:
    wanted = (values[lo] & ~(bit | (bit - np.uint64(1)))) | bit
    return np.minimum(np.maximum(np.searchsorted(values, wanted), lo), hi) - lo


def _compared(left, right, most, masks, nodes) -> Iterator[tuple]:
    a, b, c, d = nodes[:4]
    sizes = (b - a) * (d - c)
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), 1 << 22), "right")
    for i, j in zip(cuts, [*cuts[1:], len(sizes)]):
        if i == j:
            continue
        own, n = np.repeat(np.arange(i, j), sizes[i:j]), sizes[i:j]
        nth = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
        wide = (d - c)[own]
        x, y = a[own] + nth // wide, c[own] + nth % wide
        apart = left[x] ^ right[y]
        near = np.bitwise_count(apart if masks is None else apart & masks[y]) <= most
        if near.any():
            yield x[near], y[near]


def lay_out(counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Subtrees that cover the trie: sorted prefixes (left-aligned) and masks, split where fingerprints are many."""
    rows = np.zeros(1 << COUNTED_BITS, np.int64)
    rows[list(counts)] = list(counts.values())
    before = np.concatenate([[0], np.cumsum(rows)])
    most = min(MOST_ROWS, max(LEAST_ROWS, int(before[-1]) // SUBTREES))
    found, todo = [], [(0, 0)]
    while todo:
        prefix, depth = todo.pop()
        width = 1 << (COUNTED_BITS - depth)
        if before[(prefix + 1) * width] - before[prefix * width] > most and depth < COUNTED_BITS:
            todo += [(2 * prefix, depth + 1), (2 * prefix + 1, depth + 1)]
        else:
            found.append((prefix << (64 - depth), (1 << 64) - (1 << (64 - depth))))
    found.sort()
    return np.array([p for p, _ in found], np.uint64), np.array([m for _, m in found], np.uint64)


def similar_fingerprints(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``print``, signed) within ``most_bits`` bits.

    Within a subtree only a spanning set of the links is kept, so a dense group
    of near copies costs as many rows as it has fingerprints.
    """
    counts = (prints.groupBy(F.shiftrightunsigned("print", 64 - COUNTED_BITS).alias("prefix")).count().collect())
    roots, masks = lay_out({r["prefix"]: r["count"] for r in counts})

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values = np.sort(rows["print"].to_numpy().view(np.uint64))
            home = np.searchsorted(roots, values, "right") - 1
            for x, y in linked(values, roots, most_bits, masks):
                # A pair from two subtrees meets in the first of them.
                x, y = x[y <= home[x]], y[y <= home[x]]
                yield pd.DataFrame({"subtree": y.astype(np.int32), "print": values[x].view(np.int64)})

    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(rows["print"].to_numpy().view(np.uint64))
        own = np.flatnonzero(values & masks[key[0]] == roots[key[0]])
        found = np.arange(len(values))
        if len(own):
            for x, y in linked(values, values[own], most_bits):
                found = local_roots(len(values), x, own[y], found)
        moved = np.flatnonzero(found != np.arange(len(values)))
        return pd.DataFrame({"a": values[moved].view(np.int64), "b": values[found[moved]].view(np.int64)})

    spread = prints.select("print").mapInPandas(visits, "subtree int, print long")
    return spread.groupBy("subtree").applyInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, most_bits: int = 2, shingle: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable, for each row.

    Texts without words share the fingerprint zero.  Rows without an id keep
    their fingerprint and get the smallest id of their group, or NULL.  Repeated
    rows and rows that share an id each get their own; texts count whole, however
    long; an empty table gives no rows.  The columns ``keep`` of ``docs`` follow.
    """
    marks = with_computed(docs.select(F.col("doc_id").cast("long"), "text", *keep), lambda texts: [
        (int(np.uint64(fingerprint(t, shingle)).astype(np.int64)),) for t in texts], {"print": pa.int64()}, keep=["doc_id", *keep])
    marked = stage(marks, "fingerprints")
    prints = stage(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(similar_fingerprints(prints, most_bits))
    named = prints.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    named = stage(named, "fingerprint-groups")
    smallest = stage(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "group-ids")
    named = stage(named.join(smallest, "component").select("print", "component_id"), "fingerprint-ids")
    return marked.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", *keep)


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose fingerprints of three-word shingles chain by two bits or fewer."""
    return near_duplicates(read(spark, tables_dir, "documents"))

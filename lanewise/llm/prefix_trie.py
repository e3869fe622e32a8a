"""The trie of turn prefixes that conversations share, and the tokens that storing each prefix once would save.

Turns become 128-bit ids.  Conversations are dealt into ranges of their id
sequences, so that all which share a prefix stand together, and equal ones are
dealt by ``conv_id``.  Each range is sorted in padded matrices of ids; a node
begins wherever a column, or one before it, changes.  Only the nodes on the path
of a range's first or last conversation can go on in another range: those, a few
for each range, are put together at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.llm.scratch import stage

#: Turns of a conversation that one padded matrix holds; longer ones go on in the next.
COLUMNS = 16
NODE = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "words long, turn_id binary, path binary, parent_path binary, ends string, ends_sha256 string")
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "turn_id"]


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """Per ``conv_id`` its ``turns`` in order of ``turn`` (NULL first, ties by id): each an ``id`` and its number of ``words``.

    ``id`` is the MD5 of role and text; a missing role or text is an empty one.  Rows without a
    ``conv_id`` belong to no conversation.  One task holds the ids of a conversation, not its texts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("id"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    grouped = conversations.where("conv_id IS NOT NULL").select("conv_id", turn.alias("t")).groupBy("conv_id")
    return grouped.agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["id"], t["words"])).alias("turns"))


class Sorted:
    """Conversations of one range in the order of their id sequences, equal ones by ``conv_id``."""

    def __init__(self, conv_id: np.ndarray, lengths: np.ndarray, ids: np.ndarray, words: np.ndarray):
        self.first = np.cumsum(lengths) - lengths
        self.ids, self.words, self.lengths = ids, words, lengths
        self.ranks = np.unique(ids.view("S16"), return_inverse=True)[1] + 1
        order = np.argsort(conv_id, kind="stable")
        for start in reversed(range(0, int(lengths.max()), COLUMNS)):
            longer = lengths[order] > start
            rows = order[longer]
            order = np.concatenate([order[~longer], rows[np.lexsort(self.padded(rows, start).T[::-1])]])
        self.conv_id, self.lengths, self.first = conv_id[order], lengths[order], self.first[order]

    def padded(self, rows: np.ndarray, start: int) -> np.ndarray:
        """Ranks of the turn ids from ``start`` on, one row a conversation, 0 where it has ended."""
        at = np.arange(start, start + COLUMNS)
        there = at < self.lengths[rows, None]
        matrix = np.zeros(there.shape, np.int64)
        matrix[there] = self.ranks[(self.first[rows, None] + at)[there]]
        return matrix

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth the conversations that reach it, and which of these begin a node."""
        changed = np.zeros(len(self.conv_id), bool)
        yield np.arange(len(changed)), np.array([0])
        for start in range(0, int(self.lengths.max()), COLUMNS):
            rows = np.flatnonzero(self.lengths > start)
            matrix = self.padded(rows, start)
            new = np.ones(matrix.shape, bool)
            new[1:] = matrix[1:] != matrix[:-1]
            # A shorter conversation between two others parts them before this matrix begins.
            new[1:, 0] |= changed[rows[1:]] | (np.diff(rows) > 1)
            np.logical_or.accumulate(new, axis=1, out=new)
            changed[rows] = new[:, -1]
            for column in range(COLUMNS):
                reach = matrix[:, column] > 0
                if not reach.any():
                    return
                yield rows[reach], np.flatnonzero(new[reach, column])


def digest(ends: str) -> str:
    return hashlib.sha256(ends.encode()).hexdigest()


def path_ids(turns: np.ndarray) -> list[bytes]:
    """A name for each prefix of a sequence of turn ids, the empty one included."""
    paths = [b"root"]
    for turn in turns:
        paths.append(hashlib.md5(paths[-1] + turn.tobytes()).digest())
    return paths


def range_nodes(rows: Sorted) -> pd.DataFrame:
    """The nodes of one range; those that may go on in another have a ``path`` and count only closed nodes below them."""
    n, last = len(rows.conv_id), len(rows.conv_id) - 1
    paths = [path_ids(rows.ids[rows.first[i]:rows.first[i] + rows.lengths[i]]) for i in (0, last)]
    levels, made = list(rows.levels()), []
    least = np.zeros(n, np.int64)
    above = np.full(n, None, object)  # path of the open node that holds a conversation one level up
    for depth, (there, begin) in enumerate(levels):
        size = np.diff(np.append(begin, len(there)))
        heads, ending = there[begin], np.add.reduceat(rows.lengths[there] == depth, begin, dtype=np.int64)
        node = pd.DataFrame({"depth": depth, "conv_id": np.minimum.reduceat(rows.conv_id[there], begin),
                             "parent_conv_id": least[heads], "n_convs": size, "parent_path": above[heads]})
        turn = rows.first[heads] + depth - 1
        node["words"] = rows.words[turn] if depth else 0
        node["turn_id"] = [t.tobytes() for t in rows.ids[turn]] if depth else None
        path = np.full(len(begin), None, object)
        if there[-1] == last:
            path[-1] = paths[1][depth]
        if there[0] == 0:
            path[0] = paths[0][depth]
        node["path"] = path
        # Sorting put the conversations that end here first, by conv_id.
        node["ends"] = [",".join(map(str, rows.conv_id[a:a + k].tolist())) for a, k in zip(heads.tolist(), ending.tolist())]
        least[there], above[there] = np.repeat(node["conv_id"].to_numpy(), size), np.repeat(path, size)
        made.append(node)
    leaves, saved, below = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for (there, begin), node in zip(reversed(levels), reversed(made)):
        closed, heads = node["path"].isna().to_numpy(), there[begin]
        node["n_children"] = np.add.reduceat(below[there], begin)
        longer = np.maximum.reduceat(rows.lengths[there], begin) > node["depth"].to_numpy()
        leaves[heads] += closed & ~longer
        saved[heads] += np.where(closed, (node["n_convs"] - 1) * node["words"], 0)
        node["n_leaves"], node["saved_tokens"] = np.add.reduceat(leaves[there], begin), np.add.reduceat(saved[there], begin)
        below[there] = 0
        below[heads] = closed
    nodes = pd.concat(made, ignore_index=True)
    closed = nodes["path"].isna()
    nodes["ends_sha256"] = [digest(e) if c else None for e, c in zip(nodes["ends"], closed)]
    nodes.loc[closed, "ends"] = None
    nodes.loc[nodes["parent_path"].notna() | (nodes["depth"] == 0), "parent_conv_id"] = None
    return nodes.astype({"parent_conv_id": "Int64"})


def joined_nodes(parts: pd.DataFrame) -> pd.DataFrame:
    """The nodes that several ranges hold parts of: one row for each ``path``, counts completed up to the root."""
    same = parts.groupby("path", sort=False)
    nodes = same.agg({"depth": "first", "conv_id": "min", "parent_path": "first", "n_convs": "sum", "n_children": "sum",
                      "n_leaves": "sum", "saved_tokens": "sum", "words": "first", "turn_id": "first"})
    at = {path: i for i, path in enumerate(nodes.index)}
    parent = [at.get(p) for p in nodes["parent_path"]]
    children, leaves, saved = nodes["n_children"].tolist(), [0] * len(nodes), [0] * len(nodes)
    own = ((nodes["n_convs"] - 1) * nodes["words"]).tolist()
    for i in np.argsort(-nodes["depth"].to_numpy(), kind="stable").tolist():
        leaves[i] += children[i] == 0
        saved[i] += own[i]
        if parent[i] is not None:
            children[parent[i]] += 1
            leaves[parent[i]] += leaves[i]
            saved[parent[i]] += saved[i]
    conv_id = nodes["conv_id"].tolist()
    nodes["parent_conv_id"] = pd.array([None if p is None else conv_id[p] for p in parent], "Int64")
    nodes["n_children"] = children
    nodes["n_leaves"] += leaves
    nodes["saved_tokens"] += saved
    return nodes.reset_index()


def joined_ends(parts: DataFrame) -> DataFrame:
    """The digest of each open node's ids, taken piece by piece in ``conv_id`` order, however long the list is."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, state = None, None
        for batch in batches:
            done = []
            for new, ends in zip(batch["path"], batch["ends"]):
                if new != path:
                    if path is not None:
                        done.append((path, state.hexdigest()))
                    path, state, between = new, hashlib.sha256(), ""
                if ends:
                    state.update((between + ends).encode())
                    between = ","
            yield pd.DataFrame(done, columns=["path", "ends_sha256"])
        if path is not None:
            yield pd.DataFrame([(path, state.hexdigest())], columns=["path", "ends_sha256"])

    first = F.substring_index("ends", ",", 1).try_cast("long")
    return parts.select("path", "ends").repartition("path").sortWithinPartitions("path", first).mapInPandas(
        run, "path binary, ends_sha256 string")


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns among ``sequences`` (``conv_id``, ``turns`` as ``turn_sequences`` gives them).

    ``conv_id`` is the smallest of the ``n_convs`` conversations that start with it, ``depth`` its number of turns,
    ``parent_conv_id`` the parent's ``conv_id`` (NULL for the root), ``n_children`` its children and ``n_leaves`` the
    childless nodes in its subtree, itself included. ``saved_tokens`` adds up, over the subtree, the words of a node's
    last turn for every conversation after the first. ``ends_sha256`` digests the ids of the conversations that end here,
    ascending and comma-joined. ``turn_id`` is the id of its last turn.

    Conversations without turns (NULL counts as none) end at the root. Each row is a conversation, so ids should not
    repeat. An empty table has no nodes, not even a root.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches)
        if not held.num_rows:
            return
        turns = held.column("turns").combine_chunks()
        flat = turns.flatten()
        ids = b"".join(flat.field("id").to_pylist())
        nodes = range_nodes(Sorted(held.column("conv_id").to_numpy(), turns.value_lengths().fill_null(0).to_numpy(),
                                   np.frombuffer(ids, "V16"), flat.field("words").to_numpy().astype(np.int64)))
        for at in range(0, len(nodes), 10_000):
            yield pa.RecordBatch.from_pandas(nodes[at:at + 10_000], schema, preserve_index=False)

    schema = to_arrow_schema(StructType.fromDDL(NODE))
    ids = F.col("turns")["id"]
    ranges = sequences.select("conv_id", "turns").repartitionByRange(ids, "conv_id")
    found = stage(ranges.mapInArrow(run, NODE), "trie-nodes")
    parts = found.where("path IS NOT NULL")
    # At most two paths for each range, so one task puts them together, and they are small enough to broadcast.
    open_nodes = stage(parts.drop("ends").groupBy().applyInPandas(
        lambda p: joined_nodes(p)[["path", *[c for c in RESULT if c != "ends_sha256"]]],
        "path binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, turn_id binary"), "open-nodes")
    parents = F.broadcast(open_nodes.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("_parent")))
    closed = found.where("path IS NULL").join(parents, "parent_path", "left")
    closed = closed.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
    return closed.select(RESULT).union(open_nodes.join(joined_ends(parts), "path").select(RESULT))

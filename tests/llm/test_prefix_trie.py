"""The prefix trie against one built turn by turn; conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from lanewise.llm.prefix_trie import prefix_nodes, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string, path string, words int"


def brute_force(turns: list[tuple]) -> set[tuple]:
    conversations: dict[int, list] = {}
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append(((turn is not None, turn or 0), (role or "", text or "")))
    members: dict[tuple, list[int]] = {}
    for conv_id, own in conversations.items():
        own = tuple(t for _, t in sorted(own, key=lambda t: t[0]))
        for depth in range(len(own) + 1):
            members.setdefault(own[:depth], []).append(conv_id)
        conversations[conv_id] = own

    rows = set()
    for prefix, ids in members.items():
        subtree = [p for p in members if p[:len(prefix)] == prefix]
        leaves = [p for p in subtree if not any(q[:-1] == p for q in subtree if q != ())]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in subtree if p)
        ends = ",".join(str(c) for c in sorted(ids) if conversations[c] == prefix)
        rows.add((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids),
                  sum(len(p) == len(prefix) + 1 for p in subtree), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_turns(n: int) -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for conv_id in range(n):
        # A third of all conversations are copies of one; one is far longer than the others.
        length = 3 if conv_id % 3 == 0 else 70 if conv_id == 7 else rng.randint(1, 5)
        for turn in range(length):
            text = "same words  here" if conv_id % 3 == 0 else rng.choice(["hello", "a b\tc", "", None, "é x"])
            rows.append((conv_id * 3, None if turn == 0 and conv_id % 5 == 0 else turn, rng.choice(["user", None]) if conv_id % 3 else "user", text, "p", 1))
    return rows + [(None, 1, "user", "no conversation", "p", 1)]


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_nodes_match_a_trie_built_turn_by_turn(spark, partitions):
    turns = made_up_turns(150)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefix_nodes(turn_sequences(spark.createDataFrame(turns, SCHEMA))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = brute_force(turns)
    assert {tuple(r)[:8] for r in found} == want and len(found) == len(want)


def test_conversations_without_turns_end_at_the_root(spark):
    rows = [(4, []), (2, None)]
    found = prefix_nodes(spark.createDataFrame(rows, "conv_id long, turns array<struct<id:binary,words:int>>")).collect()
    assert [tuple(r) for r in found] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest(), None)]


def test_an_empty_table_has_no_nodes(spark):
    assert prefix_nodes(turn_sequences(spark.createDataFrame([], SCHEMA))).count() == 0

"""Document fingerprints against whole sets of shingles; texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lanewise.llm import sketches


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def words(rng, n):
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 999)}" for _ in range(n))


def test_likeness_estimates_the_share_of_the_smaller_text(spark):
    rng = random.Random(1)
    pairs = []
    for held in (0, 200, 1000, 2000):
        small = words(rng, 2000).split()
        pairs.append((" ".join(small), words(rng, 9000) + " " + " ".join(small[:held])))
    pairs += [(None, ""), ("One\ttwo ", "one two"), ("", "one"), ("same " * 40, "SAME " * 900), ("one two three four", "one two three five")]
    table = spark.createDataFrame([(a, b, "x") for a, b in pairs], "a string, b string, fingerprint string")
    table = sketches.with_fingerprint(sketches.with_fingerprint(table, "a", "fa"), "b", "fb")
    rows = table.select("a", "b", "fingerprint", F.size("fa").alias("kept"), sketches.as_text("fa").alias("text"),
                        sketches.likeness("fa", "fb").alias("near")).collect()
    for row in rows:
        a, b = shingles(row["a"]), shingles(row["b"])
        want = len(a & b) / min(len(a), len(b)) if a and b else float(a == b)
        assert abs(row["near"] - want) < 0.08 and row["fingerprint"] == "x" and len(row["text"]) == 16 * row["kept"]
        assert (row["kept"] > 0) == bool(a) and row["kept"] <= max(1, len(a) // 5)


def test_fingerprints_of_parts_merge_into_that_of_the_whole(spark):
    rng = random.Random(2)
    rows = []
    for n in (0, 12, 300):
        text = words(rng, n).split()
        rows.append((" ".join(text[:n // 2 + 4]), " ".join(text[n // 2:]), " ".join(text)))
    table = spark.createDataFrame(rows, "a string, b string, whole string")
    for name in ("a", "b", "whole"):
        table = sketches.with_fingerprint(table, name, f"f{name}")
    assert table.where(sketches.merged("fa", "fb") != F.col("fwhole")).count() == 0


def test_other_columns_stay_and_an_empty_table_stays_empty(spark):
    table = spark.createDataFrame([("t", 1, None)], "text string, `a b` int, n int")
    found = sketches.with_fingerprint(table)
    assert found.columns == ["text", "a b", "n", "fingerprint"] and found.where("false").count() == 0

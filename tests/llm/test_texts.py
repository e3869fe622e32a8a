"""Operators on texts against plain-Python versions, on small rows with odd ones among them.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm import bpe, fragments, language, packing, quality, sampling, simhash, substrings

SCHEMA = "doc_id long, text string, n long, print string, spans string, score string, `a b` int"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, None, "x", "y", "z", i) for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, n):
    return " ".join(rng.choice(["the", "tide", "Rose", "over", "grey", "stones", "while", "gulls", "cried", "é1"])
                    + str(rng.randint(0, 40)) for _ in range(n))


def odd_texts():
    rng = random.Random(4)
    passage, long = sentence(rng, 60), sentence(rng, 3000)
    return [None, "", " \n\t", "one", "One", "two words", passage, passage, passage.upper(),
            sentence(rng, 30) + "\n" + passage + " " + sentence(rng, 20), sentence(rng, 5) + " " + passage + ".",
            long, long + " more", "word " * 130, "word " * 200 + "end", "a b " * 90, "x a b " + "a b " * 60,
            *[sentence(rng, 80) for _ in range(5)], "日本語 のテキスト", "\x00 nul", None]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_long_pieces_of_equal_ends_keep_their_own_ids(name):
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [one, one.translate({97: 98, 98: 97}), "a" * 8 + "b" * 9 + "a" * 8, "a" * 8 + "c" * 9 + "a" * 8, one]
    codec = fragments.FragmentEncoder(fragments.read_tokenizer(tokenizer(name)))
    assert [codec.encode(t).tolist() for t in texts] == [codec.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(max_size=60), st.text(
    "aAbsStTrReElLmMdDvV'’ \n\t\xa0　é́12.,!?|<>-_", max_size=40), st.sampled_from(["a<|endoftext|>b", "<|startoftext|> x"])))
def test_forced_boundaries_change_no_id(name, text):
    codec = fragments.encoder(fragments.read_tokenizer(tokenizer(name)))
    text = text.encode("utf-8", "replace").decode()
    assert codec.encode(text).tolist() == codec.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_short_texts_are_looked_up_together(name, monkeypatch):
    content = fragments.read_tokenizer(tokenizer(name))
    codec, library = fragments.FragmentEncoder(content), fragments.encoder(content).tokenizer
    texts = [*odd_texts(), "caf\xe9\xa0 au lait", "b", " b", "<|endoftext|>", "<|endoftext|>"]
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    sizes, look_up = [], codec.looked_up
    monkeypatch.setattr(codec, "looked_up", lambda group, cuts: sizes.append(len(group)) or look_up(group, cuts))
    for _ in range(2):
        assert [ids.tolist() for ids in codec.encode_all(texts)] == want
    assert len(sizes) <= 8 and sum(sizes) == 2 * sum(map(bool, texts))
    back = bpe.Decoder(content)
    for ids in [*want, [*range(library.get_vocab_size())], [5, 1 << 20, 6]]:
        assert back.decode(ids) == library.decode(ids, skip_special_tokens=False)
        assert back.decimals(np.array(ids, np.uint32)) == " ".join(map(str, ids))


def test_encoding_keeps_other_columns(spark):
    path = tokenizer("byte_bpe_50k.json")
    rows = bpe.encode(table(spark, odd_texts()), path).collect()
    for row, text in zip(sorted(rows, key=lambda r: r["doc_id"]), odd_texts()):
        assert bpe.decode(row["ids"], fragments.read_tokenizer(path)) == (text or "")
        assert row["print"] == "x" and row["a b"] == row["doc_id"] and row["n"] is None
    assert bpe.encode(table(spark, []), path).count() == 0


def connected(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(9)
    base = sentence(rng, 400).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 60, 3)]
    texts = odd_texts() + near
    prints = [simhash.fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    found = sorted(simhash.near_duplicates(table(spark, texts)).collect())
    assert [tuple(r) for r in found] == [(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, connected(len(texts), links)))]
    assert len(links) > 20 and simhash.near_duplicates(table(spark, [])).count() == 0


def test_linked_fingerprints_match_all_pairs():
    rng = np.random.default_rng(2)
    seeds = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 3000)).astype(np.uint64)
    values = np.unique(seeds[rng.integers(0, 40, 3000)] ^ flips[0] ^ flips[1])
    found = {(int(a), int(b)) for x, y in simhash.linked(values, values, 2) for a, b in zip(x, y)}
    assert found == set(map(tuple, np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 2).tolist()))


def brute_repeats(texts, window):
    seen, kept = set(), []
    for text in texts:
        words = (text or "").encode().split()
        runs = [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
        gone = {i + k for i, r in enumerate(runs) if r in seen for k in range(window)}
        kept.append([w for i, w in enumerate(words) if i not in gone])
        seen |= set(runs)
    return kept


@pytest.mark.parametrize("window", [50, 7])
def test_repeated_passages_match_all_windows(spark, window):
    texts = odd_texts()
    found = sorted(substrings.without_repeats(table(spark, texts), window).collect(), key=lambda r: r["doc_id"])
    assert [(r["text"] or "").encode().split() for r in found] == brute_repeats(texts, window)
    assert found[0]["text"] is None and found[2]["text"] == texts[2] and found[3]["spans"] == "y"
    assert substrings.without_repeats(table(spark, []), window).count() == 0


def test_packing_places_every_piece_once(spark):
    size = 64
    texts = odd_texts() * 3
    rows = packing.pack_documents(table(spark, texts), tokenizer("byte_bpe_50k.json"), size).collect()
    codec = fragments.encoder(fragments.read_tokenizer(tokenizer("byte_bpe_50k.json")))
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc, text in enumerate(texts):
        ids = np.append(codec.encode(text), np.uint32(0)).astype("<u4")
        pieces = sorted(by_doc[doc], key=lambda r: r["piece"])
        assert [p["length"] for p in pieces[1:]] == [size] * (len(pieces) - 1) and sum(p["length"] for p in pieces) == len(ids)
        assert all(zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes()) == p["ids_crc32"] for p in pieces)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    assert len(by_sequence) <= sum(r["length"] for r in rows) / size * 1.05 + 1
    assert packing.pack_documents(table(spark, []), tokenizer("byte_bpe_50k.json")).count() == 0


def fewest_bins(lengths, size):
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for room in set(bins):
            if room >= lengths[i]:
                rest = list(bins)
                rest.remove(room)
                place(i + 1, [*rest, room - lengths[i]])
        place(i + 1, [*bins, size - lengths[i]])

    place(0, [])
    return best


def test_dominating_sets_never_cost_a_sequence():
    rng = random.Random(1)
    for _ in range(150):
        size = rng.randint(6, 20)
        lengths = sorted((rng.randint(1, size) for _ in range(rng.randint(1, 8))), reverse=True)
        counts = {k: lengths.count(k) for k in set(lengths)}
        fixed = packing.dominating_sets(counts, size)
        rest = [k for k, n in sorted(counts.items(), reverse=True) for _ in range(n)]
        assert sum(t for t, _ in fixed) + fewest_bins(rest, size) == fewest_bins(lengths, size)


def labelled(spark, n=400):
    """Made-up texts in two invented languages; some carry a marked word, some are symbol noise."""
    rng, rows = random.Random(3), []
    for i in range(n):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(rng.choices(["ka", "to", "mi"] if i % 2 else ["strü", "wen", "gol"], k=rng.randint(1, 3))) for _ in range(60)]
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.7)
        if toxic:
            words[rng.randint(0, 59)] = "zorg" if i % 2 else "blarg"
        rows.append((i, " ".join(words if good else [w + "%%" for w in words]), lang, good, toxic))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    return docs, spark.createDataFrame([(r[0], r[3], r[4]) for r in rows], "doc_id long, quality int, toxic int"), rows


ODD = [None, "", "12 %", "ka" * 50_000, "ka to " * 70_000]


def test_languages_of_held_out_texts(spark):
    docs, _, rows = labelled(spark)
    model = language.fit_on(docs, language.vocabulary_path())
    found = language.identify(docs.where(sampling.fold("doc_id", 4) == 2), model).collect()
    assert found and all(r["lang_pred"] == rows[r["doc_id"]][2] for r in found)
    odd = [p for p, _, _ in model.predict([*ODD, "½ ² ٣ _", "Ⅻ kato"])]
    assert odd == ["und", "und", "und", "aa", "aa", "und", "aa"]
    assert language.fit_on(docs.limit(0), language.vocabulary_path()).predict(["text"]) == [("und", 0.0, 0.0)]
    strange = " ".join(["chrząszcz brzmi", "w trzcinie"] * 20)
    usual = [d for _, _, d in model.predict([rows[1][1], rows[2][1], strange, "strange"])]
    assert usual[0] > -0.5 and usual[1] > -0.5 and usual[2] < -1


def test_word_likelihood_sums_all_segmentations_of_whole_words():
    pieces = language.Pieces([b"a", b"b", b"ab", b"ba", b"abaabaabaaba"])
    chances = np.log([[0.1], [0.3], [0.02], [0.2], [0.38]])  # a, ab, the long one, b, ba
    long = "ab" * 40_000
    model = language.LanguageModel(["x"], pieces, chances, np.ones((1, 2)))
    found = model.word_scores(["aba", "abaabaabaaba", long, "a"])
    assert np.isclose(np.exp(found[0, 0]), 0.1 * 0.2 * 0.1 + 0.3 * 0.1 + 0.1 * 0.38)  # a.b.a, ab.a, a.ba
    assert np.isclose(np.exp(found[1, 0]), spelt("abaabaabaaba", {"a": 0.1, "ab": 0.3, "abaabaabaaba": 0.02, "b": 0.2, "ba": 0.38}))
    assert np.isfinite(found[2, 0]) and found[:, 1].tolist() == [3, 12, 80_000, 1]


def spelt(word, chances):
    return sum((p * spelt(word[len(k):], chances) for k, p in chances.items() if word.startswith(k)), float(not word))


def test_expected_pieces_add_up_to_every_segmentation():
    pieces = language.Pieces([b"a", b"b", b"ab", b"ba"])
    chances = np.log([0.1, 0.3, 0.2, 0.4])  # a, ab, b, ba
    found = pieces.within([b"aba", b"b"]).expected(chances, np.array([2.0, 3.0]))
    ways = {"a.b.a": 0.1 * 0.2 * 0.1, "ab.a": 0.3 * 0.1, "a.ba": 0.1 * 0.4}
    want = {p: 2 * sum(w * k.split(".").count(p) for k, w in ways.items()) / sum(ways.values()) for p in ("a", "ab", "b", "ba")}
    assert np.allclose(found, [want["a"], want["ab"], want["b"] + 3, want["ba"]])

"""Each stage of the corpus pipeline on odd rows, whole columns kept; all texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, n_chars int, quality_score string, lang_pred int, document string, "
          "sequence_id string, id int, key string, again string, `a.b` int")
SYLLABLES = {"aa": ["ka", "to", "mi", "lo"], "bb": ["strü", "wen", "gol", "be"]}


def prose(rng, lang, n=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def rows_of(texts):
    return [(i, t, lang, -1, "q", 7, "d", "s", 5, "k", "g", i) for i, (t, lang) in texts]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(8)
    texts = [(i, (prose(rng, lang), lang)) for i in range(300) for lang in [("aa", "bb")[i % 2]]]
    folder = str(tmp_path_factory.mktemp("tables"))
    bad = [(i, (" ".join(w + "%%" for w in t.split()), lang)) for i, (t, lang) in texts[::3]]
    texts = sorted(dict(texts) | dict(bad), key=lambda i: i) and [(i, dict(bad).get(i, v)) for i, v in texts]
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i, _ in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_unlearned_languages_and_texts_without_letters_go(spark, corpus):
    folder, texts = corpus
    strange = "chrząszcz brzmi w trzcinie i nikt nie wie dlaczego " * 5
    odd = [(900, (None, "aa")), (901, ("½ 12", "aa")), (902, (strange, None)), (903, (texts[1][1][0], None)), (903, (texts[1][1][0], None))]
    docs = spark.createDataFrame(rows_of(texts + odd), SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs, folder)
    assert kept.schema == docs.schema
    assert Counter(map(tuple, kept.collect())) == Counter(r for r in rows_of(texts + odd) if r[0] not in (900, 901, 902))


def test_poor_texts_go(spark, corpus):
    folder, texts = corpus
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    kept = corpus_pipeline.good_quality(spark, docs, folder)
    assert kept.schema == docs.schema
    ids = {r["doc_id"] for r in kept.where("quality_score = 'q'").collect()}
    assert sum((i in ids) != (i % 3 > 0) for i, _ in texts) <= 6


def test_one_row_of_each_group_of_near_copies_stays(spark, corpus):
    folder, texts = corpus
    a, b, c = (t for _, (t, _) in texts[1:4])
    docs = [(5, (a, "x")), (3, (a, "x")), (3, (a, "x")), (3, (b, "x")), (9, (b, "x")), (4, (c, "x")), (None, (a, "x")), (None, (None, "x")), (7, (None, "x"))]
    docs = spark.createDataFrame(rows_of(docs), SCHEMA)
    kept = corpus_pipeline.no_near_duplicates(spark, docs, folder)
    assert kept.schema == docs.schema
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(
        [(3, a), (3, b), (4, c), (None, a), (None, None), (7, None)])


def test_repeated_passages_are_cut(spark, corpus):
    folder, texts = corpus
    a = texts[1][1][0]
    docs = spark.createDataFrame(rows_of([(1, (a, "x")), (2, ("new " + a, "x")), (3, (a, "x")), (4, (None, "x")), (5, ("", "x"))]), SCHEMA)
    kept = corpus_pipeline.no_repeated_passages(spark, docs, folder)
    assert kept.schema == docs.schema and [(r["doc_id"], r["n_chars"]) for r in kept.orderBy("doc_id").collect()] == [(1, len(a)), (2, 4)]
    assert corpus_pipeline.no_repeated_passages(spark, docs.select("doc_id", "text"), folder).count() == 2


def test_an_empty_table_passes_every_stage(spark, corpus):
    docs = spark.createDataFrame([], SCHEMA)
    for _, step in corpus_pipeline.STAGES:
        found = step(spark, docs, corpus[0])
        assert found.count() == 0
        docs = found if "doc_id" in found.columns and "text" in found.columns else docs

"""Text quality from trusted good texts and unlabelled web text.

Known bad texts are rare and never complete, so none are needed: the classifier
minimises the non-negative unbiased risk of positive-unlabelled learning.  The
features are how often one kind of character follows another, which shows
tables, shouting and symbol noise in any language, and how often words repeat.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.sampling import fold, sample_labelled, sample_per_class
from lanewise.llm.texts import with_computed
from lanewise.tables_dir import read


def character_kinds() -> np.ndarray:
    """A kind for each byte: lower case, upper case, digit, beyond ASCII, or the character itself."""
    kinds = np.zeros(256, np.uint16)
    own = iter(range(4, 256))
    for b in range(256):
        c = chr(b)
        kinds[b] = 3 if b > 127 else 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else next(own) if c.isprintable() or c.isspace() else 2
    return kinds


KINDS = character_kinds()
N_KINDS = int(KINDS.max()) + 1


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of each pair of neighbouring kinds, and of words equal to the last or last but one.

    Taken over the whole text; all zeros for a missing or empty one.
    """
    words = (text or "").split()
    repeats = [sum(map(eq, words, words[k:])) / max(1, len(words) - k) for k in (1, 2)]
    kinds = KINDS[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    pairs = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS * N_KINDS)
    return np.sqrt(np.append(pairs / max(1, len(kinds) - 1), repeats)).astype(np.float32)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """How likely the text is good, from 0 to 1; a text without two characters gets the bias alone."""
        return float(1 / (1 + np.exp(-np.clip(features(text) @ self.weights + self.bias, -30, 30))))


def fit(positive: list[str], unlabelled: list[str], prior: float, epochs: int = 60, step: float = 0.05) -> QualityModel:
    """Minimise prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive)) with logistic loss."""
    good, mixed = (np.stack([features(t) for t in x]) for x in (positive, unlabelled))
    weights, bias = np.zeros(good.shape[1], np.float32), 0.0
    moments = [np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)]
    rng, times = np.random.default_rng(7), 0
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30)))
    for _ in range(epochs):
        order = rng.permutation(len(mixed))
        for at in range(0, len(order), 512):
            p, u = good[rng.integers(0, len(good), 512)], mixed[order[at:at + 512]]
            cp, cu = chance(p), chance(u)
            bad_risk = -np.log1p(-np.minimum(cu, 1 - 1e-7)).mean() + prior * np.log1p(-np.minimum(cp, 1 - 1e-7)).mean()
            # Gradients with respect to the logits; where the bad risk fell below zero, undo the overfitting.
            gp, gu = -prior * cp / len(p), cu / len(u)
            if bad_risk >= 0:
                gp = gp + prior * (cp - 1) / len(p)
            else:
                gp, gu = -gp, -gu
            slope = np.append(gp @ p + gu @ u + 1e-4 * weights, gp.sum() + gu.sum())
            times += 1
            moments[0] = 0.9 * moments[0] + 0.1 * slope
            moments[1] = 0.999 * moments[1] + 0.001 * slope ** 2
            move = step * (moments[0] / (1 - 0.9 ** times)) / (np.sqrt(moments[1] / (1 - 0.999 ** times)) + 1e-8)
            weights = (weights - move[:-1]).astype(np.float32)
            bias -= float(move[-1])
    return QualityModel(weights, bias)


def fit_on(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> QualityModel:
    """Fit on about ``sample`` good texts and as many unlabelled ones, a fifth of all documents held out.

    The class prior is the share of good texts among the labelled rows.
    Without a good text every score is one half.
    """
    docs = docs.where(fold("doc_id", 5) != 0).select("doc_id", "text")
    labels = labels.where(fold("doc_id", 5) != 0).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    prior = labels.agg(F.avg("quality")).first()[0]
    good = sample_labelled(docs, labels.where("quality = 1"), "quality", sample)["text"]
    mixed = sample_per_class(docs.withColumn("any", F.lit(0)), "any", sample)["text"]
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(len(features(None)), np.float32), 0.0)
    return fit(list(good), list(mixed), min(float(prior), 0.99))


def rate(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All rows and columns of ``docs`` with the ``quality_score`` of the whole ``text`` appended."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed(docs, lambda texts: [(shared.value.score(t),) for t in texts], {"quality_score": pa.float64()})


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; 0.3 or more counts as good."""
    docs = read(spark, tables_dir, "documents")
    model = fit_on(docs, read(spark, tables_dir, "labels"))
    return rate(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))

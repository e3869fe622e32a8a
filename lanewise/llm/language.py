"""Language identification by unigram pieces, summed over every way to cut a word into them.

The pieces come from a fixed public vocabulary.  Each language gives every piece
a probability, learned by expectation maximisation; a word's likelihood is the
sum over all its segmentations, which a forward pass adds up.  No single
segmentation has to be right.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.sampling import fold, sample_per_class
from lanewise.llm.texts import with_computed
from lanewise.tables_dir import read

#: Runs of letters and of the few numerals that are no decimal digits, such as one half; ``letters`` parts them.
WORDS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Words one worker remembers before it starts afresh, and positions scored at a time.
REMEMBERED, HELD = 500_000, 200_000
#: Bytes over which no product of chances leaves the range of a double.
SHORT = 32


def letters(word: str) -> list[str]:
    """The runs of letters in a match of ``WORDS``."""
    return [word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split()


class Pieces:
    """A fixed vocabulary as a tree of bytes: which piece, if any, each path from the root spells."""

    def __init__(self, pieces: Iterable[bytes]):
        steps, self.ends, last = {}, [-1], 0
        for number, piece in enumerate(sorted(pieces)):
            node = 0
            for byte in piece:
                node = steps.setdefault(node << 8 | byte, last + 1)
                if node > last:
                    last = node
                    self.ends.append(-1)
            self.ends[node] = number
        self.count = number + 1
        self.steps = np.array(sorted(steps), np.int64)
        self.nodes = np.array([steps[s] for s in self.steps.tolist()], np.int32)
        self.ends = np.array(self.ends, np.int32)

    @classmethod
    def of(cls, path: str) -> "Pieces":
        """The vocabulary's pieces of letters in lower case, and all single bytes, so that every word can be cut."""
        with open(path, "rb") as f:
            found = {base64.b64decode(line.split()[0]).strip().lower() for line in f}
        return cls({p for p in found if p} | {bytes([b]) for b in range(256)})

    def within(self, words: list[bytes]) -> "Cuts":
        """Every place where a piece stands in one of ``words``."""
        sizes = np.array([len(w) for w in words])
        codes, word = np.frombuffer(b"".join(words), np.uint8), np.repeat(np.arange(len(words)), sizes)
        first = np.cumsum(sizes) - sizes
        start, node, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        last = first[word] + sizes[word]
        length = 0
        while len(start):
            step = node << 8 | codes[start + length]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            there = self.steps[at] == step
            start, node, length = start[there], self.nodes[at[there]].astype(np.int64), length + 1
            piece = self.ends[node]
            spelt = start[piece >= 0]
            found.append((word[spelt], spelt - first[word[spelt]], np.full(len(spelt), length), piece[piece >= 0]))
            inside = start + length < last[start]
            start, node = start[inside], node[inside]
        of, begin, length, piece = map(np.concatenate, zip(*found))
        return Cuts(sizes, of, begin, begin + length, piece)


@dataclass
class Cuts:
    """Pieces in words of given ``sizes``: the word, where the piece begins and ends in it, and its number."""

    sizes: np.ndarray
    word: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    piece: np.ndarray

    def sums(self, chances: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all segmentations up to each position: words x positions x languages."""
        order = np.lexsort((self.word, self.end))
        word, begin, end, piece = (x[order] for x in (self.word, self.begin, self.end, self.piece))
        width = int(self.sizes.max()) + 1
        # Logarithms are slower, so only words so long that their chances might underflow need them.
        times, plus, one, none = (np.multiply, np.add, 1, 0) if width <= SHORT else (np.add, np.logaddexp, 0, -np.inf)
        chances = np.exp(chances) if width <= SHORT else chances
        total = np.full((len(self.sizes), width, chances.shape[1]), float(none))
        total[:, 0] = one
        new = np.flatnonzero(np.diff(word, prepend=-1) | np.diff(end, prepend=-1))
        upto = np.searchsorted(end[new], np.arange(1, total.shape[1] + 1))
        new = np.append(new, len(word))
        for position, (a, b) in enumerate(zip(upto, upto[1:]), 1):
            some = slice(new[a], new[b])
            ways = times(total[word[some], begin[some]], chances[piece[some]])
            total[word[new[a:b]], position] = plus.reduceat(ways, new[a:b] - new[a], axis=0)
        if width <= SHORT:
            with np.errstate(divide="ignore"):
                total = np.log(total)
        return total

    def expected(self, chances: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``weight`` copies of the words, over all their segmentations."""
        ahead = self.sums(chances[:, None])[:, :, 0]
        turned = Cuts(self.sizes, self.word, self.sizes[self.word] - self.end, self.sizes[self.word] - self.begin, self.piece)
        behind = turned.sums(chances[:, None])[:, :, 0]
        ways = ahead[self.word, self.begin] + chances[self.piece] + behind[self.word, turned.begin]
        share = np.exp(ways - ahead[self.word, self.sizes[self.word]])
        return np.bincount(self.piece, share * weight[self.word], len(chances))


def in_parts(words: list[bytes]) -> Iterator[np.ndarray]:
    """Places of ``words`` by rising length, in parts whose padded size is bounded, a longer word alone."""
    sizes = np.array([len(w) for w in words])
    order, at = np.argsort(sizes, kind="stable"), 0
    while at < len(order):
        n = max(1, int(np.searchsorted(sizes[order[at:]] * np.arange(1, len(order) - at + 1), HELD)))
        yield order[at:at + n]
        at += n


@dataclass
class LanguageModel:
    """Log piece probabilities (a column per language), the languages' names and what is usual in each.

    ``usual`` holds a row for each language: the mean log-likelihood of a byte and how far words stray from it.
    """

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray
    usual: np.ndarray
    known: dict[str, int] = field(default_factory=dict, repr=False)
    scores: np.ndarray | None = field(default=None, repr=False)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each language, its bytes, and how many runs of letters it has."""
        parts = [(i, p.encode("utf-8", "replace")) for i, w in enumerate(words) for p in letters(w)]
        out = np.zeros((len(words), len(self.languages) + 2))
        for some in in_parts([p for _, p in parts]):
            cuts = self.pieces.within([parts[i][1] for i in some])
            score = cuts.sums(self.chances)[np.arange(len(some)), cuts.sizes]
            np.add.at(out, [parts[i][0] for i in some], np.column_stack([score, cuts.sizes, np.ones(len(some))]))
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        """The likeliest language of each whole text, its posterior, and how far the text is from usual in it.

        That distance is the mean over words in standard deviations, below 0 for unlikely texts; chance alone
        explains it where words are few, so two standard errors are added.  ``und``, 0 and 0 without a letter.
        """
        split = [WORDS.findall(t.lower()) if t else [] for t in texts]
        if self.scores is None or len(self.known) > REMEMBERED:
            self.known, self.scores = {}, np.zeros((0, len(self.languages) + 2))
        new = list({w for words in split for w in words}.difference(self.known))
        if new and self.languages:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate([self.scores, self.word_scores(new)])
        out = []
        for words in split if self.languages else [[]] * len(texts):
            *score, size, n = self.scores[np.fromiter(map(self.known.get, words), np.int64, len(words))].sum(0)
            if not n:
                out.append((UNKNOWN, 0.0, 0.0))
                continue
            chance = np.exp(score - np.max(score))
            best = int(np.argmax(score))
            mean, stray = self.usual[best]
            distance = (score[best] - mean * size) / (stray * n) + 2 / np.sqrt(n)
            out.append((self.languages[best], float(chance[best] / chance.sum()), float(distance)))
        return out


def fit(sample: pd.DataFrame, pieces: Pieces, rounds: int = 3) -> LanguageModel:
    """Learn piece probabilities from all words of texts with a ``lang`` each."""
    languages = sorted(sample["lang"].unique())
    chances, usual = np.zeros((pieces.count, len(languages))), np.zeros((len(languages), 2))
    for column, lang in enumerate(languages):
        words = Counter(p for t in sample["text"][sample["lang"] == lang] for w in WORDS.findall(t.lower()) for p in letters(w))
        raw, times = [w.encode("utf-8", "replace") for w in words], np.array(list(words.values()), float)
        parts = [(times[some], pieces.within([raw[i] for i in some])) for some in in_parts(raw)]
        chance = np.full(pieces.count, -np.log(pieces.count))
        for _ in range(rounds):
            seen = sum((cuts.expected(chance, weight) for weight, cuts in parts), np.zeros(pieces.count)) + 0.01
            chance = np.log(seen / seen.sum())
        chances[:, column] = chance
        if parts:
            weight, size = (np.concatenate(x) for x in zip(*((w, c.sizes) for w, c in parts)))
            score = np.concatenate([c.sums(chance[:, None])[np.arange(len(w)), c.sizes, 0] for w, c in parts])
            mean = (weight * score).sum() / (weight * size).sum()
            usual[column] = mean, max(np.sqrt((weight * (score - mean * size) ** 2).sum() / weight.sum()), 1e-9)
    return LanguageModel(languages, pieces, chances, usual)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred``, ``lang_score`` and ``lang_usual`` of the whole ``text`` appended.

    ``lang_usual`` tells texts in a language that was never learned: it is far below 0 for them. Missing texts and those
    without a letter are ``und`` with 0 in both scores, whatever their length; repeated rows get equal values, and an
    empty table stays empty. Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed(docs, lambda texts: shared.value.predict(texts),
                         {"lang_pred": pa.string(), "lang_score": pa.float64(), "lang_usual": pa.float64()})


def fit_on(docs: DataFrame, vocabulary: str, per_language: int = 300) -> LanguageModel:
    """Fit on about ``per_language`` documents of each value of ``lang``, held-out documents left out."""
    return fit(sample_per_class(docs.where(fold("doc_id", 4) != 2), "lang", per_language), Pieces.of(vocabulary))


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def corpus_languages(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predict the language of every document; a quarter of them, held out, are never learned from."""
    docs = read(spark, tables_dir, "documents")
    model = fit_on(docs, vocabulary_path(tokenizer_dir))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))

"""Encoding whole texts to token ids and decoding them back, exactly as the tokenizers library does."""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lanewise.llm.fragments import encoder, read_tokenizer
from lanewise.llm.texts import with_computed
from lanewise.tables_dir import read


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """All rows and columns of ``docs`` with the token ``ids`` of the whole ``text``; none for a missing or empty one.

    Repeated rows get equal ids, and an empty table stays empty. A column of ``docs`` named ``ids`` is replaced.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    return with_computed(docs, lambda texts: [(ids,) for ids in encoder(tokenizer).encode_all(texts)], {"ids": pa.list_(pa.int32())})


class Decoder:
    """Decodes ids as the tokenizer does, special tokens included, and writes them as decimals.

    A tokenizer without a decoding step of its own puts a space between tokens, so their texts are looked up.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = encoder(tokenizer_json).tokenizer
        size = self.tokenizer.get_vocab_size()
        tokens = [self.tokenizer.id_to_token(i) for i in range(size)]
        self.tokens = None if self.tokenizer.decoder or None in tokens else np.array(tokens, object)
        self.numbers = np.array([str(i) for i in range(size)], object)

    def decode(self, ids: list[int] | np.ndarray) -> str:
        ids = np.asarray(ids, np.uint32)
        if self.tokens is None or ids.max(initial=0) >= len(self.tokens):
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(self.tokens[ids].tolist())

    def decimals(self, ids: np.ndarray) -> str:
        """The ids as decimal numbers, joined by one space."""
        if ids.max(initial=0) >= len(self.numbers):
            return " ".join(map(str, ids.tolist()))
        return " ".join(self.numbers[ids].tolist())


@lru_cache(maxsize=2)
def decoder(tokenizer_json: str) -> Decoder:
    """One decoder per worker process and tokenizer. Finding it compares the whole file's text: ask once for many rows."""
    return Decoder(tokenizer_json)


def decode(ids: list[int] | np.ndarray, tokenizer_json: str) -> str:
    """The text of token ids, special tokens included."""
    return decoder(tokenizer_json).decode(ids)


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document the number of ids and the SHA-256 of its ids (decimal, space-joined) and of their decoded text.

    Digests are taken where the ids are made, so no id leaves its task.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def digests(texts: list[str | None]) -> list[tuple[int, str, str]]:
        back = decoder(tokenizer)
        return [(len(ids), hashlib.sha256(back.decimals(ids).encode()).hexdigest(),
                 hashlib.sha256(back.decode(ids).encode()).hexdigest()) for ids in encoder(tokenizer).encode_all(texts)]

    return with_computed(docs, digests, {
        "n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}, keep=["doc_id"])


def corpus_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the lower-casing word vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip_digests(read(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))

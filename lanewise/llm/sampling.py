"""Bounded samples of labelled documents for fitting the classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.scratch import stage


def fold(id_col: str | Column, folds: int) -> Column:
    """The CRC-32 of the id's decimal text modulo ``folds``: which rows a model may learn from."""
    return F.crc32(F.coalesce(F.col(id_col) if isinstance(id_col, str) else id_col, F.lit(-1)).cast("string").cast("binary")) % folds


def sample_per_class(rows: DataFrame, label: str, per_class: int, max_chars: int = 50_000,
                     keep: list[str] | None = None) -> pd.DataFrame:
    """About ``per_class`` rows (``text``, ``label`` and ``keep``) of each label value, picked by a hash of id and text.

    Copies of a text under different ids are drawn one by one, however many there
    are.  Rows without a label or text and texts over ``max_chars`` are not
    sampled, and never more than twice the wanted rows are taken, so what reaches
    the driver is bounded by the number of label values.
    """
    columns = [label, "text", *(keep or [])]
    rows = rows.where(F.col(label).isNotNull() & _short_enough(max_chars))
    picked = _drawn(rows, label, per_class, ["doc_id", "text"]).select(columns).toPandas()
    return picked.sort_values([label, "text"], ignore_index=True)


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int = 50_000,
                    keep: list[str] | None = None) -> pd.DataFrame:
    """``sample_per_class`` for labels in a table of their own, with one row an id.

    The ids are drawn first, so no text is shuffled and only drawn texts leave the scan.
    """
    able = docs.where(_short_enough(max_chars)).select("doc_id")
    known = stage(able.join(labels.where(F.col(label).isNotNull()).select("doc_id", label), "doc_id"), "labelled-ids")
    drawn = _drawn(known, label, per_class, ["doc_id"]).distinct()
    # At most twice the wanted rows of each class, so small enough to broadcast at any size of the corpus.
    rows = docs.where(_short_enough(max_chars)).select("doc_id", "text", *(keep or [])).join(F.broadcast(drawn), "doc_id")
    return rows.drop("doc_id").toPandas().sort_values([label, "text"], ignore_index=True)


def _short_enough(max_chars: int) -> Column:
    return F.col("text").isNotNull() & (F.length("text") <= max_chars)


def _drawn(rows: DataFrame, label: str, per_class: int, by: list[str]) -> DataFrame:
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_class / n))])
    draw = F.pmod(F.xxhash64(*by), F.lit(1_000_003)) / 1_000_003
    return rows.where(draw < share[F.col(label)]).limit(2 * per_class * len(counts))

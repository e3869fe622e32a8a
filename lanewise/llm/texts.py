"""Computing columns from whole texts in Python while all other columns pass through untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

#: Texts handed over at a time.
ROWS = 500


def with_computed(docs: DataFrame, compute: Callable[[list], list[tuple]], new: dict[str, pa.DataType],
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or only its columns ``keep``) with the columns ``new``, a tuple of values for each ``text``.

    A column of ``docs`` that has a new one's name is replaced.
    """
    docs = docs.drop(*new)
    names = docs.columns if keep is None else keep
    fields = [docs.schema[n] for n in names] + [StructField(n, from_arrow_type(t)) for n, t in new.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                found = compute(rows.column("text").to_pylist())
                made = [pa.array([f[i] for f in found], t) for i, t in enumerate(new.values())]
                yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in names), *made], names=[*names, *new])

    return docs.mapInArrow(run, StructType(fields))

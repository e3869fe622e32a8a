"""Header-named traffic rows, all text, to typed gold rows; rows that do not fit the types are quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise import schemas
from lanewise.functions import parsing
from lanewise.plans import header_ingest, medallion

GOLD_COLUMNS = schemas.TRAFFIC_COLUMNS + ["Electric_Vehicles_Count", "Motor_Vehicles_Count", "Vehicle_Intensity"]


def typed(text: Column, dtype: T.DataType) -> Column:
    """The text as a value of the type, or NULL if it does not fit.

    Whole numbers are digits with an optional sign, within range; doubles are
    decimal numbers or NaN.  Spaces around numbers do not matter.  Strings fit up
    to the length of the bronze columns and stay as they are.
    """
    if isinstance(dtype, T.StringType):
        return F.when(F.length(text) <= schemas.BRONZE_STRING_LIMIT, text)
    if isinstance(dtype, T.DoubleType):
        return parsing.parse_double(text)
    return parsing.parse_integer(text, dtype.simpleString())


def checked_rows(raw: DataFrame) -> DataFrame:
    """``raw`` with ``typed``, a struct of its typed values, and ``misfits``, the columns whose text does not fit."""
    texts = dict(zip(schemas.TRAFFIC_COLUMNS, header_ingest.TRAFFIC_DL_COLUMNS))
    values = {n: typed(F.col(texts[n]), t) for n, t in schemas.TRAFFIC_FIELDS}
    misfits = F.array_compact(F.array(*[
        F.when(F.col(texts[n]).isNotNull() & v.isNull(), F.lit(texts[n])) for n, v in values.items()]))
    return raw.select("*", F.struct(*[v.alias(n) for n, v in values.items()]).alias("typed"), misfits.alias("misfits"))


def load_typed_gold(spark: SparkSession, raw: DataFrame, gold: str, quarantine: str) -> None:
    """Write gold rows of the raw rows that fit to ``gold`` and the others, with their ``misfits``, to ``quarantine``.

    Both are folders that must not exist.  Quarantined rows keep their texts and
    repeats; fitting rows that are equal in every typed value collapse to one.
    """
    checked = checked_rows(raw)
    misfit = F.size("misfits") > 0
    checked.where(misfit).drop("typed").write.parquet(quarantine)
    medallion.gold_traffic_from_landed(checked.where(~misfit).select("typed.*")).select(GOLD_COLUMNS).write.parquet(gold)

"""Leaving out rows by key without shuffling the rows that stay."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 23


def key_bits(keys: DataFrame) -> np.ndarray:
    """A bit table of fixed size that has a bit set for every key of the one-column table ``keys``."""
    cell = F.pmod(F.xxhash64(keys.columns[0]), F.lit(_BITS))
    words = keys.select(cell.alias("cell")).groupBy(F.expr("cast(cell div 64 as int)").alias("word"))
    words = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 as int))")).alias("bits"))
    table = np.zeros(_BITS // 64, dtype=np.int64)
    for row in words.toLocalIterator():
        table[row["word"]] = row["bits"]
    return table


def maybe_in(key: Column, table: np.ndarray) -> Column:
    """False only for keys that the bit table surely lacks."""

    @F.pandas_udf("boolean")
    def test(cells: pd.Series) -> pd.Series:
        at = cells.to_numpy()
        return pd.Series((table[at >> 6] >> (at & 63) & 1).astype(bool))

    return test(F.pmod(F.xxhash64(key), F.lit(_BITS)))


def without(rows: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is not in the one-column table ``dropped``.

    The bit table clears most rows at once; only the others, mostly those that
    go, are shuffled for an exact join. Rows with a null key stay.
    """
    table = key_bits(dropped)
    marked = rows.withColumn("__key", key).withColumn("__maybe", F.coalesce(maybe_in(F.col("__key"), table), F.lit(False)))
    gone = dropped.select(F.col(dropped.columns[0]).alias("__key"))
    unsure = marked.filter("__maybe").join(gone, "__key", "left_anti").select(marked.columns)
    return marked.filter("not __maybe").unionByName(unsure).drop("__key", "__maybe")

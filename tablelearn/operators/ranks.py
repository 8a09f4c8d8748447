"""Exact running sums in value order, without sorting any group in one task.

ROC points, exact AUC, rank-rule quantiles and normal order statistics all
need, for every distinct value of a group, the total of some counts at
smaller values. A window over a whole group would sort the group in one task,
which fails when one group holds a large share of the rows. Instead:

1. the input is one row per (group, value) with its counts, materialized
   once in the shared checkpoint folder because every step reads it;
2. rows are range-partitioned by (group, value) into partitions of a bounded
   number of rows, so a large group spans many partitions in value order;
3. one pass per sorted partition adds running sums (Arrow batches, state
   carried across batches);
4. the totals per (partition, group), a table of at most a few rows per
   partition, give each partition's offset within its group by a small
   window, and the group totals.

When every group has at most ``rows_per_partition`` distinct values, which
one aggregation over the counts tells, a window per group is used instead:
each group then fits one task and a single shuffle suffices. Either way the
result is exact and no task sorts more than a bounded number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tablelearn.operators.sizing import broadcast_if_small
from tablelearn.session import cut_lineage

ROWS_PER_PARTITION = 1_000_000


def _new_group(pdf: pd.DataFrame, keys: list[str]) -> pd.Series:
    """True where a row starts a group (nulls in a key compare equal)."""
    start = pd.Series(False, index=pdf.index)
    for k in keys:
        col, prev = pdf[k], pdf[k].shift()
        start |= (col != prev) & ~(col.isna() & prev.isna())
    if len(start):
        start.iloc[0] = True
    return start


def _running(keys: list[str], sums: list[str]):
    """Exclusive running sums per group inside a sorted partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, carry = None, None
        for pdf in batches:
            if not len(pdf):
                continue
            pdf = pdf.reset_index(drop=True)
            gid = _new_group(pdf, keys).cumsum()
            inclusive = pdf.groupby(gid, sort=False)[sums].cumsum()
            first_key = tuple(None if pd.isna(v) else v for v in pdf.loc[0, keys])
            if last_key is not None and first_key == last_key:
                inclusive.loc[gid == 1, sums] += carry
            for s in sums:
                pdf[f"__run_{s}"] = inclusive[s] - pdf[s]
            last_key = tuple(None if pd.isna(v) else v for v in pdf.loc[len(pdf) - 1, keys])
            carry = inclusive.loc[len(pdf) - 1, sums].to_numpy()
            yield pdf

    return run


def _sums_by_window(counts: DataFrame, keys: list[str], order: str, sums: list[str]) -> DataFrame:
    """Running sums by a window per group, for groups known to be small enough
    for one task each."""
    below = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    out = counts
    for s in sums:
        out = out.withColumn(f"{s}_below", F.coalesce(F.sum(s).over(below), F.lit(0)).cast(counts.schema[s].dataType))
        out = out.withColumn(f"{s}_total", F.sum(s).over(whole))
    return out


def sums_below(counts: DataFrame, keys: Sequence[str], order: str, sums: Sequence[str],
               rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Add ``<s>_below`` for every ``s`` in ``sums``: the total of ``s`` over rows
    of the same ``keys`` whose ``order`` is strictly smaller, and ``<s>_total``,
    the total over the whole group.

    ``counts`` must hold one row per (keys, order) and no null ``order``.
    """
    keys, sums = list(keys), list(sums)
    counts = cut_lineage(counts)
    sizes = counts.groupBy(*keys).count().agg(F.max("count").alias("largest"), F.sum("count").alias("rows")).first()
    if (sizes["largest"] or 0) <= rows_per_partition:
        return _sums_by_window(counts, keys, order, sums)
    parts = max(1, math.ceil(sizes["rows"] / rows_per_partition))
    ordered = counts.repartitionByRange(parts, *keys, order).sortWithinPartitions(*keys, order).withColumn(
        "__pid", F.spark_partition_id())
    fields = list(ordered.schema.fields) + [
        StructField(f"__run_{s}", ordered.schema[s].dataType, True) for s in sums]
    local = ordered.mapInPandas(_running(keys, sums), StructType(fields))
    # Stored once: a second run of the range partitioning could draw other boundaries.
    local = cut_lineage(local.withColumn("__pid", F.col("__pid").cast(IntegerType())))
    totals = local.groupBy("__pid", *keys).agg(*[F.sum(s).alias(s) for s in sums])
    before = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        "__pid", *keys,
        *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"__off_{s}") for s in sums],
        *[F.sum(s).over(whole).alias(f"{s}_total") for s in sums],
    )
    out = local.join(broadcast_if_small(offsets), ["__pid", *keys])
    for s in sums:
        out = out.withColumn(f"{s}_below", F.col(f"__off_{s}") + F.col(f"__run_{s}"))
    return out.drop("__pid", *[f"__off_{s}" for s in sums], *[f"__run_{s}" for s in sums])


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per (keys, value) with ``cnt``, then ``cnt_below`` and the group size ``n``."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))
    return sums_below(counts, keys, value, ["cnt"]).withColumnRenamed("cnt_total", "n")


def pick_ranks(ranked: DataFrame, keys: Sequence[str], value: str, index_cols: dict[str, object]) -> DataFrame:
    """For each named zero-based index expression over ``n``, the value at that
    position of the ascending order: one row per group with one column per name."""
    keys = list(keys)
    picks = []
    for name, index_expr in index_cols.items():
        idx = index_expr
        picks.append(
            F.max(F.when((F.col("cnt_below") <= idx) & (idx < F.col("cnt_below") + F.col("cnt")), F.col(value))).alias(name)
        )
    return ranked.groupBy(*keys).agg(*picks)


def each_number(rows: DataFrame, first: Column, last: Column, name: str, longest: int = 1 << 16) -> DataFrame:
    """``rows`` repeated for every whole number from ``first`` to ``last``, which
    ``name`` holds. Runs of more than ``longest`` numbers are cut up and dealt over
    all tasks, so neither a row nor a task has to build a long run alone."""
    ends = rows.withColumns({"__first": first.cast("long"), "__last": last.cast("long")})
    long = F.col("__last") - F.col("__first") >= longest
    cuts = ends.filter(long).withColumn("__cut", F.explode(F.sequence("__first", "__last", F.lit(longest).cast("long"))))
    cuts = cuts.withColumns({"__first": F.col("__cut"), "__last": F.least("__last", F.col("__cut") + longest - 1)}).repartition("__cut").drop("__cut")
    runs = ends.filter(~long).unionByName(cuts)
    return runs.withColumn(name, F.explode(F.sequence("__first", "__last"))).drop("__first", "__last")

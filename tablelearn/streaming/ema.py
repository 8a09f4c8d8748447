"""Exponential moving averages of keyed readings as they stream in.

The state is cut into time slices of each key. A slice keeps its readings and
can be summed up in a few numbers that merge with those of its neighbours: how
many readings it has, their average started from zero, and its first value. So
a reading may arrive at any time, however late: it changes its own slice and
nothing else. Repeated deliveries carry the same time, so the slice knows them
by ``reading_id``.

Every change of a slice appends its new summary, with a version number, to a
file sink that is exactly once across restarts through its checkpoint. The
averages are the merged latest summaries. The state grows with the distinct
readings; on a cluster, keep it in the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablelearn.operators.runs import decayed_sums
from tablelearn.session import fresh_folder, fresh_output
from tablelearn.sources.tables import table_stream

SLICE_SECONDS = 7 * 86_400

SUMMARY_SCHEMA = "key string, slice long, readings long, first_value double, average double, last_ts timestamp, version long"
STATE_SCHEMA = "version long, ts array<long>, ids array<long>, vals array<double>"


def _slice_updates(decay: float):
    """The state function of one key's slice for ``applyInPandasWithState``."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        version, *kept = state.get if state.exists else (0, [], [], [])
        frames = list(batches)
        ts, ids, values = (np.concatenate([np.asarray(old, dtype=kind), *[pdf[name].to_numpy(kind) for pdf in frames]])
                           for old, name, kind in zip(kept, ("ts", "reading_id", "value"), ("int64", "int64", "float64")))
        distinct = np.unique(ids, return_index=True)[1]
        if len(distinct) == len(kept[0]):
            return
        order = distinct[np.lexsort((ids[distinct], ts[distinct]))]
        ts, ids, values = ts[order], ids[order], values[order]
        state.update((version + 1, ts.tolist(), ids.tolist(), values.tolist()))
        yield pd.DataFrame({"key": [key[0]], "slice": [key[1]], "readings": [len(order)], "first_value": [values[0]],
                            "average": [decayed_sums(values, np.arange(len(order)), decay)[-1]],
                            "last_ts": [pd.Timestamp(int(ts[-1]), unit="us")], "version": [version + 1]})

    return update


def slice_summaries(readings: DataFrame, decay: float = 0.5, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """The stream of changed slices of ``readings`` (a streaming DataFrame)."""
    if not 0.0 <= decay < 1.0:
        raise ValueError("decay must lie in [0, 1)")
    part = F.floor(F.unix_seconds("ts") / slice_seconds).cast("long").alias("slice")
    rows = readings.filter("value IS NOT NULL").select("key", part, F.unix_micros("ts").alias("ts"), "reading_id", "value")
    return rows.groupBy("key", "slice").applyInPandasWithState(
        _slice_updates(decay), SUMMARY_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def run_ema_stream(readings: DataFrame, sink: str, checkpoint: str, decay: float = 0.5, slice_seconds: int = SLICE_SECONDS,
                   available_now: bool = True):
    """Start the stream into a Parquet file sink; with ``available_now`` it stops
    once every available input is processed. Returns the streaming query."""
    writer = slice_summaries(readings, decay, slice_seconds).writeStream.format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_averages(summaries: DataFrame, decay: float = 0.5) -> DataFrame:
    """Each key's current average, merged from the latest summary of each of its
    slices. ``decay`` must be the one that the stream ran with."""
    latest = summaries.groupBy("key", "slice").agg(F.max_by(F.struct("readings", "first_value", "average", "last_ts"), "version").alias("s"))
    later = Window.partitionBy("key").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = latest.select("key", "slice", "s.*").withColumn("later", F.coalesce(F.sum("readings").over(later), F.lit(0)))

    def faded(value: str, readings: str):
        return F.expr(f"{value} * power(double({decay!r}), double({readings}))")

    merged = slices.groupBy("key").agg(
        F.sum(faded("average", "later")).alias("ema"), F.min_by("first_value", "slice").alias("first_value"),
        F.max("last_ts").alias("last_ts"), F.sum("readings").alias("readings"))
    return merged.select("key", (F.col("ema") + faded("first_value", "readings")).alias("ema"), "last_ts", "readings")


def ema_stream_job(spark: SparkSession, root: str, decay: float = 0.5) -> DataFrame:
    """Stream the readings table through the keyed slices and return the final averages."""
    source = table_stream(spark, root, "readings")
    sink = fresh_output(spark, "ema_stream")
    run_ema_stream(source, sink, fresh_folder(spark, "ema_stream"), decay).awaitTermination()
    return latest_averages(spark.read.parquet(sink), decay)

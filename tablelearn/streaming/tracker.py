"""Continuous ingestion of tracking calls into the run store.

Calls are read as a stream, repeated deliveries are dropped by ``entry_id``
with streaming deduplication, and the distinct calls are appended to a
Parquet file sink partitioned by project and task. The file sink commits
each micro-batch once through its checkpoint, so a restart neither loses nor
repeats calls. Iterations are resolved when the store is read, in seq order,
so a late call also settles the filled iterations of the calls after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.runs import run_series
from tablelearn.session import fresh_folder, fresh_output
from tablelearn.sources.tables import table_stream

CALLS_PER_FILE = 1 << 20
STREAM_CALLS_SCHEMA = ("entry_id long, name string, seq long, iteration long, value double, logged_at timestamp, "
                       "project string, task string")


def ingest_calls(calls: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Start appending distinct calls of a streaming DataFrame to ``store``.

    The calls of a run are brought together before they are written, so a batch adds a file per run
    and not one per run and task; a very long run is spread over tasks by ``seq``."""
    distinct = calls.select("entry_id", "project", "task", "name", "seq", "iteration", "value", "logged_at") \
        .dropDuplicates(["entry_id"])
    distinct = distinct.repartition("project", "task", F.floor(F.col("seq") / CALLS_PER_FILE))
    writer = distinct.writeStream.format("parquet").option("path", store).option(
        "checkpointLocation", checkpoint).partitionBy("project", "task").outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, store: str) -> DataFrame:
    """Resolved series of everything the stream has committed."""
    return run_series(spark.read.schema(STREAM_CALLS_SCHEMA).parquet(store))


def tracker_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the scalar log into a fresh store and read the resolved series back."""
    store = fresh_output(spark, "run_stream")
    ingest_calls(table_stream(spark, root, "scalar_log"), store, fresh_folder(spark, "run_stream")).awaitTermination()
    return read_ingested(spark, store)

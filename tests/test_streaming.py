"""Streams equal their batch results, across a stop and a restart.

Each test writes the table's rows into several Parquet files ordered by arrival
time, offers the first files to a stream, stops it, adds the rest and restarts
from the same checkpoint.
"""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tablelearn.plans.model_jobs import screening_rows
from tablelearn.operators.linear_models import fit_logistic_regression
from tablelearn.streaming import scoring, tracker


def _arrival_files(root, name, order_col, parts, folder):
    table = pq.read_table(os.path.join(root, f"{name}.parquet")).sort_by(order_col)
    n = table.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        paths.append(path)
    return paths


def _staged(root, name, order_col, parts=4):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    staging, source = os.path.join(scratch, "staging"), os.path.join(scratch, "source")
    os.makedirs(staging)
    os.makedirs(source)
    files = _arrival_files(root, name, order_col, parts, staging)
    return scratch, source, files


def _offer(files, source):
    for f in files:
        shutil.copy(f, os.path.join(source, os.path.basename(f)))


def _stream(spark, root, name, source):
    schema = spark.read.parquet(os.path.join(root, f"{name}.parquet")).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)


def test_score_stream_writes_each_row_once(spark, sf01):
    scratch, source, files = _staged(sf01, "labeled_rows", "received_at", parts=3)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    model = fit_logistic_regression(screening_rows(spark, sf01))
    _offer(files[:1], source)
    for q in scoring.score_stream(_stream(spark, sf01, "labeled_rows", source), model, out, ckpt):
        q.awaitTermination()
    _offer(files[1:], source)
    for q in scoring.score_stream(_stream(spark, sf01, "labeled_rows", source), model, out, ckpt):
        q.awaitTermination()
    pred = spark.read.parquet(os.path.join(out, "predictions"))
    rows = spark.read.parquet(os.path.join(sf01, "labeled_rows.parquet"))
    eligible = rows.filter(scoring.eligible("screening", 30)).select("row_id").distinct()
    assert pred.count() == pred.select("row_id").distinct().count() == eligible.count()
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.count() == rows.filter(~scoring.eligible("screening", 30)).count()
    batch = rows.filter(scoring.eligible("screening", 30)).dropDuplicates(["row_id"]).select(
        "row_id", model.prediction().alias("batch"))
    assert pred.join(batch, "row_id").filter(F.col("prediction") != F.col("batch")).count() == 0


def test_a_batch_adds_one_file_per_run(spark):
    """Made-up calls of three runs; the longest one is cut by ``seq``."""
    scratch = tempfile.mkdtemp(prefix="stream-files-")
    source, store = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    calls = spark.range(900).selectExpr(
        "id as entry_id", "'loss' as name", "if(id = 0, 5000000, id) as seq", "id as iteration", "0.5D as value",
        "timestamp'2024-01-01' as logged_at", "'p' as project", "concat('t', id % 3) as task")
    calls.write.parquet(source)
    tracker.ingest_calls(spark.readStream.schema(calls.schema).parquet(source), store, os.path.join(scratch, "ckpt")).awaitTermination()
    files = [name for _, _, names in os.walk(store) for name in names if name.endswith(".parquet")]
    assert spark.read.parquet(store).count() == 900 and 3 <= len(files) <= 4

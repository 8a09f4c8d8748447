"""Scoring arriving examples with a fitted binary logistic model.

Eligible rows (the model's dataset, a full-width feature array without null
or NaN elements) are scored by a row-local projection with literal weights
and deduplicated by ``row_id``; the other rows go to a reject sink. Both
sinks are Parquet file sinks with their own checkpoints, so each prediction
is written exactly once across restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.linear_models import LinearModel, Scaling, fit_logistic_regression
from tablelearn.plans.model_jobs import screening_rows
from tablelearn.session import fresh_folder, fresh_output
from tablelearn.sources.tables import clean_array, table_stream


def logistic_model(means: Sequence[float], stds: Sequence[float], weights: Sequence[float], bias: float,
                   threshold: float) -> LinearModel:
    return LinearModel("logistic", list(weights), float(bias), Scaling(list(means), list(stds)), float(threshold))


def eligible(dataset: str, width: int):
    return F.coalesce((F.col("dataset") == dataset) & clean_array("features", width), F.lit(False))


def score_stream(rows: DataFrame, model: LinearModel, out_dir: str, checkpoint_dir: str, dataset: str = "screening",
                 available_now: bool = True):
    """Start the prediction and reject streams; returns both queries."""
    ok = eligible(dataset, len(model.weights))
    scored = rows.filter(ok).dropDuplicates(["row_id"]).select(
        "row_id", model.probability().alias("probability"), model.prediction().cast("int").alias("prediction"))
    rejects = rows.filter(~ok)
    queries = []
    for name, df in (("predictions", scored), ("rejects", rejects)):
        writer = df.writeStream.format("parquet").option("path", f"{out_dir}/{name}").option(
            "checkpointLocation", f"{checkpoint_dir}/{name}").outputMode("append")
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def score_stream_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Fit logistic regression on the screening rows, then score the labelled rows
    as a stream with that model and return the written predictions."""
    model = fit_logistic_regression(screening_rows(spark, root))
    out = fresh_output(spark, "score_stream")
    for q in score_stream(table_stream(spark, root, "labeled_rows"), model, out, fresh_folder(spark, "score_stream")):
        q.awaitTermination()
    return spark.read.parquet(f"{out}/predictions")

"""Comparing methods from recorded metric values.

A method's repeated values of one metric reduce to a mean, a population
deviation and a signed score; leaderboards rank the scores per experiment and
metric. Everything is a grouped aggregation over the value table followed by
a window over the (small) aggregated table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.operators.evaluation import metric_sign
from tablelearn.sources.tables import read_table

SCORING = ("default", "mean", "std")


def signed_score(mean: Column, std: Column, sign: Column, scoring: str = "default") -> Column:
    """``s*mean - std`` (default), ``s*mean`` (mean) or ``s*mean + std`` (std)."""
    if scoring == "default":
        return sign * mean - std
    if scoring == "mean":
        return sign * mean
    if scoring == "std":
        return sign * mean + std
    raise ValueError(f"unknown scoring {scoring!r}; expected one of {SCORING}")


def method_scores(values: DataFrame, groups: Sequence[str] = ("experiment", "metric", "method"),
                  scoring: str = "default") -> DataFrame:
    """``n, mean, std, score`` per group; a NaN value makes all three NaN."""
    agg = values.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    )
    return agg.withColumn("score", signed_score(F.col("mean"), F.col("std"), metric_sign("metric"), scoring))


def custom_scores(values: DataFrame, rule: Callable[[Column, Column], Column],
                  groups: Sequence[str] = ("experiment", "metric", "method")) -> DataFrame:
    """Reduce each group's values with a user rule ``rule(value, sign) -> aggregate``."""
    return values.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), rule(F.col("value"), metric_sign(F.col("metric"))).alias("score")
    )


def worst_case(value: Column, sign: Column) -> Column:
    """The least favourable signed value: a pessimistic summary of repeats."""
    return F.min(sign * value)


def leaderboard(values: DataFrame, scoring: str = "default") -> DataFrame:
    """Methods ranked per (experiment, metric): highest score first, NaN last,
    ties by method name; ``best`` flags rank 1."""
    scores = method_scores(values, scoring=scoring)
    order = Window.partitionBy("experiment", "metric").orderBy(
        F.isnan("score").asc(), F.col("score").desc(), F.col("method").asc()
    )
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select(
        "experiment", "metric", "method", "mean", "std", "score", "rank", (F.col("rank") == 1).alias("best")
    )


def select_methods(values: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows of the named methods, unchanged; an unknown name is an error."""
    names = list(dict.fromkeys(names))
    found = {r[0] for r in values.filter(F.col("method").isin(*names)).select("method").distinct().collect()}
    missing = [n for n in names if n not in found]
    if missing:
        raise ValueError(f"unknown methods: {missing}")
    return values.filter(F.col("method").isin(*names))


def merge_results(values: DataFrame, scoring: str = "default") -> DataFrame:
    """Scores recomputed from the pooled values of all experiments."""
    return method_scores(values, groups=("metric", "method"), scoring=scoring)


def loss_curve(losses: DataFrame) -> DataFrame:
    """Per fit and epoch: steps, mean and population deviation of the batch losses."""
    return losses.groupBy("fit_id", "epoch").agg(
        F.count(F.lit(1)).alias("steps"), F.avg("loss").alias("mean"), F.stddev_pop("loss").alias("std")
    )


# ---------------------------------------------------------------- jobs

def _metric_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_log")


def method_scores_job(spark, root, scoring="default"):
    """Mean, deviation and signed score of each method's repeated metric values."""
    return method_scores(_metric_log(spark, root), scoring=scoring).select(
        "experiment", "metric", "method", "n", "mean", "std", "score"
    )


def leaderboard_job(spark, root):
    """Methods ranked per experiment and metric by their signed scores."""
    return leaderboard(_metric_log(spark, root))


def select_results_job(spark, root, names=None):
    """The metric values of the named methods, by default the first two by name; an unknown name is an error."""
    values = _metric_log(spark, root)
    if names is None:
        names = [row.method for row in values.select("method").distinct().orderBy("method").limit(2).collect()]
    return select_methods(values, names).select(
        "result_id", "experiment", "metric", "method", "repeat", "value"
    )


def merge_results_job(spark, root):
    """Scores recomputed from all experiments' pooled metric values."""
    return merge_results(_metric_log(spark, root)).select("metric", "method", "n", "mean", "std", "score")


def loss_curve_job(spark, root):
    """Mean and deviation of the recorded batch losses per fit and epoch."""
    return loss_curve(read_table(spark, root, "batch_losses"))


def custom_scoring_job(spark, root):
    """Repeated metric values reduced by a user rule (the least favourable signed value)."""
    return custom_scores(_metric_log(spark, root), worst_case)


# ---------------------------------------------------------------- SQL statements of the same results (DuckDB)

_SIGN = "CASE WHEN metric IN ('acc', 'auc', 'f1_score', 'r2_score', 'correlation') THEN 1.0 ELSE -1.0 END"

METHOD_SCORES_SQL = f"""
SELECT experiment, metric, method, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std,
       {_SIGN} * avg(value) - stddev_pop(value) AS score
FROM metric_log GROUP BY experiment, metric, method
"""

LEADERBOARD_SQL = f"""
WITH s AS ({METHOD_SCORES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY experiment, metric
          ORDER BY (NOT isfinite(score) AND score <> 'inf'::DOUBLE AND score <> '-inf'::DOUBLE), score DESC,
                   method COLLATE "C") AS rk FROM s)
SELECT experiment, metric, method, mean, std, score, rk::INTEGER AS rank, rk = 1 AS best FROM r
"""

SELECT_RESULTS_SQL = """
SELECT result_id, experiment, metric, method, repeat, value FROM metric_log
WHERE method IN (SELECT DISTINCT method FROM metric_log ORDER BY method COLLATE "C" LIMIT 2)
"""

MERGE_RESULTS_SQL = f"""
SELECT metric, method, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std,
       {_SIGN} * avg(value) - stddev_pop(value) AS score
FROM metric_log GROUP BY metric, method
"""

LOSS_CURVE_SQL = """
SELECT fit_id, epoch, count(*) AS steps, avg(loss) AS mean, stddev_pop(loss) AS std
FROM batch_losses GROUP BY fit_id, epoch
"""
